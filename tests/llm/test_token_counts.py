import os
import random

from tokenizers import Tokenizer
from tokenizers.models import Unigram

from phototriage.llm import token_counts


def test_same_as_the_tokenizer():
    """Random vocabularies with many ties, and the real one, against the library's own unigram model."""
    rng = random.Random(2)
    cases = []
    for _ in range(60):
        pieces = {"".join(rng.choices("abcé▁", k=rng.randint(1, 4))) for _ in range(rng.randint(3, 30))}
        cases.append(([("<unk>", 0.0), *[(p, -float(rng.randint(1, 4))) for p in sorted(pieces)]],
                      ["".join(rng.choices("abcéx", k=rng.randint(1, 14))) for _ in range(60)]))
    real = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    cases.append((real, ["hello", "Tokenization,", "naïve", "漢字\U0001f600", "a", "+1", "ththedtioning", "Ñandú" * 9]))
    for vocabulary, words in cases:
        known = {p for p, _ in vocabulary}
        vocabulary = vocabulary + [(f"<0x{b:02X}>", 0.0) for b in range(256) if f"<0x{b:02X}>" not in known]
        model = Tokenizer(Unigram(vocabulary, unk_id=0, byte_fallback=True))
        counter = token_counts.PieceCounter(vocabulary)
        for word in words:
            assert counter.count(word) == len(model.encode("▁" + word).ids), (word, vocabulary[:40])


def test_odd_rows(odd_docs, no_docs):
    found = token_counts.count_tokens(odd_docs).collect()
    assert len(found) == odd_docs.count() and all(r.n_tokens == 0 for r in found if r.doc_id in (2, 3, 4))
    assert token_counts.count_tokens(no_docs).count() == 0
