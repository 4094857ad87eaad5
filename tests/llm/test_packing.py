import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from phototriage.llm import packing


def unpack(plan):
    """Every piece's (length, rank, sequence, offset)."""
    for length, rank, count, each, sequence, offset in plan.tolist():
        for i in range(count):
            yield length, rank + i, sequence + i // each, offset + i % each * length


def check(pieces, capacity):
    """Pieces lie side by side from 0 in each sequence and nowhere beyond the capacity."""
    ends = {}
    for sequence, offset, length in sorted(pieces):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert all(e <= capacity for e in ends.values())
    return len(ends)


def test_plan_places_every_piece_once():
    rng = random.Random(3)
    for capacity in (7, 60, 2048):
        for _ in range(40):
            top = rng.choice([capacity, capacity // 2, max(1, capacity // 5)])
            counts = {rng.randint(1, top): rng.choice([1, 3, 50]) for _ in range(rng.randint(0, 60))}
            plan, used = packing.plan_packing(counts, capacity)
            placed = list(unpack(plan))
            assert sorted(p[:2] for p in placed) == sorted((n, r) for n, c in counts.items() for r in range(c))
            assert check([(s, o, n) for n, _, s, o in placed], capacity) == used
            total = sum(n * c for n, c in counts.items())
            assert used <= 1 + 11 / 9 * max(-(-total // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))


def test_ids_by_words_are_the_ids_of_the_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    coder, plain = packing.word_ids(path), Tokenizer.from_file(path)
    rng = random.Random(1)
    parts = [*"aAzé\u0301\u0338ΣσßİĐ漢字١2½'’\"-.,!%*&$#|<>()\n\t \x0b\x1c\x85\u00a0\u2028\u200b\ufeff\U0001f600", "'s", "'ll",
             "<|endoftext|>", "</w>", "tion", "THE", " the ", "..."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(4000)]
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = packing.packed_documents(spark, small_dir).collect()
    check([(r.sequence_id, r.offset, r.length) for r in found], packing.CAPACITY)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    expected = {}
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 2048):
            expected[r.doc_id, k // 2048] = (k, len(ids[k:k + 2048]), zlib.crc32(ids[k:k + 2048].tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected


def test_odd_rows(odd_docs, no_docs):
    found = packing.pack_texts(odd_docs).collect()
    check([(r.sequence_id, r.offset, r.length) for r in found], packing.CAPACITY)
    assert sum(r.piece == 0 for r in found) == odd_docs.count()
    assert [r.length for r in found if r.doc_id in (2, 3, 4)] == [1, 1, 1]
    assert packing.pack_texts(no_docs).count() == 0
