"""Counts the pieces into which a unigram vocabulary splits each text, without making the pieces.

An Aho-Corasick automaton finds all vocabulary pieces in a word at once; for each place the best
score of a split up to there is carried on together with its number of pieces.  Candidates for a
place are tried from the longest piece to the shortest and only a better score replaces the one
before, which is how unigram tokenizers settle ties.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototriage.llm.common import text_blocks

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces in order of rank with their log-probabilities; control pieces and bytes score 0.

    A merge vocabulary has ranks for scores, which fall by whole steps; its pieces get
    log-probabilities by Zipf's law instead.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    odd = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(model))]
    scores = [model.get_score(i) for i in range(len(model))]
    ranked = all(s == round(s) for s in scores)
    return [(model.id_to_piece(i), 0.0 if o else -math.log(i + 1) if ranked else s) for i, (o, s) in enumerate(zip(odd, scores))]


class PieceCounter(dict):
    """Number of pieces by word (as UTF-8); words are counted when they first turn up.

    At ``MOST_WORDS`` words the store starts afresh; words over ``LONGEST`` bytes are never stored.
    """

    MOST_WORDS, LONGEST = 1_000_000, 48

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(s for _, s in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: bytes) -> int:
        n = self.count_pieces(SPACE + word.decode())
        if len(word) <= self.LONGEST:
            self[word] = n
        return n

    def count_pieces(self, text: str) -> int:
        """Pieces of the best split; a character outside the vocabulary counts its UTF-8 bytes."""
        n = len(text)
        score, pieces = [0.0] * (n + 1), [0] * (n + 1)
        done = 0

        def unknown_up_to(end: int) -> None:
            # Places no piece ends at are reached over a character that the vocabulary lacks.
            for i in range(done + 1, end):
                score[i], pieces[i] = score[i - 1] + self.unknown, pieces[i - 1] + len(text[i - 1].encode())

        best, single = None, False
        for last, (length, own) in self.automaton.iter(text):
            end = last + 1
            if end != done:
                self._close(text, done, best, single, score, pieces)
                unknown_up_to(end)
                done, best, single = end, None, False
            candidate = own + score[end - length]
            if best is None or candidate > best[0]:
                best = candidate, pieces[end - length] + 1
            single |= length == 1
        self._close(text, done, best, single, score, pieces)
        unknown_up_to(n + 1)
        return pieces[n]

    def _close(self, text: str, end: int, best, single: bool, score: list, pieces: list) -> None:
        """Settle place ``end``, where a character outside the vocabulary is the last candidate."""
        if best is None:
            return
        if not single and score[end - 1] + self.unknown > best[0]:
            best = score[end - 1] + self.unknown, pieces[end - 1] + len(text[end - 1].encode())
        score[end], pieces[end] = best

    def count(self, text: str) -> int:
        if len(self) > self.MOST_WORDS:
            self.clear()
        return sum(map(self.__getitem__, text.encode().split()))


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The counter for the vocabulary file ``path``; one for each Python worker."""
    return PieceCounter(read_vocabulary(path))


def count_tokens(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs``; null and empty texts have no tokens.

    White space separates words and each word begins with the vocabulary's mark for a blank.
    ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR of each Python worker.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            for block in text_blocks(batch, "text"):
                counts = [counter.count(t) for t in block.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(counts, pa.int64())],
                                                 names=["doc_id", "n_tokens"])

    return rows.mapInArrow(run, "doc_id bigint, n_tokens bigint")


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Unigram tokens in every document."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
