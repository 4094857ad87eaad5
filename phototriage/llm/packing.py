"""Packs tokenised documents into as few fixed-length training sequences as it can.

Where a piece goes depends on its length alone, so the packing is solved on the histogram of
lengths, which has at most one entry for each length up to the capacity however many documents
there are.  The result is a short list of placements: runs of pieces of one length, in rank order,
that go to a run of sequences at one offset.  Each piece finds its place from its length and its
rank among the pieces of that length.

Pieces longer than a third of a sequence fit at most twice into one: the longest left is matched
with the longest that still fits beside it.  Shorter pieces then go, longest first, to the fullest
sequence that still has room.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototriage.llm.common import materialise, running_start, text_blocks

CAPACITY = 2048
END_ID = 0
TOKENIZER = "word_bpe_49k.json"
PLACEMENT = ("length", "rank", "count", "in_each", "sequence", "offset")


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[np.ndarray, int]:
    """Placements (columns ``PLACEMENT``) for ``counts`` pieces of each length, and the sequences used.

    A placement puts ``count`` pieces, from ``rank`` on, into sequences from ``sequence`` on,
    ``in_each`` of them side by side from ``offset`` on.
    """
    left = {n: c for n, c in counts.items() if c}
    taken = dict.fromkeys(left, 0)
    placements: list[tuple[int, ...]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, how many)
    gaps: list[int] = []
    used = 0

    def add(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in room:
                room[gap] = []
                insort(gaps, gap)
            room[gap].append((first, n))

    def place(length: int, count: int, in_each: int, sequence: int, offset: int) -> None:
        placements.append((length, taken[length], count, in_each, sequence, offset))
        taken[length] += count
        left[length] -= count

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        k = bisect_left(large, capacity - longest + 1) - 1
        while k >= 0 and left[large[k]] < (2 if large[k] == longest else 1):
            k -= 1
        partner = large[k] if k >= 0 else 0
        n = left[longest] if not partner else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        place(longest, n, 1, used, 0)
        if partner:
            place(partner, n, 1, used, longest)
        add(capacity - longest - partner, used, n)
        used += n
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(gaps, length)
            if k == len(gaps):
                add(capacity, used, -(-left[length] // (capacity // length)))
                used += room[capacity][-1][1]
                continue
            gap = gaps[k]
            first, n = room[gap].pop()
            if not room[gap]:
                del room[gap]
                gaps.pop(k)
            each = gap // length
            full = min(n, left[length] // each)
            if full:
                place(length, full * each, each, first, capacity - gap)
                add(gap - each * length, first, full)
            if full < n and (rest := min(left[length], each)):
                place(length, rest, rest, first + full, capacity - gap)
                add(gap - rest * length, first + full, 1)
                full += 1
            add(gap, first + full, n - full)
    return np.array(placements, np.int64).reshape(-1, len(PLACEMENT)), used


class WordIds(dict):
    """Ids of texts, as unsigned 32-bit numbers (little-endian, like the machines), by way of their words' ids.

    The tokenizer never joins characters across ASCII white space, nor Latin letters with the marks
    below, so a text's ids are those of its words in turn, and a word's are those of its letters and
    and of the marks at its end.  A word is encoded when it first turns up; at ``MOST_WORDS`` words
    the store starts afresh, and words over ``LONGEST`` bytes are never stored, so it stays below some
    400 MB in any script.  Keys are words as UTF-8.
    """

    MOST_WORDS, LONGEST = 1_000_000, 48
    MARKS = ".,;:!?%*&$#|"

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer, self.merges = tokenizer, tokenizer.model.tokenize
        self.stems: dict[str, bytes] = {"": b""}
        # How the tokenizer spells accented letters before it merges.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(128, 256) if chr(c).isalpha()}

    def _plain(self, text: str) -> bytes:
        """Ids of any text, by all steps of the tokenizer."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, raw: bytes) -> bytes:
        if len(raw) > self.LONGEST:
            return self._plain(raw.decode())
        self[raw] = ids = self._word(raw.decode())
        return ids

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(self.MARKS)
        if not (stem.isalpha() and max(stem) < "\u0100"):
            return self._plain(word)
        marks, stem = word[len(stem):], stem.lower()
        if stem not in self.stems:
            self.stems[stem] = array("I", [t.id for t in self.merges(stem.translate(self.spelling))]).tobytes()
        if marks not in self.stems:
            self.stems[marks] = self._plain(marks)
        return self.stems[stem] + self.stems[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) > self.MOST_WORDS:
            self.clear()
            self.stems = {"": b""}
        return [b"".join(map(self.__getitem__, t.encode().split())) for t in texts]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """Ids by the tokenizer in the file ``path``; one store for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_file(path))


def token_pieces(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
                 capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every text's ids and the end id, cut at ``capacity``.

    ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR of each Python worker.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_ids(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = []
                for doc_id, ids in zip(block.column("doc_id").to_pylist(), coder.encode(block.column("text").to_pylist())):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        found.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (a stored table with ``doc_id, piece, length``) with ``sequence_id`` and ``offset``."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one for each length
    plan, _ = plan_packing(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    ranked = running_start(pieces.withColumn("_one", F.lit(1)).withColumn("_id", F.coalesce("doc_id", F.lit(-1))), "length",
                           ["_id", "piece", "ids_crc32"], "_one", "_rank", sum(counts.values())).drop("_one", "_id")
    # Placements of a length lie together in rank order: one search finds the last that begins at or before a piece.
    starts = plan[:, 0] * (1 << 50) + plan[:, 1]
    kept = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            _, first, _, each, sequence, offset = plan[np.searchsorted(starts, length * (1 << 50) + rank, "right") - 1].T
            step = rank - first
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(sequence + step // each), pa.array(offset + step % each * length)],
                names=[*kept, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*pieces.columns, "_rank").mapInArrow(run, f"{schema}, sequence_id bigint, offset bigint")


def pack_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
               capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of each text of ``docs``, with its sequence and its place there.

    Null and empty texts are a single end id.  Repeated rows are packed as often as they occur.
    """
    pieces = token_pieces(docs, id_col=id_col, text_col=text_col, tokenizer_dir=tokenizer_dir, capacity=capacity)
    return place_pieces(materialise(pieces, "token-pieces"), capacity)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
