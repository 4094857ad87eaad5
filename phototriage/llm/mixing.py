"""Mixes sources to target shares by drawing fixed-length blocks of words.

The words of a source form one long row, cut into blocks.  Every source's share of the mix is a
number of slots, each filled by one block.  Slots are dealt to output shards by multinomial draws,
and a pseudorandom permutation of the source's block numbers says which block fills which slot, so
a source is used up evenly before any block of it comes again.  Shards need nothing but the totals
by source: each one finds its own counts and fills its slots by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototriage.llm.common import WORD, first_of_each, materialise, row_key, running_start, text_blocks, with_row_key

BLOCK_WORDS = 256
SHARD_SLOTS = 4096
MOST_USES = 3
CYCLE = (5.0, 2.0, 1.0)


def cycle_weights(n: int) -> list[float]:
    """Weights 5, 2, 1, repeating, for ``n`` sources in order."""
    return [CYCLE[i % len(CYCLE)] for i in range(n)]


def share_out(sizes: np.ndarray, weights: np.ndarray, most_uses: int = MOST_USES) -> np.ndarray:
    """Targets by weight that add up to all ``sizes``, none above ``most_uses`` times its size.

    What a capped source can't take is shared by weight among the others, until none is above.
    """
    caps, targets = most_uses * sizes.astype(float), np.zeros(len(sizes))
    open_ = (weights > 0) & (sizes > 0)
    rest = float(sizes.sum())
    while open_.any() and rest > 0:
        share = np.where(open_, weights, 0) * (rest / weights[open_].sum())
        over = open_ & (share > caps)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over] = caps[over]
        rest -= caps[over].sum()
        open_ &= ~over
    return targets


def permuted(index: np.ndarray, n: int, seed: int | list[int]) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(n)`` takes each ``index``.

    A Feistel network permutes the next power of four; values beyond ``n`` go round again.
    """
    half = max(1, (max(1, n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.SeedSequence(seed).generate_state(4, np.uint64) | np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * key
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = out >= np.uint64(n)
    return out.astype(np.int64)


def shard_slots(shard: int, shards: int, slots: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First slot and number of slots of each source in ``shard``.

    The slots of each source are dealt to all shards alike: a multinomial draw, made by halving the
    range of shards.  A draw depends on the seed and its range alone, so all shards agree on it.
    """
    first, count, low, high = np.zeros_like(slots), slots.copy(), 0, shards
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = rng.binomial(count, (mid - low) / (high - low))
        if shard < mid:
            count, high = left, mid
        else:
            first, count, low = first + left, count - left, mid
    return first, count


def drawn_blocks(spark, sizes: np.ndarray, words: np.ndarray, block: int, seed: int) -> DataFrame:
    """``source_no, block, uses, part``: each block drawn, how often the source was used up before,
    and how many of its words the slot takes.

    ``words`` of each source are taken to the word: the last slot takes part of a block.  The
    shorter block at a source's end comes last in each round through the source.
    """
    blocks = -(-sizes // block)
    rounds = words // np.maximum(sizes, 1)
    rest = words - rounds * sizes
    slots = rounds * blocks + -(-rest // block)
    shards = max(1, int(-(-slots.sum() // SHARD_SLOTS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                for s, (first, count) in enumerate(zip(*shard_slots(shard, shards, slots, seed))):
                    if not count:
                        continue
                    slot = np.arange(first, first + count)
                    use, at = np.divmod(slot, blocks[s])
                    chosen, full = at.copy(), blocks[s] - 1
                    for u in np.unique(use):
                        inner = (use == u) & (at < full)
                        chosen[inner] = permuted(at[inner], int(full), [seed, s, int(u)])
                    part = np.minimum(block, sizes[s] - chosen * block)
                    part = np.where(use < rounds[s], part, np.minimum(part, rest[s] - at * block))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(count, s, np.int32)), pa.array(chosen), pa.array(use), pa.array(part)],
                        names=["source_no", "block", "use", "part"])

    return spark.range(0, shards, 1, min(shards, 1 + shards // 4)).mapInArrow(
        run, "source_no int, block bigint, use bigint, part bigint")


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Callable[[int], list[float]] = cycle_weights, most_uses: int = MOST_USES,
                block: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of each row of ``docs``, and the word ranges it takes.

    The first table has, for every row, ``id, id_key, text_key, source_no, start, size,
    source_size, target, taken``; the second ``id_key, text_key, use, low, high``: words ``low`` to
    ``high`` (not included) of the text, taken when its source is gone through for the ``use``-th time.

    ``weights`` gives the weight of each source, ordered by code point with null last.  Null and
    empty texts have size 0.  The totals by source, one small row each, pass through the driver.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).cast("bigint").alias("id"), *row_key(id_col, text_col),
                        F.col(source_col).cast("string").alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sized = materialise(sized, "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = np.array([r.size for r in totals], np.int64)
    targets = share_out(sizes, np.array(weights(len(totals)), float), most_uses)
    words = np.minimum(np.rint(targets).astype(np.int64), most_uses * sizes)
    sources = spark.createDataFrame(
        [(i, r.source, r.size, float(t)) for i, (r, t) in enumerate(zip(totals, targets))],
        "source_no int, source string, source_size bigint, target double")
    same = sized["source"].eqNullSafe(sources["source"])
    placed = sized.join(F.broadcast(sources) if len(totals) < 10_000 else sources, same).drop("source")
    placed = materialise(running_start(placed, "source_no", ["id_key", "text_key"], "size", "start",
                                       sum(r.n for r in totals)), "mix-rows")
    spans = placed.filter("size > 0").select("id_key", "text_key", "source_no", "start", "size", F.explode(
        F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))).alias("block"))
    low = F.greatest(F.lit(0), F.col("block") * block - F.col("start"))
    high = F.least("size", F.col("block") * block + F.col("part") - F.col("start"))
    # The drawn blocks grow with the input, which Spark can't tell from the short range they start from.
    ranges = spans.join(drawn_blocks(spark, sizes, words, block, seed).hint("merge"), ["source_no", "block"]).withColumn(
        "low", low).withColumn("high", high).filter("high > low")
    row = ["id_key", "text_key", "source_no", "start"]
    taken = ranges.groupBy(*row).agg(F.sum(F.col("high") - F.col("low")).alias("taken"))
    found = placed.join(taken, row, "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return found, ranges.select("id_key", "text_key", "use", "low", "high")


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """Words that a mix of the sources at weights 5, 2, 1 takes of every document."""
    found, _ = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each unbroken run of words taken.

    A text taken whole stays as it is, once for each time it is taken; of one taken in part, the
    runs of words that were drawn stay, with the white space between them, and ``n_chars``, where
    there is such a column, is their length.  Texts without words are not part of a mix.
    """
    _, ranges = mix_sources(docs, **options)
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    runs = ranges.groupBy("id_key", "text_key").agg(F.sort_array(F.collect_list(F.struct("use", "low", "high"))).alias("runs"))
    rows = first_of_each(with_row_key(docs, id_col, text_col).join(materialise(runs, "mix-runs"), ["id_key", "text_key"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, "text"):
                texts, owners = [], []
                for i, (text, runs) in enumerate(zip(part.column("text").to_pylist(), part.column("runs").to_pylist())):
                    for piece in taken_runs(text, runs):
                        texts.append(piece)
                        owners.append(i)
                yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(owners, pa.int64())), pa.array(texts, pa.string())],
                                                 names=["row", "taken"])

    slim = F.col("row").dropFields(f"`{text_col}`") if len(docs.columns) > 1 else F.col("row")
    rows = rows.select(slim.alias("row"), "text", "runs")
    found = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, taken string")
    changed = {text_col: F.col("taken"), "n_chars": F.length("taken").cast("bigint")}
    return found.select(*[(changed[c] if c in changed else F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c)
                          for c in docs.columns])


def taken_runs(text: str, runs: list[dict]) -> Iterator[str]:
    """The parts of ``text`` that ``runs`` of word numbers take, runs that touch joined into one.

    Copies of a row bring the same words for the same ``use``; each run is then taken anew.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    space = np.concatenate([[True], (data == 32) | (data >= 9) & (data <= 13), [True]])
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    joined: list[list[int]] = []
    for r in runs:
        if joined and joined[-1][0] == r["use"] and joined[-1][2] == r["low"]:
            joined[-1][2] = r["high"]
        else:
            joined.append([r["use"], r["low"], r["high"]])
    for _, low, high in joined:
        whole = low == 0 and high == len(starts)
        yield text if whole else data[starts[low]:ends[high - 1]].tobytes().decode()
