"""Global order without a single-task window.

``Window.orderBy(...)`` with no partition runs in one task.  Here rows are dealt to tasks by ranges of
the order key, sorted there and stored with their place; how many ranges there are follows the size
of the data.  The totals of the ranges, one small row each, give every range its start.  A rank is
then the start plus the place, and a running sum the start plus the sum within the range.

The order key must be unique per row for a deterministic result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phototriage.session import checkpoint_root

# Bits of a row's number that count rows within its range; those above number the ranges.
PLACE_BITS = 33
# Positions that one task looks back on from the end, unless that gives fewer than LEAST_RANGES tasks.
RANGE_ROWS, LEAST_RANGES = 1 << 20, 64


def in_ranges(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """``df`` sorted by ranges, stored, with ``_range`` and the place ``_at`` within it (from 0)."""
    checkpoint_root(df.sparkSession)
    placed = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).withColumn(
        "_id", F.monotonically_increasing_id()).checkpoint()
    return placed.select(*df.columns, F.shiftright("_id", PLACE_BITS).alias("_range"),
                         F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1).alias("_at"))


def _with_starts(ranged: DataFrame, sums: list[Column]) -> DataFrame:
    """``ranged`` with ``_s0, _s1, ...``: each of ``sums`` over all earlier ranges."""
    names = [f"_s{i}" for i in range(len(sums))]
    totals = sorted(ranged.groupBy("_range").agg(*[s.alias(n) for s, n in zip(sums, names)]).collect())  # one row a range
    starts, so_far = [], [0] * len(sums)
    for number, *own in totals:
        starts.append((number, *so_far))
        so_far = [a + (b or 0) for a, b in zip(so_far, own)]
    table = ranged.sparkSession.createDataFrame(starts, ", ".join(["_range bigint", *[f"{n} bigint" for n in names]]))
    return ranged.join(F.broadcast(table), "_range")


def with_running_sums(df: DataFrame, order_cols: list[str], weights: dict[str, Column], exclusive: bool = False) -> DataFrame:
    """Add one column per entry of ``weights``: the sum of that weight over rows ordered at or
    before this row (``exclusive`` leaves the row's own weight out).  All sums share one pass.

    Order columns ascend; negate a numeric column to order it descending.
    """
    ranged = in_ranges(df.withColumns({f"_w{i}": w for i, w in enumerate(weights.values())}), order_cols)
    ranged = _with_starts(ranged, [F.sum(f"_w{i}") for i in range(len(weights))])
    frame = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    sums = [(F.col(f"_s{i}") + F.coalesce(F.sum(f"_w{i}").over(frame), F.lit(0))).cast("bigint").alias(name)
            for i, name in enumerate(weights)]
    return ranged.select(*df.columns, *sums)


def with_running_sum(df: DataFrame, order_cols: list[str], weight: Column, out: str = "running", exclusive: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows ordered at or before this row."""
    return with_running_sums(df, order_cols, {out: weight}, exclusive=exclusive)


def with_global_rank(df: DataFrame, order_cols: list[str], out: str = "rank") -> DataFrame:
    """Add ``out``: the 1-based position of each row in the global order of ``order_cols``."""
    ranged = _with_starts(in_ranges(df, order_cols), [F.count(F.lit(1))])
    return ranged.select(*df.columns, (F.col("_s0") + F.col("_at") + 1).alias(out))


def with_suffix_max(df: DataFrame, position: str, value: str, out: str = "suffix_max") -> DataFrame:
    """Add ``out``: the largest ``value`` over rows whose ``position`` is at or after this row's.

    ``position`` must be a dense 1-based rank (as made by :func:`with_global_rank`).  A window runs
    inside ranges of positions; their maxima, one small row each, say what follows.
    """
    total = df.count()
    width = max(1, min(RANGE_ROWS, -(-total // LEAST_RANGES)))
    ranged = df.withColumn("_range", F.floor((F.col(position) - 1) / F.lit(width)).cast("bigint"))
    later, best = [], None
    for number, most in sorted(ranged.groupBy("_range").agg(F.max(value)).collect(), key=lambda r: -r[0]):
        later.append((number, best))
        best = most if best is None else best if most is None else max(best, most)
    table = df.sparkSession.createDataFrame(later, f"_range bigint, _later {df.schema[value].dataType.simpleString()}")
    # From the end on, since Spark goes through all later rows for each row of a frame that ends with the last one.
    frame = Window.partitionBy("_range").orderBy(F.desc(position)).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(F.broadcast(table), "_range")
    return joined.select(*df.columns, F.greatest(F.max(value).over(frame), F.col("_later")).alias(out))
