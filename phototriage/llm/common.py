"""What the text jobs share: whole rows kept beside working columns, text blocks, scratch tables.

Words are maximal runs of characters other than space and U+0009 to U+000D.  ``bytes.split()``
cuts UTF-8 text at exactly these characters, so words are handled as UTF-8 bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phototriage.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
# Text handed to NumPy at once: its working arrays take some tens of bytes for each text byte.
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1024


def materialise(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and return that table.

    ``options`` go to the Parquet writer.  Later reads neither repeat the work nor depend on the executors that did it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_blocks(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of ``BLOCK_ROWS`` rows at most whose texts hold about ``max_bytes`` (one longer text is a slice alone)."""
    start, held = 0, 0
    for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if i - start == BLOCK_ROWS or held and held + (n or 0) > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n or 0
    if batch.num_rows > start:
        yield batch.slice(start)


def with_row_key(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row, id, text, id_key, text_key``: each input row whole beside the columns the jobs use.

    The two keys are never null and find a row again in a join; rows that share them hold the
    same id and text.  Extra columns stay inside ``row``, where their names clash with nothing.
    """
    return df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
        *row_key(id_col, text_col))


def row_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    """The never-null join keys ``id_key`` and ``text_key`` of a row."""
    return (F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63))).alias("id_key"),
            F.xxhash64(F.col(text_col), F.col(text_col).isNull()).alias("text_key"))


def first_of_each(rows: DataFrame) -> DataFrame:
    """One of the rows that share ``id_key`` and ``text_key``: they are copies of each other."""
    same = Window.partitionBy("id_key", "text_key").orderBy(F.lit(1))
    return rows.withColumn("_n", F.row_number().over(same)).filter("_n = 1").drop("_n")


def running_start(df: DataFrame, group: str, order: list[str], weight: str, out: str, rows: int) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the earlier rows of the row's group.

    A group may hold most of the table, so it is cut into slices by a hash of the order
    columns; a window runs inside each slice, and the slices' totals give its start.  The order
    is by slice, then by ``order``: fixed by the rows alone, whatever the partitioning.  With as
    many slices as the root of ``rows``, the table's row count, no task has more than a few times
    that many rows of one group.  ``group`` must not be null.
    """
    df = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(max(1, math.isqrt(rows)))).cast("int"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(group, "_slice").agg(F.sum(weight).alias("_sum")).select(
        group, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_own", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return (df.join(starts, [group, "_slice"])
            .withColumn(out, (F.col("_start") + F.col("_own")).cast("bigint")).drop("_slice", "_start", "_own"))
