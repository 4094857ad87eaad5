"""Annotation CSV files, raw or enriched, as one table that keeps each file's row order.

Files are cut into records and fields by built-in functions, since records may hold line breaks, the
order of columns differs between files, and broken records must come back as they stand there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phototriage.functions.boxes import bbox_is_valid

QUOTED = r'"(?:[^"]++|"")*+"'
# A record ends at a line end outside quotes.  An empty line is no record.
RECORD = rf'(?:{QUOTED}|[^"\r\n]++|"|\r(?!\n))++'
# With a comma put before the first field, each field begins with one.
FIELD = rf",({QUOTED}|[^,]*+)"
REQUIRED = ("Name", "Bbox", "Class")
WHOLE_NUMBERS = {"x1": "int", "y1": "int", "x2": "int", "y2": "int", "cluster_dbscan": "bigint"}
VALUES = ("name", "bbox", "label", "x1", "y1", "x2", "y2", "split", "cluster_dbscan", "split_dbscan")


def fields(record: Column) -> Column:
    """The fields of a record without their quotes."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))
    return F.transform(parts, lambda p: F.when(
        p.startswith('"') & p.endswith('"') & (F.length(p) > 1),
        F.replace(F.substring(p, F.lit(2), F.length(p) - 2), F.lit('""'), F.lit('"'))).otherwise(p))


def read_annotation_files(files: DataFrame) -> DataFrame:
    """One row per record of ``files`` (``path``, ``content`` as text), repeated ones included.

    ``row_idx`` numbers a file's records after the header from 0.  A record that can't be used has a
    ``reason`` and its text in ``raw`` instead of values: 'header' (the file lacks a required column),
    'fields' (more or fewer than the header), 'bad_bbox' or 'bad_label'.  ``box_idx`` numbers the good
    rows of one file and name in file order.
    """
    content = F.regexp_replace("content", "^\ufeff", "")
    records = files.select("path", F.regexp_extract_all(content, F.lit(RECORD), F.lit(0)).alias("records"))
    # The header is read before the records part, else each of them would carry its whole file along.
    headed = records.select("path", fields(F.get("records", F.lit(0))).alias("header"), "records")
    rows = headed.select("path", "header", F.posexplode("records").alias("row_idx", "raw"))
    rows = rows.filter("row_idx > 0").withColumns({"row_idx": (F.col("row_idx") - 1).cast("bigint"), "values": fields(F.col("raw"))})

    def value(column: str) -> Column:
        at = F.array_position("header", column)
        return F.when(at > 0, F.get("values", (at - 1).cast("int")))

    label = value("Class").try_cast("double")
    has_header = F.forall(F.array(*map(F.lit, REQUIRED)), lambda c: F.array_contains("header", c))
    reason = (F.when(~F.coalesce(has_header, F.lit(False)), "header").when(F.size("values") != F.size("header"), "fields")
              .when(~bbox_is_valid(value("Bbox")), "bad_bbox").when(~F.coalesce(label.isin(0.0, 1.0), F.lit(False)), "bad_label"))
    found = {"name": value("Name"), "bbox": value("Bbox"), "label": label.cast("int")}
    found |= {c: value(c).try_cast("double").try_cast(kind) for c, kind in WHOLE_NUMBERS.items()}
    found |= {c: F.nullif(value(c), F.lit("")) for c in ("split", "split_dbscan")}
    # Labels that are no numbers of 32 bits never reach their cast: they have a reason.
    parsed = rows.withColumn("reason", reason).select("path", "row_idx", "raw", "reason", *[
        F.when(F.col("reason").isNull(), found[c]).alias(c) for c in VALUES])
    good = F.col("reason").isNull()
    place = F.row_number().over(Window.partitionBy("path", "name", good).orderBy("row_idx")) - 1
    return parsed.select("path", "row_idx", "name", F.when(good, place).cast("int").alias("box_idx"), *VALUES[1:],
                         "reason", F.when(~good, F.col("raw")).alias("raw"))
