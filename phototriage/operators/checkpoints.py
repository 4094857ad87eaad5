"""Checkpoint catalogs: fields packed into file names, and the one file to keep per setting.

A trainer saves ``best_model#<image_size>#<model_name>#<split_col>#<score>.pth`` whenever the
validation score improves.  The name is the catalog; parsing it is a handful of string
expressions, and choosing the file to keep is a small window per setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phototriage.functions.boxes import DECIMAL_PATTERN

PREFIX = "best_model"
SUFFIX = ".pth"
SETTING = ("folder", "image_size", "model_name", "split_col")
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_checkpoint_names(files: DataFrame) -> DataFrame:
    """Parsed checkpoint files; names that do not follow the pattern give no row.

    The file name must end in ``.pth`` (exact case) and the rest must split on ``#`` into
    exactly five fields: ``best_model``, an integer image size, the model name, the split
    column and a finite score.
    """
    file_name = F.substring_index(F.col("path"), "/", -1)
    ok_suffix = file_name.endswith(SUFFIX)
    body = F.expr(f"left(substring_index(path, '/', -1), length(substring_index(path, '/', -1)) - {len(SUFFIX)})")
    parts = F.split(body, "#", -1)
    size_txt, score_txt = F.get(parts, 1), F.get(parts, 4)
    valid = (ok_suffix & (F.size(parts) == 5) & (F.get(parts, 0) == F.lit(PREFIX))
             & size_txt.rlike(INTEGER_PATTERN) & score_txt.rlike(DECIMAL_PATTERN))
    parsed = files.filter(ok_suffix).select(
        "path", "folder", "saved_at", parts.alias("_p"), valid.alias("_ok"))
    parsed = parsed.filter(F.coalesce(F.col("_ok"), F.lit(False)))
    score = F.get(F.col("_p"), 4).try_cast("double")
    return parsed.select(
        "path", "folder", F.get(F.col("_p"), 1).try_cast("int").alias("image_size"),
        F.get(F.col("_p"), 2).alias("model_name"), F.get(F.col("_p"), 3).alias("split_col"),
        score.alias("score"), "saved_at").filter(
        F.col("image_size").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score")
        & (F.abs(F.col("score")) != F.lit(float("inf"))))


def mark_best(parsed: DataFrame, setting: tuple[str, ...] = SETTING) -> DataFrame:
    """``keep`` is true for one file per setting: highest score, then earliest save, then path."""
    order = Window.partitionBy(*setting).orderBy(F.col("score").desc(), F.col("saved_at").asc(),
                                                 F.col("path").asc())
    return parsed.withColumn("keep", F.row_number().over(order) == 1)


def best_per_config(kept: DataFrame, configs: DataFrame) -> DataFrame:
    """For each configuration, the kept checkpoint of its model, image size and split column
    with the highest score (ties: earliest save, then smaller path)."""
    fitting = configs.select("config_name", "model_name", "image_size", "split_col").join(
        kept, ["model_name", "image_size", "split_col"])
    best = F.min_by(F.struct("path", "score", "saved_at"),
                    F.struct((-F.col("score")).alias("s"), F.col("saved_at"), F.col("path")))
    return fitting.groupBy("config_name").agg(best.alias("_b")).select(
        "config_name", "_b.path", "_b.score", "_b.saved_at")
