"""Declared schemas of the workflow's tables and a reader that never infers types.

Every reader selects columns by name with a fixed ``StructType``, so Parquet column pruning and
filter pushdown reach the scan, and a changed upstream type fails loudly instead of silently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

PHOTOS = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("taken_at", NTZ),
    T.StructField("received_at", NTZ),
])

DETECTIONS = T.StructType([
    T.StructField("det_id", T.LongType()),
    T.StructField("photo_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("fx1", T.DoubleType()),
    T.StructField("fy1", T.DoubleType()),
    T.StructField("fx2", T.DoubleType()),
    T.StructField("fy2", T.DoubleType()),
    T.StructField("conf", T.DoubleType()),
    T.StructField("logit_a", T.DoubleType()),
    T.StructField("logit_b", T.DoubleType()),
    T.StructField("detected_at", NTZ),
])

ANNOTATIONS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("bbox", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("exported_at", NTZ),
])

PHOTO_VECTORS = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("vec", T.ArrayType(T.FloatType())),
    T.StructField("computed_at", NTZ),
])

PHOTO_FILES = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

TRAIN_LOG = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("logged_at", NTZ),
])

CHECKPOINT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("saved_at", NTZ),
])

TRAIN_CONFIGS = T.StructType([
    T.StructField("config_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("image_size", T.IntegerType()),
    T.StructField("train_batch_size", T.IntegerType()),
    T.StructField("valid_batch_size", T.IntegerType()),
    T.StructField("acc_steps", T.IntegerType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("wd", T.DoubleType()),
    T.StructField("n_epochs", T.IntegerType()),
    T.StructField("n_warmup_steps", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("p_neg_class", T.DoubleType()),
    T.StructField("p_resize", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("split_col", T.StringType()),
    T.StructField("cross_val_num", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "photos": PHOTOS,
    "detections": DETECTIONS,
    "annotations": ANNOTATIONS,
    "photo_vectors": PHOTO_VECTORS,
    "photo_files": PHOTO_FILES,
    "train_log": TRAIN_LOG,
    "checkpoint_files": CHECKPOINT_FILES,
    "train_configs": TRAIN_CONFIGS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the workflow's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
