"""Dataset-building jobs: annotation checks, pixel tables and leakage-safe splits.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototriage.functions.names import with_extension
from phototriage.operators import annotations as ann
from phototriage.operators import splits
from phototriage.sources.annotation_files import read_annotation_files
from phototriage.sources.tables import read_table

PIXEL_COLS = ("name", "box_idx", "photo_id", "width", "height", "xc", "yc", "w", "h",
              "x1", "y1", "x2", "y2", "label")
DEFAULT_SEED = 5


def _ann(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "annotations"), read_table(spark, data_dir, "photos")


def annotation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid annotation rows with pixel corners and the raw columns kept for exports."""
    annotations, photos = _ann(spark, data_dir)
    return ann.pixel_boxes(ann.valid_boxes(annotations, photos))


def annotation_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid annotation rows with their image size and integer pixel corners."""
    return annotation_rows(spark, data_dir).select(*PIXEL_COLS)


def annotation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every annotation row that cannot be used, with the first reason it fails."""
    annotations, photos = _ann(spark, data_dir)
    return ann.quarantine(annotations, photos)


def attach_image_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every annotation row with its image size and a match status."""
    annotations, photos = _ann(spark, data_dir)
    return ann.attach_image_size(annotations, photos).select(
        "name", "bbox", "label", "n_matches", "photo_id", "width", "height", "status")


def detector_pixel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector export's pixel table (truncate centre and size, then halve with floor)."""
    annotations, photos = _ann(spark, data_dir)
    return ann.detector_pixels(ann.valid_boxes(annotations, photos))


def import_annotation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All annotation CSV files as one table in the order of their records; broken records have a reason."""
    return read_annotation_files(spark.read.parquet(f"{data_dir}/annotation_files.parquet"))


def random_image_split(spark: SparkSession, data_dir: str, val_fraction: float = 0.2,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """One repeatable draw per annotated image name: train or val."""
    return splits.random_image_split(annotation_pixels(spark, data_dir), val_fraction, seed)


def assign_folds(df: DataFrame, k: int = 5, key: str = "photo_id", out: str = "fold") -> DataFrame:
    """Deterministic k-fold assignment by image: ``key mod k``, so an image never straddles folds."""
    return df.withColumn(out, F.pmod(F.col(key), F.lit(k)).cast("int"))


def cross_validation_view(spark: SparkSession, data_dir: str, config: str = "vit_small_cv") -> DataFrame:
    """Rows of the fold named by a training configuration, tagged 'train' or 'val'."""
    configs = read_table(spark, data_dir, "train_configs").filter(F.col("config_name") == config)
    row = configs.select("cross_val_num").first()
    if row is None or row.cross_val_num is None:
        raise ValueError(f"configuration {config!r} names no cross-validation fold")
    rows = assign_folds(annotation_pixels(spark, data_dir))
    return splits.fold_modes(rows, "fold", int(row.cross_val_num)).select(
        "mode", "name", "box_idx", "fold", "label")


def detector_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per image name of the detector training set with its label text, '' for a background."""
    annotations, photos = _ann(spark, data_dir)
    valid = ann.valid_boxes(annotations, photos)
    line = F.concat(F.col("label").cast("string"), F.lit(" "), F.regexp_replace("bbox", ",", " "))
    labelled = valid.groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct("box_idx", line.alias("line")))).alias("_lines"))
    labelled = labelled.select("name", F.array_join(F.transform("_lines", lambda s: s["line"]), "\n").alias("label_text"))
    backgrounds = photos.filter((F.col("folder") == "images_empty") & F.col("width").isNotNull()
                                & F.col("height").isNotNull()).select("name").distinct()
    # An empty frame wins over a labelled image of the same name: it is written last.
    kept_labelled = labelled.join(backgrounds, "name", "left_anti")
    items = kept_labelled.unionByName(backgrounds.withColumn("label_text", F.lit("")))
    return items.select("name", "label_text", F.concat(F.lit("images/"), F.col("name")).alias("path"),
                        F.concat(F.lit("labels/"), with_extension(F.col("name"), "txt")).alias("label_path"))


def detector_dataset(spark: SparkSession, data_dir: str, val_fraction: float = 0.1,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Detector training set: label text per labelled image, backgrounds, seeded exact split."""
    split = splits.exact_split(detector_items(spark, data_dir), val_fraction, seed)
    return split.select("name", "label_text", "split", "path", "label_path")


build_detector_dataset = detector_dataset


# Reference SQL (DuckDB, tables registered as views under their names); the tests compare
# each job with its statement.

_FIELD = "trim(string_split(bbox, ',')[{i}])"
_NUM = "TRY_CAST(" + _FIELD + " AS DOUBLE)"
_BBOX_OK = ("(bbox IS NOT NULL AND len(string_split(bbox, ',')) = 4 AND "
            + " AND ".join(f"coalesce(isfinite({_NUM.format(i=i)}), false)" for i in range(1, 5)) + ")")

ANNOTATION_CHECKS_SQL = f"""
WITH sizes AS (
  SELECT name, count(*) AS n_matches, any_value(photo_id) AS pid, any_value(width) AS w,
         any_value(height) AS h
  FROM photos WHERE folder = 'images' GROUP BY name),
checked AS (
  SELECT a.*, coalesce(s.n_matches, 0) AS n_matches,
         CASE WHEN s.n_matches = 1 AND s.w IS NOT NULL AND s.h IS NOT NULL THEN s.pid END AS photo_id,
         CASE WHEN s.n_matches = 1 AND s.w IS NOT NULL AND s.h IS NOT NULL THEN s.w END AS width,
         CASE WHEN s.n_matches = 1 AND s.w IS NOT NULL AND s.h IS NOT NULL THEN s.h END AS height,
         CASE WHEN coalesce(s.n_matches, 0) = 0 THEN 'missing'
              WHEN s.n_matches > 1 THEN 'ambiguous'
              WHEN s.w IS NULL OR s.h IS NULL THEN 'unreadable' ELSE 'ok' END AS status
  FROM annotations a LEFT JOIN sizes s ON a.name = s.name),
reasoned AS (
  SELECT *, CASE WHEN NOT {_BBOX_OK} THEN 'bad_bbox'
                 WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
                 WHEN status = 'missing' THEN 'no_image'
                 WHEN status = 'ambiguous' THEN 'ambiguous_image'
                 WHEN status = 'unreadable' THEN 'unreadable_image' END AS reason
  FROM checked)
"""

ATTACH_IMAGE_SIZE_SQL = ANNOTATION_CHECKS_SQL + """
SELECT name, bbox, label, n_matches, photo_id, width, height, status FROM reasoned
"""

ANNOTATION_QUARANTINE_SQL = ANNOTATION_CHECKS_SQL + """
SELECT name, bbox, label, annotator, exported_at, reason FROM reasoned WHERE reason IS NOT NULL
"""

_VALID_ROWS_SQL = ANNOTATION_CHECKS_SQL + f"""
, valid AS (
  SELECT name, photo_id, width, height, label, bbox,
         {_NUM.format(i=1)} AS xc, {_NUM.format(i=2)} AS yc, {_NUM.format(i=3)} AS w, {_NUM.format(i=4)} AS h,
         CAST(row_number() OVER (PARTITION BY name ORDER BY bbox, label, annotator, exported_at) - 1 AS INTEGER) AS box_idx
  FROM reasoned WHERE reason IS NULL)
"""

ANNOTATION_PIXELS_SQL = _VALID_ROWS_SQL + """
SELECT name, box_idx, photo_id, width, height, xc, yc, w, h,
       CAST(trunc((xc - w / 2) * width) AS INTEGER) AS x1,
       CAST(trunc((yc - h / 2) * height) AS INTEGER) AS y1,
       CAST(trunc((xc + w / 2) * width) AS INTEGER) AS x2,
       CAST(trunc((yc + h / 2) * height) AS INTEGER) AS y2, label
FROM valid
"""

DETECTOR_PIXEL_TABLE_SQL = _VALID_ROWS_SQL + """
, centres AS (
  SELECT name, box_idx, label,
         CAST(trunc(xc * width) AS INTEGER) AS x_center, CAST(trunc(yc * height) AS INTEGER) AS y_center,
         CAST(trunc(w * width) AS INTEGER) AS w_bbox, CAST(trunc(h * height) AS INTEGER) AS h_bbox
  FROM valid)
SELECT name, box_idx, label, x_center, y_center, w_bbox, h_bbox,
       CAST(x_center - floor(w_bbox / 2.0) AS INTEGER) AS x1,
       CAST(y_center - floor(h_bbox / 2.0) AS INTEGER) AS y1,
       CAST(x_center - floor(w_bbox / 2.0) + w_bbox AS INTEGER) AS x2,
       CAST(y_center - floor(h_bbox / 2.0) + h_bbox AS INTEGER) AS y2
FROM centres
"""


def _draw_sql(seed: int, purpose: str, key: str) -> str:
    """The keyed uniform draw of :mod:`phototriage.functions.keyed`, in DuckDB."""
    return f"(('0x' || substr(md5('{seed}:{purpose}:' || {key}), 1, 8))::BIGINT / 4294967296.0)"


RANDOM_IMAGE_SPLIT_SQL = _VALID_ROWS_SQL + f"""
SELECT name, CASE WHEN {_draw_sql(DEFAULT_SEED, 'image_split', 'name')} > 0.2 THEN 'train' ELSE 'val' END AS split
FROM (SELECT DISTINCT name FROM valid)
"""

CROSS_VALIDATION_VIEW_SQL = _VALID_ROWS_SQL + """
SELECT CASE WHEN CAST(photo_id % 5 AS INTEGER) = (SELECT cross_val_num FROM train_configs
                                                WHERE config_name = 'vit_small_cv')
            THEN 'val' ELSE 'train' END AS mode,
       name, box_idx, CAST(photo_id % 5 AS INTEGER) AS fold, label
FROM valid
"""

BUILD_DETECTOR_DATASET_SQL = _VALID_ROWS_SQL + f"""
, labelled AS (
  SELECT name, string_agg(CAST(label AS VARCHAR) || ' ' || replace(bbox, ',', ' '), chr(10) ORDER BY box_idx) AS label_text
  FROM valid GROUP BY name),
backgrounds AS (
  SELECT DISTINCT name FROM photos
  WHERE folder = 'images_empty' AND width IS NOT NULL AND height IS NOT NULL),
items AS (
  SELECT name, label_text FROM labelled WHERE name NOT IN (SELECT name FROM backgrounds)
  UNION ALL SELECT name, '' FROM backgrounds),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY {_draw_sql(DEFAULT_SEED, 'exact_split', 'name')}, name) AS r,
         count(*) OVER () AS n
  FROM items)
SELECT name, label_text, CASE WHEN r <= ceil(n / 10.0) THEN 'val' ELSE 'train' END AS split,
       'images/' || name AS path,
       'labels/' || CASE WHEN strpos(name, '.') > 0 THEN regexp_extract(name, '^(.*)[.][^.]*$', 1)
                         ELSE name END || '.txt' AS label_path
FROM ranked
"""
