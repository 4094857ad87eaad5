"""Annotation rows: validation, image-size lookup and pixel conversion.

A raw annotation export holds one row per hand-drawn box.  The rows are checked in a fixed
order (box text, label, image lookup), and every row ends up either in the valid table or in
the quarantine with the first reason it fails -- never in both, never in neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phototriage.functions.boxes import bbox_is_valid, corners_from_centre, parse_bbox, pixel_centres

ANNOTATED_FOLDER = "images"
ANNOTATION_COLS = ("name", "bbox", "label", "annotator", "exported_at")


def image_sizes(photos: DataFrame, folder: str = ANNOTATED_FOLDER) -> DataFrame:
    """Per exact name in ``folder``: how many photos carry it, and the size of a single one."""
    grouped = photos.filter(F.col("folder") == F.lit(folder)).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.first("photo_id").alias("_pid"), F.first("width").alias("_w"),
        F.first("height").alias("_h"))
    single = F.col("n_matches") == 1
    return grouped.select(
        "name", "n_matches",
        F.when(single, F.col("_pid")).alias("m_photo_id"),
        F.when(single, F.col("_w")).alias("m_width"),
        F.when(single, F.col("_h")).alias("m_height"))


def attach_image_size(annotations: DataFrame, photos: DataFrame,
                      folder: str = ANNOTATED_FOLDER) -> DataFrame:
    """Every annotation row with ``n_matches``, its single image's size and a ``status``.

    The photo side is reduced to one row per name before the join, so the join is
    many-to-one and never multiplies annotation rows.
    """
    sizes = image_sizes(photos, folder)
    joined = annotations.join(sizes, "name", "left")
    n = F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint")
    sized = F.col("m_width").isNotNull() & F.col("m_height").isNotNull()
    status = (F.when(n == 0, "missing").when(n > 1, "ambiguous")
              .when(~sized, "unreadable").otherwise("ok"))
    ok = status == "ok"
    return joined.select(
        *ANNOTATION_COLS, n.alias("n_matches"),
        F.when(ok, F.col("m_photo_id")).alias("photo_id"),
        F.when(ok, F.col("m_width")).alias("width"),
        F.when(ok, F.col("m_height")).alias("height"),
        status.alias("status"))


def with_reason(annotations: DataFrame, photos: DataFrame, folder: str = ANNOTATED_FOLDER) -> DataFrame:
    """Annotation rows with parsed fields, image size and ``reason`` (null for a valid row)."""
    sized = attach_image_size(annotations, photos, folder)
    xc, yc, w, h = parse_bbox(F.col("bbox"))
    label_ok = F.coalesce(F.col("label").isin(0, 1), F.lit(False))
    reason = (F.when(~bbox_is_valid(F.col("bbox")), "bad_bbox")
              .when(~label_ok, "bad_label")
              .when(F.col("status") == "missing", "no_image")
              .when(F.col("status") == "ambiguous", "ambiguous_image")
              .when(F.col("status") == "unreadable", "unreadable_image"))
    return sized.select("*", xc.alias("xc"), yc.alias("yc"), w.alias("w"), h.alias("h"),
                        reason.alias("reason"))


def quarantine(annotations: DataFrame, photos: DataFrame, folder: str = ANNOTATED_FOLDER) -> DataFrame:
    """Rows that cannot be used, with the original columns and the first reason."""
    return with_reason(annotations, photos, folder).filter(F.col("reason").isNotNull()).select(
        *ANNOTATION_COLS, "reason")


def valid_boxes(annotations: DataFrame, photos: DataFrame, folder: str = ANNOTATED_FOLDER) -> DataFrame:
    """Valid rows with ``box_idx``: their rank within the image by the row's own content.

    Repeated rows stay and take consecutive ranks.  The window is per image name and an image
    holds a bounded number of hand-drawn boxes.
    """
    valid = with_reason(annotations, photos, folder).filter(F.col("reason").isNull())
    order = Window.partitionBy("name").orderBy("bbox", "label", "annotator", "exported_at")
    return valid.withColumn("box_idx", (F.row_number().over(order) - 1).cast("int"))


def pixel_boxes(valid: DataFrame) -> DataFrame:
    """Integer pixel corners ``trunc((c -/+ size/2)·dim)`` of valid rows, unclamped."""
    x1, y1, x2, y2 = corners_from_centre(F.col("xc"), F.col("yc"), F.col("w"), F.col("h"),
                                         F.col("width"), F.col("height"))
    return valid.select("name", "box_idx", "photo_id", "width", "height", "xc", "yc", "w", "h",
                        x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"), "label",
                        "bbox", "annotator", "exported_at")


def detector_pixels(valid: DataFrame) -> DataFrame:
    """The detector export's pixel table: truncated centre and size, corners by floor halving."""
    parts = pixel_centres(F.col("xc"), F.col("yc"), F.col("w"), F.col("h"),
                          F.col("width"), F.col("height"))
    return valid.select("name", "box_idx", "label",
                        *[parts[k].alias(k) for k in ("x_center", "y_center", "w_bbox", "h_bbox",
                                                      "x1", "y1", "x2", "y2")])
