"""Greedy non-maximum suppression of detector boxes, per photo, on the JVM.

The boxes of one photo are gathered once (a photo holds a bounded number of detector boxes: the
detector emits at most a few hundred per image), sorted by confidence descending with the box id
breaking ties, and folded with the higher-order ``aggregate`` function: a box is appended to the
kept list unless its IoU with an already kept box exceeds the cut, and the fold stops adding
once ``max_boxes`` are kept.  No Python runs, and the only shuffle is the one grouping boxes by
photo.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototriage.functions.boxes import corners_fit, iou_expr

BOX_FIELDS = ("fx1", "fy1", "fx2", "fy2")


def kept_boxes_column(boxes: Column, iou: float, max_boxes: int | None) -> Column:
    """Fold a confidence-sorted array of box structs into the greedily kept boxes."""
    if not 0.0 <= iou <= 1.0:
        raise ValueError("iou must lie in [0, 1]")
    empty = F.filter(boxes, lambda b: F.lit(False))

    def step(acc: Column, b: Column) -> Column:
        clash = F.exists(acc, lambda k: iou_expr(k, b) > F.lit(float(iou)))
        room = F.lit(True) if max_boxes is None else F.size(acc) < F.lit(int(max_boxes))
        return F.when(room & ~clash, F.concat(acc, F.array(b))).otherwise(acc)

    return F.aggregate(boxes, empty, step)


def suppress_per_group(detections: DataFrame, group_cols: list[str], *, iou: float,
                       min_conf: float | None = 0.25, max_boxes: int | None = 300,
                       latest_col: str | None = "detected_at", id_col: str = "det_id",
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per group with ``kept``: the surviving boxes in kept order.

    Only rows carrying the group's latest ``latest_col`` take part (a re-run of the detector
    replaces the earlier run), then boxes under ``min_conf`` and boxes without usable corners (see
    :func:`unusable_boxes`) are dropped, then greedy suppression runs by confidence descending,
    ``id_col`` ascending.  Groups whose boxes are all dropped get an empty ``kept``.
    """
    fields = [(-F.col("conf")).alias("neg_conf"), F.col(id_col).alias("box_id")]
    fields += [F.col(c) for c in BOX_FIELDS] + [F.col("conf")]
    fields += [F.col(c) for c in carry]
    if latest_col is not None:
        fields.append(F.col(latest_col).alias("_at"))
    usable = corners_fit(*[F.col(c) for c in BOX_FIELDS])
    if min_conf is not None:
        usable = usable & (F.col("conf") >= F.lit(float(min_conf)))
    item = F.when(usable, F.struct(*fields))
    aggs = [F.collect_list(item).alias("_boxes")]
    if latest_col is not None:
        aggs.append(F.max(latest_col).alias("_latest"))
    grouped = detections.groupBy(*group_cols).agg(*aggs)
    boxes = F.col("_boxes")
    if latest_col is not None:
        boxes = F.filter(boxes, lambda b: b["_at"] == F.col("_latest"))
    ordered = F.array_sort(boxes)
    return grouped.select(*group_cols, kept_boxes_column(ordered, iou, max_boxes).alias("kept"))


def unusable_boxes(detections: DataFrame) -> DataFrame:
    """Detector rows that no job uses, since a corner is no number or far outside any picture, with the reason."""
    bad = ~corners_fit(*[F.col(c) for c in BOX_FIELDS])
    return detections.filter(bad).select("det_id", "photo_id", "run_id", *BOX_FIELDS, F.lit("bad_corner").alias("reason"))


def suppressed_rows(detections: DataFrame, *, group_col: str = "photo_id", iou: float = 0.3,
                    min_conf: float | None = 0.25, max_boxes: int | None = 300,
                    latest_col: str | None = "detected_at") -> DataFrame:
    """Kept boxes as rows: ``det_id, photo_id, rank, conf`` with ``rank`` the kept position."""
    kept = suppress_per_group(detections, [group_col], iou=iou, min_conf=min_conf,
                              max_boxes=max_boxes, latest_col=latest_col)
    return kept.select(group_col, F.posexplode("kept").alias("rank", "b")).select(
        F.col("b.box_id").alias("det_id"), F.col(group_col), F.col("rank").cast("int"),
        F.col("b.conf").alias("conf"))
