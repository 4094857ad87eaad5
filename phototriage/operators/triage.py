"""Photo triage: pick the photos to review, attach their kept boxes, decide, nest and count.

The review screen's rules are expressed as DataFrame operators:

* :func:`latest_photo_per_key` -- a re-sent name replaces the earlier upload.
* :func:`attach_kept_boxes`    -- the photo's latest detector run, confidence cut, suppression.
* :func:`nest_results`         -- pixel boxes, classes with the size rule, three aligned lists.
* :func:`triage_counts`        -- positive boxes, negative boxes, empty photos and their sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototriage.functions.decisions import decide, demote_small
from phototriage.operators.suppression import suppress_per_group

UPLOAD_PREFIX = "uploads/"
PHOTO_RESULT_COLS = ("name", "photo_id", "bboxes", "confs", "classes")


def microseconds(at: Column) -> Column:
    """A time without zone as microseconds since 1970, alike in every session time zone."""
    seconds = F.unix_date(at.cast("date")).cast("bigint") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60
    return (seconds * 1_000_000 + F.extract(F.lit("SECOND"), at) * 1_000_000).cast("bigint")


def uploads(photos: DataFrame) -> DataFrame:
    """Photos received through the upload screen."""
    return photos.filter(F.col("folder").startswith(UPLOAD_PREFIX))


def readable(photos: DataFrame) -> DataFrame:
    """Photos whose size is known, so their pixels can be decoded."""
    return photos.filter(F.col("width").isNotNull() & F.col("height").isNotNull())


def latest_photo_per_key(photos: DataFrame, keys: list[str] | tuple[str, ...] = ("name",)) -> DataFrame:
    """One photo per key: the latest ``received_at``, ties to the larger ``photo_id``.

    Written as a ``max_by`` aggregation rather than a window so that a very common name is
    reduced map-side before the shuffle instead of landing in one task.
    """
    keys = list(keys)
    others = [c for c in photos.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct("received_at", "photo_id")).alias("_p")
    return photos.groupBy(*keys).agg(best).select(*keys, "_p.*")


def attach_kept_boxes(photos: DataFrame, detections: DataFrame, *, iou: float = 0.7,
                      min_conf: float = 0.25, max_boxes: int = 300,
                      carry: tuple[str, ...] = ("logit_a", "logit_b")) -> DataFrame:
    """Every photo row with ``kept``, its surviving boxes in kept order (possibly empty).

    Detections are first restricted to the selected photos (a semi join on ``photo_id``), then
    grouped per photo for suppression; the grouped boxes join back to the photo rows on the same
    key, so the detections shuffle once.
    """
    needed = ["photo_id", "det_id", "fx1", "fy1", "fx2", "fy2", "conf", "detected_at", *carry]
    wanted = detections.select(*needed).join(photos.select("photo_id").distinct(), "photo_id", "left_semi")
    kept = suppress_per_group(wanted, ["photo_id"], iou=iou, min_conf=min_conf,
                              max_boxes=max_boxes, carry=carry)
    joined = photos.join(kept, "photo_id", "left")
    empty = F.array().cast(kept.schema["kept"].dataType)
    return joined.withColumn("kept", F.coalesce(F.col("kept"), empty))


def _pixel(b: Column, name: str) -> Column:
    return b[name].cast("int")


def box_class(b: Column, size_rule: bool = True, min_w: int = 128, min_h: int = 128) -> Column:
    """Class of one kept box: the small classifier's decision, then the optional size rule."""
    pred = decide(b["logit_a"])
    if not size_rule:
        return pred
    width = _pixel(b, "fx2") - _pixel(b, "fx1")
    height = _pixel(b, "fy2") - _pixel(b, "fy1")
    return demote_small(pred, width, height, min_w, min_h)


def nest_results(df: DataFrame, *, size_rule: bool = True, min_w: int = 128,
                 min_h: int = 128, keep: tuple[str, ...] = ("name", "photo_id")) -> DataFrame:
    """Per photo, aligned ``bboxes`` (truncated pixel corners), ``confs`` and ``classes``."""
    kept = F.col("kept")
    bboxes = F.transform(kept, lambda b: F.array(*[_pixel(b, c) for c in ("fx1", "fy1", "fx2", "fy2")]))
    confs = F.transform(kept, lambda b: b["conf"])
    classes = F.transform(kept, lambda b: box_class(b, size_rule, min_w, min_h))
    return df.select(*keep, bboxes.alias("bboxes"), confs.alias("confs"), classes.alias("classes"))


def review(photos: DataFrame, detections: DataFrame, *, dedupe_keys=("name",),
           iou: float = 0.7, min_conf: float = 0.25, max_boxes: int = 300,
           min_w: int = 128, min_h: int = 128, keep=("name", "photo_id"),
           readable_first: bool = False) -> DataFrame:
    """The review screen's triage of a set of photos: one row per kept photo."""
    # Only the columns the result needs travel through the reduction, so the scan reads no more.
    needed = list(dict.fromkeys([*dedupe_keys, *keep, "photo_id", "width", "height", "received_at"]))
    chosen = photos.select(*needed)
    chosen = readable(chosen) if readable_first else chosen
    chosen = latest_photo_per_key(chosen, list(dedupe_keys))
    if not readable_first:
        chosen = readable(chosen)
    boxed = attach_kept_boxes(chosen, detections, iou=iou, min_conf=min_conf, max_boxes=max_boxes,
                              carry=("logit_a",))
    return nest_results(boxed, min_w=min_w, min_h=min_h, keep=tuple(keep))


def class_sums(classes: Column) -> tuple[Column, Column, Column]:
    """Usable boxes, unusable boxes and 1 for a photo without boxes."""
    pos = F.aggregate(classes, F.lit(0).cast("bigint"), lambda acc, c: acc + c.cast("bigint"))
    neg = F.size(classes).cast("bigint") - pos
    empty = F.when(F.size(classes) == 0, 1).otherwise(0).cast("bigint")
    return pos, neg, empty


def triage_counts(results: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Positive boxes, negative boxes, empty photos and ``all`` (their sum), optionally grouped."""
    pos, neg, empty = class_sums(F.col("classes"))
    parts = results.select(*by, pos.alias("p"), neg.alias("q"), empty.alias("e"))
    agg = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(a)
           for c, a in (("p", "positive"), ("q", "negative"), ("e", "empty"))]
    counted = parts.groupBy(*by).agg(*agg, F.count(F.lit(1)).alias("n_photos"))
    return counted.withColumn("all", F.col("positive") + F.col("negative") + F.col("empty"))


def summary_rows(counts: DataFrame) -> DataFrame:
    """The four ``category, n`` rows the review screen shows, zero counts included."""
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(cat).alias("category"), F.col(cat).alias("n"))
        for cat in ("positive", "negative", "empty", "all")])).alias("r")).select("r.*")


def filter_results(results: DataFrame, mode: str) -> DataFrame:
    """Export filter: 'all' keeps every photo; 'positive'/'negative' any box of that class."""
    if mode == "all":
        return results
    if mode == "positive":
        return results.filter(F.array_contains("classes", 1))
    if mode == "negative":
        return results.filter(F.array_contains("classes", 0))
    raise ValueError(f"unknown result filter {mode!r}")
