"""Column expressions for box text, box geometry and box conversions.

Boxes come in three spellings: the annotation text ``"xc,yc,w,h"`` (fractions of the image
size), float pixel corners from the detector, and integer pixel corners.  Every function here
is a pure column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Corners of usable boxes stay below this, so they and their differences are whole numbers of 32 bits.
LARGEST_CORNER = 1 << 30

# A plain decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.  'nan', 'inf' and empty text do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def bbox_fields(bbox: Column) -> list[Column]:
    """The four trimmed text fields of a box text, or nulls past the end."""
    parts = F.split(bbox, ",", -1)
    return [_strip(F.get(parts, i)) for i in range(4)]


def bbox_is_valid(bbox: Column) -> Column:
    """True when the text splits on ',' into exactly four finite decimal numbers."""
    parts = F.split(bbox, ",", -1)
    ok = bbox.isNotNull() & (F.size(parts) == 4)
    for field in bbox_fields(bbox):
        finite = F.abs(field.try_cast("double")) < F.lit(float("inf"))
        ok = ok & F.coalesce(field.rlike(DECIMAL_PATTERN) & finite, F.lit(False))
    return F.coalesce(ok, F.lit(False))


def parse_bbox(bbox: Column) -> list[Column]:
    """``xc, yc, w, h`` as doubles; null for any field of an invalid text."""
    valid = bbox_is_valid(bbox)
    return [F.when(valid, field.try_cast("double")) for field in bbox_fields(bbox)]


def corners_from_centre(xc: Column, yc: Column, w: Column, h: Column,
                        width: Column, height: Column) -> list[Column]:
    """Integer corners ``trunc((xc -/+ w/2)·W)``; truncation is toward zero, nothing is clamped."""
    half_w = w / F.lit(2.0)
    half_h = h / F.lit(2.0)
    return [
        _trunc_int((xc - half_w) * width),
        _trunc_int((yc - half_h) * height),
        _trunc_int((xc + half_w) * width),
        _trunc_int((yc + half_h) * height),
    ]


def float_corners_from_centre(xc: Column, yc: Column, w: Column, h: Column,
                              width: Column, height: Column) -> list[Column]:
    """Untruncated pixel corners of a centre box."""
    return [
        (xc - w / F.lit(2.0)) * width,
        (yc - h / F.lit(2.0)) * height,
        (xc + w / F.lit(2.0)) * width,
        (yc + h / F.lit(2.0)) * height,
    ]


def pixel_centres(xc: Column, yc: Column, w: Column, h: Column,
                  width: Column, height: Column) -> dict[str, Column]:
    """The detector-export rule: truncate centre and size first, then halve with floor.

    ``x1 = trunc(xc·W) - floor(trunc(w·W) / 2)`` and ``x2 = x1 + trunc(w·W)``.  This is not the
    same as :func:`corners_from_centre` and both are kept, each for its own export.
    """
    x_center = _trunc_int(xc * width)
    y_center = _trunc_int(yc * height)
    w_bbox = _trunc_int(w * width)
    h_bbox = _trunc_int(h * height)
    x1 = x_center - F.floor(w_bbox / F.lit(2.0)).cast("int")
    y1 = y_center - F.floor(h_bbox / F.lit(2.0)).cast("int")
    return {
        "x_center": x_center, "y_center": y_center, "w_bbox": w_bbox, "h_bbox": h_bbox,
        "x1": x1, "y1": y1, "x2": x1 + w_bbox, "y2": y1 + h_bbox,
    }


def widen(x1: Column, y1: Column, x2: Column, y2: Column, scale: Column | float) -> list[Column]:
    """Scale a pixel box about the image origin: ``x1/s, y1/s, x2·s, y2·s``, truncated."""
    s = F.lit(float(scale)) if isinstance(scale, (int, float)) else scale.cast("double")
    return [_trunc_int(x1 / s), _trunc_int(y1 / s), _trunc_int(x2 * s), _trunc_int(y2 * s)]


def normalised_from_corners(fx1: Column, fy1: Column, fx2: Column, fy2: Column,
                            width: Column, height: Column) -> list[Column]:
    """Float corners to ``xc, yc, w, h`` fractions of the image size."""
    wd = width.cast("double")
    hd = height.cast("double")
    return [
        (fx1 + fx2) / F.lit(2.0) / wd,
        (fy1 + fy2) / F.lit(2.0) / hd,
        (fx2 - fx1) / wd,
        (fy2 - fy1) / hd,
    ]


def box_text(xc: Column, yc: Column, w: Column, h: Column) -> Column:
    """Comma-joined decimal text of four doubles that reads back to the same doubles."""
    return F.concat_ws(",", *[c.cast("string") for c in (xc, yc, w, h)])


def corners_fit(*corners: Column) -> Column:
    """True when every corner is a number below ``LARGEST_CORNER``; false for null, NaN and infinity."""
    fit = F.lit(True)
    for c in corners:
        fit = fit & F.coalesce(F.abs(c) < F.lit(float(LARGEST_CORNER)), F.lit(False))
    return fit


def iou_expr(a: Column, b: Column) -> Column:
    """IoU of two structs with float corners ``fx1, fy1, fx2, fy2``; 0 when the union is 0."""
    zero = F.lit(0.0)
    iw = F.greatest(zero, F.least(a["fx2"], b["fx2"]) - F.greatest(a["fx1"], b["fx1"]))
    ih = F.greatest(zero, F.least(a["fy2"], b["fy2"]) - F.greatest(a["fy1"], b["fy1"]))
    inter = iw * ih
    area_a = F.greatest(zero, a["fx2"] - a["fx1"]) * F.greatest(zero, a["fy2"] - a["fy1"])
    area_b = F.greatest(zero, b["fx2"] - b["fx1"]) * F.greatest(zero, b["fy2"] - b["fy1"])
    union = area_a + area_b - inter
    return F.when(union > 0, inter / union).otherwise(zero)


def _trunc_int(c: Column) -> Column:
    """Truncate a double toward zero to an int (Spark's cast truncates); null beyond the range of an int."""
    return c.cast("double").try_cast("int")
