"""Pictures, crops and scores against plain NumPy and Python versions."""

from __future__ import annotations

import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from phototriage.operators import pixels
from phototriage.plans import dataset, evaluation, triage

BOX_SCHEMA = "photo_id bigint, x1 int, y1 int, x2 int, y2 int, variant string, fx double, fy double, area double, ksize int, hflip boolean, vflip boolean"


def _picture(height=7, width=9, seed=3):
    return np.random.default_rng(seed).integers(0, 256, (height, width, 3)).astype(np.uint8)


def _resized(crop, size):
    """Bilinear with aligned pixel centres, one output value at a time."""
    height, width = crop.shape[:2]
    out = np.zeros((3, size, size))
    for y in range(size):
        for x in range(size):
            v, u = (min(max((i + 0.5) * n / size - 0.5, 0), n - 1) for i, n in ((y, height), (x, width)))
            y0, x0 = int(v), int(u)
            y1, x1 = min(y0 + 1, height - 1), min(x0 + 1, width - 1)
            top = crop[y0, x0] * (1 - u + x0) + crop[y0, x1] * (u - x0)
            low = crop[y1, x0] * (1 - u + x0) + crop[y1, x1] * (u - x0)
            out[:, y, x] = (top * (1 - v + y0) + low * (v - y0)) / 127.5 - 1
    return out


def _iou(a, b):
    wide = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
    high = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    areas = [max(0.0, v[2] - v[0]) * max(0.0, v[3] - v[1]) for v in (a, b)]
    union = sum(areas) - wide * high
    return wide * high / union if union > 0 else 0.0


@pytest.mark.parametrize("iou", [0.5, 0.05])
def test_predictor_confusion(spark, small_dir, iou):
    names = {1: "good", 0: "bad"}
    truth, want = {}, Counter()
    for r in dataset.annotation_pixels(spark, small_dir).collect():
        corners = ((r.xc - r.w / 2) * r.width, (r.yc - r.h / 2) * r.height,
                   (r.xc + r.w / 2) * r.width, (r.yc + r.h / 2) * r.height)
        truth.setdefault(r.photo_id, {})[r.box_idx] = (corners, names[r.label])
    for photo in triage.folder_predictions(spark, small_dir).collect():
        free = truth.get(photo.photo_id, {})
        for b in photo.kept:
            found = [(_iou(t[0], (b.fx1, b.fy1, b.fx2, b.fy2)), -i) for i, t in free.items()]
            best = max(found, default=(0.0, 0))
            want[free.pop(-best[1])[1] if best[0] >= iou else "none", names[b.cls]] += 1
    want.update((label, "none") for boxes in truth.values() for _, label in boxes.values())
    got = {(r.truth, r.predicted): r.n for r in evaluation.predictor_confusion(spark, small_dir, iou).collect()}
    assert len(got) == 8 and {k: n for k, n in got.items() if n} == dict(want)


def _lines(content):
    """The unpacked lines of a picture written by _filtered_png."""
    at = content.index(b"IDAT")
    return zlib.decompress(content[at + 4:at + 4 + int.from_bytes(content[at - 4:at], "big")])


def test_model_inputs_of_tiny_crops_are_shared_among_tasks(spark):
    image = pixels.image_struct(F.lit(2), F.lit(1), F.lit(3), F.lit(bytes(range(6))))
    crops = spark.range(40, numPartitions=1).select(F.col("id").alias("name"), F.lit(0).alias("box_idx"), image.alias("crop"))
    rows = pixels.prepare_inputs(crops, 4).select("name", "tensor", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == len({r.name for r in rows}) == 40 and len({r.task for r in rows}) > 1
    # Upper pixel B 0 G 1 R 2, lower one 3 higher: red first, rows between them at 0, 1/4, 3/4 and 1 of the way.
    red = (np.array([2, 2.75, 4.25, 5]) / 255 - 0.5) / 0.5
    assert np.allclose(np.frombuffer(rows[0].tensor, np.float32).reshape(3, 4, 4)[0, :, 0], red)


def test_boxes_meet_pictures_without_sorting_pixels(spark):
    pictures = spark.createDataFrame([(str(i), ("", 2, 2, 3, 16, bytearray(range(i, i + 12)))) for i in range(9)],
                                     "name string, image struct<origin string, height int, width int, nChannels int, mode int, data binary>")
    results = spark.createDataFrame([(str(i), [[0, 0, 1, 1]], [1]) for i in range(9)], "name string, bboxes array<array<int>>, classes array<int>")
    boxes = results.selectExpr("name", "0 AS box_idx", "0 AS x1", "0 AS y1", "2 AS x2", "2 AS y2")
    for joined in (pixels.draw_overlays(pictures, results), pixels.extract_crops(pictures, boxes)):
        assert "SortMergeJoin" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 9
