"""Training-side jobs: metric upserts, samples, detector scores, heads and approximate pairs."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from phototriage.functions import boxes
from phototriage.operators.ordering import with_suffix_max
from phototriage.operators.pairs import approx_pairs
from pyspark.sql import functions as F

from phototriage.plans import clusters, evaluation
from phototriage.plans.dataset import annotation_pixels
from phototriage.sources.tables import read_table
from tests import brute


def _brute_detection(spark, data_dir):
    photos = read_table(spark, data_dir, "photos").toPandas()
    det = read_table(spark, data_dir, "detections").toPandas()
    truth = annotation_pixels(spark, data_dir).toPandas()
    ids = photos.loc[photos.folder == "images", "photo_id"]
    preds = []
    all_kept = brute.kept_boxes(det, list(ids), cut=0.7, min_conf=0.001, max_boxes=300)
    for pid, kept_df in all_kept.items():
        kept = list(kept_df.itertuples())
        t = truth[truth.photo_id == pid].sort_values("box_idx")
        tb = [((r.xc - r.w / 2) * r.width, (r.yc - r.h / 2) * r.height,
               (r.xc + r.w / 2) * r.width, (r.yc + r.h / 2) * r.height, r.box_idx) for r in t.itertuples()]
        used = set()
        for b in kept:
            best = None
            for x1, y1, x2, y2, idx in tb:
                if idx in used:
                    continue
                i = brute.iou((b.fx1, b.fy1, b.fx2, b.fy2), (x1, y1, x2, y2))
                if i >= 0.5 and (best is None or i > best[0] or (i == best[0] and idx < best[1])):
                    best = (i, idx)
            if best:
                used.add(best[1])
            preds.append((b.conf, pid, b.det_id, best is not None))
    preds.sort(key=lambda p: (-p[0], p[1], p[2]))
    n_truth = len(truth)
    tp = np.cumsum([p[3] for p in preds])
    prec = tp / np.arange(1, len(preds) + 1)
    interp = np.maximum.accumulate(prec[::-1])[::-1]
    ap = sum(interp[i] for i, p in enumerate(preds) if p[3]) / n_truth
    cut = [p for p in preds if p[0] >= 0.25]
    tp_cut = sum(p[3] for p in cut)
    return n_truth, len(cut), tp_cut / len(cut), tp_cut / n_truth, ap


def test_detection_metrics_match_brute_force(spark, small_dir):
    got = evaluation.detection_metrics(spark, small_dir).first()
    want = _brute_detection(spark, small_dir)
    assert (got.n_truth, got.n_pred) == want[:2]
    for g, w in zip((got.precision, got.recall, got.ap), want[2:]):
        assert abs(g - w) < 1e-12


def test_approximate_pairs_are_true_and_recall(spark, mid_dir):
    exact = {(r.a, r.b): r.distance for r in clusters.neighbour_pairs(spark, mid_dir).collect()}
    approx = clusters.approx_neighbour_pairs(spark, mid_dir).collect()
    keys = [(r.a, r.b) for r in approx]
    assert len(keys) == len(set(keys)) and all(a < b for a, b in keys)
    assert all(r.distance <= 0.3 + 1e-9 for r in approx)
    assert all(abs(exact[(r.a, r.b)] - r.distance) < 1e-9 for r in approx if (r.a, r.b) in exact)
    assert len(set(keys) & set(exact)) >= 0.9 * len(exact)


def test_projection_matches_numpy_pca(spark, small_dir):
    z = clusters.standardise_vectors(spark, small_dir).toPandas().sort_values("photo_id")
    got = clusters.project_vectors(spark, small_dir).toPandas().sort_values("photo_id")
    x = np.stack(z.z.to_numpy())
    cov = np.cov(x, rowvar=False, bias=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    want = x @ top
    for k, col in enumerate(("pc1", "pc2")):
        g = got[col].to_numpy()
        sign = 1.0 if np.dot(g, want[:, k]) >= 0 else -1.0
        assert np.allclose(g, sign * want[:, k], atol=1e-6)


def test_numbers_beyond_range_do_not_stop_a_job(spark):
    rows = spark.createDataFrame([("1e999,0.5,0.1,0.1",), ("1e12,0.5,0.1,0.1",), ("0.5,0.5,0.2,0.2",)], "bbox string")
    size = F.lit(100)
    found = rows.select(boxes.bbox_is_valid(F.col("bbox")).alias("ok"),
                        boxes.corners_from_centre(*boxes.parse_bbox(F.col("bbox")), size, size)[0].alias("x1")).collect()
    assert [tuple(r) for r in found] == [(False, None), (True, None), (True, 40)]


def test_a_suffix_maximum_does_not_compare_all_rows_of_a_range(spark):
    rows = spark.range(1, 2001).selectExpr("id AS rank", "(id * 7919) % 2003 AS score")
    found = with_suffix_max(rows, "rank", "score")
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "unboundedfollowing" not in plan
    best, expected = 0, {}
    for rank in range(2000, 0, -1):
        best = expected[rank] = max(best, rank * 7919 % 2003)
    assert {r["rank"]: r.suffix_max for r in found.collect()} == expected


def test_approximate_pairs_send_rounded_vectors_to_their_tables(spark):
    rng = np.random.default_rng(4)
    x = np.repeat(rng.standard_normal((60, 32)), 5, axis=0) + 0.03 * rng.standard_normal((300, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = approx_pairs(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "photo_id bigint, vec array<double>"), 0.3)
    gaps = np.linalg.norm(x[:, None] - x[None], axis=2)
    near = {(a, b) for a, b in zip(*np.nonzero(gaps <= 0.3)) if a < b}
    pairs = {(r.a, r.b): r.distance for r in found.collect()}
    assert len(pairs) == found.count() and pairs.keys() <= near and len(pairs) >= 0.9 * len(near)
    assert all(abs(gaps[p] - d) < 1e-9 for p, d in pairs.items())
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    sent = [below for line, below in zip(plan, plan[1:]) if "Generate posexplode" in line]
    assert sent and all("Project [id" in line and "vec#" not in line for line in sent), sent
