"""Triage rules against the brute-force pandas versions and worked cases."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from phototriage.operators import triage as tr
from phototriage.plans import triage as plans
from phototriage.sources.tables import DETECTIONS, PHOTOS
from tests import brute


def _pdf(spark, path, name):
    return spark.read.parquet(f"{path}/{name}.parquet").toPandas()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_review_uploads_matches_brute_force(spark, request, which):
    path = request.getfixturevalue(which)
    got = plans.review_uploads(spark, path).toPandas().sort_values("name").reset_index(drop=True)
    want = brute.review_uploads(_pdf(spark, path, "photos"), _pdf(spark, path, "detections"))
    want = want.sort_values("name").reset_index(drop=True)
    assert list(got.name) == list(want.name)
    assert list(got.photo_id) == list(want.photo_id)
    for g, w in zip(got.itertuples(), want.itertuples()):
        assert [list(b) for b in g.bboxes] == w.bboxes
        assert list(g.confs) == w.confs
        assert list(g.classes) == w.classes


def test_summary_law_and_values(spark, small_dir):
    rows = {r.category: r.n for r in plans.triage_summary(spark, small_dir).collect()}
    want = brute.summary(brute.review_uploads(_pdf(spark, small_dir, "photos"),
                                              _pdf(spark, small_dir, "detections")))
    assert rows == want
    assert rows["all"] == rows["positive"] + rows["negative"] + rows["empty"]
    assert plans.empty_frames(spark, small_dir).count() == rows["empty"]
    sweep = {r.min_size: r for r in plans.size_rule_sweep(spark, small_dir).collect()}
    assert sweep[128].positive == rows["positive"] and sweep[128].negative == rows["negative"]
    ordered = [sweep[m].positive for m in sorted(sweep)]
    assert ordered == sorted(ordered, reverse=True)
    assert len({s.positive + s.negative for s in sweep.values()}) == 1
    cams = plans.triage_by_camera(spark, small_dir).agg(F.sum("positive"), F.sum("negative"), F.sum("empty")).first()
    assert tuple(cams) == (rows["positive"], rows["negative"], rows["empty"])


def _photo(pid, name, folder="uploads/u1", w=1000, h=800, at=1):
    return (pid, name, folder, "cam_001", folder.split("/")[-1], w, h, 10, "jpeg",
            None, dt.datetime(2024, 4, 1) + dt.timedelta(hours=at))


def _det(did, pid, box, conf, la=1.0, lb=1.0, at=1):
    return (did, pid, "cam_001", "r1", *map(float, box), conf, la, lb,
            dt.datetime(2024, 4, 1) + dt.timedelta(hours=at))


def test_worked_cases(spark):
    photos = spark.createDataFrame([
        _photo(1, "a.jpg", at=1), _photo(2, "a.jpg", at=2),      # re-sent: photo 2 wins
        _photo(3, "b.jpg"), _photo(4, "c.jpg", w=None),          # c is unreadable
        _photo(5, "d.jpg"),
    ], PHOTOS)
    dets = spark.createDataFrame([
        _det(10, 2, (0, 0, 200, 200), 0.9),
        _det(11, 2, (5, 5, 205, 205), 0.8),                      # IoU > 0.7 with 10: dropped
        _det(12, 2, (300, 300, 400, 600), 0.8, la=2.0),          # 100 wide: demoted to 0
        _det(13, 2, (600, 600, 800, 800), 0.2),                  # under 0.25
        _det(14, 3, (0, 0, 300, 300), 0.5, la=float("nan")),     # NaN logit: class 0
        _det(15, 5, (0, 0, 300, 300), 0.5, at=1),                # old run of photo 5
        _det(16, 5, (0, 0, 300, 300), 0.1, at=2),                # latest run, too weak
        _det(17, 1, (0, 0, 300, 300), 0.9),                      # replaced upload
    ], DETECTIONS)
    out = {r.name: r for r in tr.review(tr.uploads(photos), dets).collect()}
    assert set(out) == {"a.jpg", "b.jpg", "d.jpg"}
    assert out["a.jpg"].photo_id == 2
    assert out["a.jpg"].bboxes == [[0, 0, 200, 200], [300, 300, 400, 600]]
    assert out["a.jpg"].classes == [1, 0]
    assert out["b.jpg"].classes == [0]
    assert out["d.jpg"].bboxes == [] and out["d.jpg"].classes == []
    counts = tr.triage_counts(tr.review(tr.uploads(photos), dets)).first()
    assert (counts.positive, counts.negative, counts.empty, counts["all"]) == (1, 2, 1, 4)


def test_filter_modes_and_json(spark, small_dir):
    res = plans.review_uploads(spark, small_dir)
    modes = plans.filter_results(spark, small_dir)
    n_all = res.count()
    assert modes.filter("mode = 'all'").count() == n_all
    pos = res.filter(F.array_contains("classes", 1)).count()
    assert modes.filter("mode = 'positive'").count() == pos
    docs = plans.annotation_json(spark, small_dir)
    parsed = docs.select("name", F.from_json("json", "bboxes array<array<int>>, confs array<double>, classes array<int>").alias("j"))
    joined = parsed.join(res, "name")
    bad = joined.filter((F.col("j.bboxes") != F.col("bboxes")) | (F.col("j.confs") != F.col("confs"))
                        | (F.col("j.classes") != F.col("classes")))
    assert bad.count() == 0
    assert plans.bundle_manifest(spark, small_dir).count() == 2 * pos


def test_review_folder_missing(spark, small_dir):
    with pytest.raises(FileNotFoundError):
        plans.review_folder(spark, small_dir, folder="no_such_folder")
    got = plans.review_folder(spark, small_dir)
    assert got.filter(F.col("bboxes").isNull()).count() == 0


def test_predict_folder_bbox_text_round_trips(spark, small_dir):
    rows = plans.predict_folder_csv(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert [float(x) for x in r.Bbox.split(",")] == [r.xc, r.yc, r.w, r.h]
    dis = plans.ensemble_disagreements(spark, small_dir).collect()
    assert all(r.single != r.blend for r in dis)


def test_suppression_law(spark, small_dir):
    det = pd.read_parquet(f"{small_dir}/detections.parquet")
    got = plans.suppress_overlaps(spark, small_dir).toPandas()
    want = brute.kept_boxes(det, det.photo_id.unique(), cut=0.3)
    want_ids = sorted(i for g in want.values() for i in g.det_id)
    assert sorted(got.det_id) == want_ids
    for pid, g in want.items():
        mine = got[got.photo_id == pid].sort_values("rank")
        assert list(mine.det_id) == list(g.det_id)
