"""Sample windows, animal visits and classifier blends against plain versions."""

from __future__ import annotations

import math
import random

import pytest
from phototriage.plans import evaluation, triage
from tests.oracle import compare, duckdb_rows


def _plain_starts(rows, size):
    """The first ``seq`` of each row's window, walking every group in order."""
    found, group, held, start = {}, None, 0, None
    for run, epoch, seq, n in sorted(rows):
        if (run, epoch) != group or held >= size:
            group, held, start = (run, epoch), 0, seq
        held += n
        found[run, epoch, seq] = start
    return found


def test_visits_match_the_reference_statement(spark, mid_dir):
    compare([tuple(r) for r in triage.animal_visits(spark, mid_dir).collect()], duckdb_rows(mid_dir, triage.ANIMAL_VISITS_SQL))


def _macro_f1(labels, decided):
    scores = []
    for c in {*labels, *decided}:
        hit = sum(a == b == c for a, b in zip(labels, decided))
        scores.append(2 * hit / (labels.count(c) + decided.count(c)))
    return sum(scores) / len(scores)


def test_blends_reach_the_best_cut(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 1), rng.choice([None, float("nan"), 0.0, rng.gauss(0, 2), 1.0]), rng.choice([rng.gauss(0, 2), -1.0])) for _ in range(300)]
    for part in (rows, [(1, 2.0, 3.0)], [(0, None, float("nan"))]):
        found = evaluation.blend_scores(spark.createDataFrame(part, "label int, logit_a double, logit_b double")).collect()
        assert len(found) == 5
        labels = [r[0] for r in part]
        for r in found:
            scores = []
            for _, a, b in part:
                s = a if r.weight == 0 else b if r.weight == 1 else None if a is None or b is None else (1 - r.weight) * a + r.weight * b
                scores.append(-math.inf if s is None or math.isnan(s) else s)
            at = lambda cut: _macro_f1(labels, [int(s > cut) for s in scores])
            best = max(at(c) for c in {*scores, min(scores + [0]) - 1, 0} if math.isfinite(c)) if any(map(math.isfinite, scores)) else at(0)
            best = max([best, *[at(s - 1e-9) for s in scores if math.isfinite(s)]])
            assert r.n == len(part) and abs(r.f1_at_zero - at(0)) < 1e-12
            assert abs(r.best_f1 - best) < 1e-12 and abs(at(r.best_cut) - best) < 1e-12
    empty = evaluation.blend_scores(spark.createDataFrame([], "label int, logit_a double, logit_b double")).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, None, None, None)}


def test_blends_cover_the_matched_boxes(spark, mid_dir):
    matched = sum(r.n for r in evaluation.predictor_confusion(spark, mid_dir).collect() if "none" not in (r.truth, r.predicted))
    found = evaluation.tune_classifier_blend(spark, mid_dir).collect()
    assert {r.n for r in found} == {matched} and matched and all(r.best_f1 >= r.f1_at_zero for r in found)
