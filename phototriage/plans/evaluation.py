"""Detector evaluation against hand annotations: precision, recall and average precision.

Predictions are matched to truth boxes per photo (a fold over each photo's kept boxes); the
precision-recall curve needs one global order of all predictions, which is built from range
buckets rather than a single-task window (:mod:`phototriage.operators.ordering`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phototriage.functions.boxes import float_corners_from_centre
from phototriage.operators.evaluation import greedy_matches
from phototriage.operators.ordering import with_running_sums, with_suffix_max
from phototriage.operators.suppression import suppress_per_group
from phototriage.plans.dataset import annotation_pixels
from phototriage.plans.triage import folder_predictions
from phototriage.session import checkpoint_root
from phototriage.sources.tables import read_table

ANNOTATED_FOLDER = "images"


def truth_boxes(truth: DataFrame) -> DataFrame:
    """Per photo, the array ``truth`` of its hand-drawn boxes: float corners, ``idx`` and ``label``."""
    fx1, fy1, fx2, fy2 = float_corners_from_centre(F.col("xc"), F.col("yc"), F.col("w"), F.col("h"),
                                                   F.col("width"), F.col("height"))
    box = F.struct(fx1.alias("fx1"), fy1.alias("fy1"), fx2.alias("fx2"), fy2.alias("fy2"),
                   F.col("box_idx").alias("idx"), F.col("label").alias("label"))
    return truth.groupBy("photo_id").agg(F.collect_list(box).alias("truth"))


def matched_predictions(truth: DataFrame, detections: DataFrame, photos: DataFrame, *,
                        match_iou: float = 0.5, iou: float = 0.7, min_conf: float = 0.001,
                        max_boxes: int = 300) -> DataFrame:
    """Every kept prediction of the photos with ``tp``: whether it matched a truth box."""
    wanted = detections.join(photos.select("photo_id"), "photo_id", "left_semi")
    kept = suppress_per_group(wanted, ["photo_id"], iou=iou, min_conf=min_conf, max_boxes=max_boxes)
    per_photo = truth_boxes(truth)
    joined = kept.join(per_photo, "photo_id", "left")
    truth_arr = F.coalesce(F.col("truth"), F.array().cast(per_photo.schema["truth"].dataType))
    flags = F.transform(greedy_matches(F.col("kept"), truth_arr, match_iou), lambda i: i.isNotNull())
    pairs = joined.select("photo_id", F.arrays_zip(F.col("kept").alias("p"), flags.alias("tp")).alias("z"))
    return pairs.select("photo_id", F.explode("z").alias("z")).select(
        "photo_id", F.col("z.p.box_id").alias("det_id"), F.col("z.p.conf").alias("conf"),
        F.col("z.tp").alias("tp"))


def detection_scores(matched: DataFrame, n_truth: int, score_conf: float = 0.25) -> DataFrame:
    """One row: ``n_truth, n_pred, precision, recall, ap``.

    ``ap`` is the all-point interpolated area under the precision-recall curve over every
    prediction ranked by confidence (ties: photo_id, det_id); precision and recall count the
    predictions with confidence at least ``score_conf``.
    """
    ranked = matched.withColumn("neg_conf", -F.col("conf")).withColumn(
        "hit", F.col("tp").cast("bigint"))
    ranked = with_running_sums(ranked, ["neg_conf", "photo_id", "det_id"],
                               {"rank": F.lit(1).cast("bigint"), "cum_tp": F.col("hit")})
    ranked = ranked.withColumn("prec", F.col("cum_tp") / F.col("rank")).checkpoint()
    curve = with_suffix_max(ranked, "rank", "prec", out="prec_interp")
    at_cut = F.col("conf") >= F.lit(float(score_conf))
    totals = curve.agg(
        F.sum(F.when(F.col("tp"), F.col("prec_interp")).otherwise(0.0)).alias("_area"),
        F.sum(F.when(at_cut, 1).otherwise(0)).cast("bigint").alias("n_pred"),
        F.sum(F.when(at_cut & F.col("tp"), 1).otherwise(0)).cast("bigint").alias("_tp"))
    truth = F.lit(int(n_truth)).cast("bigint")
    return totals.select(
        truth.alias("n_truth"), F.coalesce(F.col("n_pred"), F.lit(0)).cast("bigint").alias("n_pred"),
        F.when(F.col("n_pred") > 0, F.col("_tp") / F.col("n_pred")).alias("precision"),
        F.when(truth > 0, F.coalesce(F.col("_tp"), F.lit(0)) / truth).alias("recall"),
        F.when(truth > 0, F.coalesce(F.col("_area"), F.lit(0.0)) / truth).alias("ap"))


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and AP at IoU 0.5 of the detector on the annotated folder."""
    checkpoint_root(spark)
    truth = annotation_pixels(spark, data_dir).checkpoint()
    photos = read_table(spark, data_dir, "photos").filter(F.col("folder") == ANNOTATED_FOLDER)
    detections = read_table(spark, data_dir, "detections")
    matched = matched_predictions(truth, detections, photos).checkpoint()
    return detection_scores(matched, truth.count())


BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def macro_f1_of(tp: Column, fp: Column, positives: Column, negatives: Column) -> Column:
    """Unweighted mean F1 of the classes that occur among labels or decisions, from counts."""
    wrong = fp + positives - tp
    scores = [F.when(2 * hit + wrong > 0, 2 * hit / (2 * hit + wrong)) for hit in (tp, negatives - fp)]
    known = F.filter(F.array(*scores), lambda s: s.isNotNull())
    return F.aggregate(known, F.lit(0.0), lambda a, s: a + s) / F.size(known)


def blend_scores(pairs: DataFrame, weights: tuple[float, ...] = BLEND_WEIGHTS) -> DataFrame:
    """``weight, n, f1_at_zero, best_f1, best_cut`` for ``pairs`` (``label, logit_a, logit_b``).

    The score blends both logits, the weight being that of ``logit_b``; a null or NaN score is class 0
    at every cut.  Equal scores are counted together before they are ordered, so the order covers
    distinct scores only.
    """
    spark = pairs.sparkSession
    a, b = F.col("logit_a"), F.col("logit_b")
    blended = F.array(*[F.struct(F.lit(float(w)).alias("weight"), (a if w == 0 else b if w == 1 else (1 - w) * a + w * b).alias("s")) for w in weights])
    cells = pairs.select("label", F.explode(blended).alias("b")).select("label", "b.*").groupBy(
        "weight", F.when(~F.isnan("s"), -F.col("s")).alias("down")).agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("q"))
    checkpoint_root(spark)
    cells = cells.checkpoint()
    above = F.coalesce(F.col("down") < 0, F.lit(False))
    scored = F.col("down").isNotNull()
    totals = sorted(cells.groupBy("weight").agg(  # one row for each weight
        F.sum("p"), F.sum("q"), *[F.coalesce(F.sum(F.when(c, F.col(x))), F.lit(0)) for c in (scored, above) for x in "pq"],
        F.max("down")).collect())
    before, rows = [0, 0], []
    for weight, positives, negatives, p, q, p_zero, q_zero, lowest in totals:
        rows.append((weight, positives, negatives, p, q, p_zero, q_zero, None if lowest is None else -lowest - 1, *before))
        before = [before[0] + p, before[1] + q]
    known = spark.createDataFrame(rows, "weight double, positives bigint, negatives bigint, p_all bigint, q_all bigint, p_zero bigint, "
                                        "q_zero bigint, lowest double, p_before bigint, q_before bigint")
    # Class 1 at a cut are the scores above it, those before it in falling order.
    curve = with_running_sums(cells.filter(scored), ["weight", "down"], {"tp": F.col("p"), "fp": F.col("q")}, exclusive=True)
    cuts = curve.join(F.broadcast(known), "weight").select(
        "weight", (-F.col("down")).alias("cut"), macro_f1_of(F.col("tp") - F.col("p_before"), F.col("fp") - F.col("q_before"),
                                                            F.col("positives"), F.col("negatives")).alias("f1"))
    # One more cut lies below all scores.
    ends = known.select("weight", F.coalesce("lowest", F.lit(0.0)).alias("cut"),
                        macro_f1_of(*[F.col(c) for c in ("p_all", "q_all", "positives", "negatives")]).alias("f1"))
    best = cuts.unionByName(ends).groupBy("weight").agg(F.max("f1").alias("best_f1"), F.max_by("cut", "f1").alias("best_cut"))
    all_weights = spark.createDataFrame([(float(w),) for w in weights], "weight double")
    at_zero = macro_f1_of(*[F.col(c) for c in ("p_zero", "q_zero", "positives", "negatives")])
    return all_weights.join(known, "weight", "left").join(best, "weight", "left").select(
        "weight", F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).alias("n"),
        F.when(F.col("positives").isNotNull(), at_zero).alias("f1_at_zero"), "best_f1", "best_cut")


def tune_classifier_blend(spark: SparkSession, data_dir: str, match_iou: float = 0.5) -> DataFrame:
    """How well each blend of the two usability classifiers agrees with the hand annotations, and at which cut."""
    joined = folder_predictions(spark, data_dir).join(truth_boxes(annotation_pixels(spark, data_dir)), "photo_id")
    matched = joined.withColumn("match", greedy_matches(F.col("kept"), F.col("truth"), match_iou))
    pairs = F.zip_with("kept", "match", lambda p, i: F.struct(
        F.get(F.filter("truth", lambda t: t["idx"] == i), 0)["label"].alias("label"), p["logit_a"].alias("logit_a"), p["logit_b"].alias("logit_b")))
    return blend_scores(matched.select(F.explode(pairs).alias("b")).select("b.*").filter("label IS NOT NULL"))


OUTCOMES = [(t, p) for t in ("good", "bad", "none") for p in ("good", "bad", "none") if (t, p) != ("none", "none")]


def _class_name(label: Column) -> Column:
    return F.when(label == 1, "good").when(label == 0, "bad").otherwise("none")


def predictor_confusion(spark: SparkSession, data_dir: str, match_iou: float = 0.5) -> DataFrame:
    """Boxes of the batch predictor against hand annotations: how many of each truth were judged
    good or bad, missed (predicted 'none') or invented (truth 'none'); zero counts included."""
    predicted = folder_predictions(spark, data_dir)
    joined = predicted.join(truth_boxes(annotation_pixels(spark, data_dir)), "photo_id", "full")
    arrays = joined.select(*[F.coalesce(F.col(c), F.array().cast(joined.schema[c].dataType)).alias(c)
                             for c in ("kept", "truth")])
    matched = arrays.withColumn("match", greedy_matches(F.col("kept"), F.col("truth"), match_iou))
    judged = F.zip_with("kept", "match", lambda p, i: F.struct(
        _class_name(F.get(F.filter("truth", lambda t: t["idx"] == i), 0)["label"]).alias("truth"),
        _class_name(p["cls"]).alias("predicted")))
    missed = F.transform(
        F.filter("truth", lambda t: ~F.coalesce(F.array_contains("match", t["idx"]), F.lit(False))),
        lambda t: F.struct(_class_name(t["label"]).alias("truth"), F.lit("none").alias("predicted")))
    boxes = matched.select(F.explode(F.concat(judged, missed)).alias("b")).select("b.*")
    counts = boxes.agg(*[F.count_if((F.col("truth") == t) & (F.col("predicted") == p)).alias(f"{t}_{p}")
                         for t, p in OUTCOMES])
    rows = F.array(*[F.struct(F.lit(t).alias("truth"), F.lit(p).alias("predicted"), F.col(f"{t}_{p}").alias("n"))
                     for t, p in OUTCOMES])
    return counts.select(F.explode(rows).alias("r")).select("r.*")
