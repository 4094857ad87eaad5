"""Triage jobs over a folder of tables: the review screen, its summaries and its exports.

Each public function takes ``(spark, data_dir)`` -- a session and a folder holding the
``photos`` and ``detections`` tables -- and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phototriage.functions.boxes import box_text, normalised_from_corners
from phototriage.functions.decisions import blend_logits, decide
from phototriage.functions.names import extension, is_image_name, join_path, stem, with_extension
from phototriage.operators import triage as tr
from phototriage.operators.suppression import suppressed_rows, unusable_boxes
from phototriage.sources.tables import read_table

RESULT_FILTERS = ("all", "positive", "negative")
SIZE_CHOICES = (64, 96, 128, 160, 192, 256)


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "photos"), read_table(spark, data_dir, "detections")


def review_uploads(spark: SparkSession, data_dir: str, min_w: int = 128, min_h: int = 128) -> DataFrame:
    """Triage every uploaded photo: latest upload per name, suppression, classes, size rule."""
    photos, detections = _tables(spark, data_dir)
    return tr.review(tr.uploads(photos), detections, min_w=min_w, min_h=min_h)


def unreadable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest uploads that cannot be decoded, with the reason they are left out of triage."""
    photos, _ = _tables(spark, data_dir)
    uploads = tr.uploads(photos).select("name", "photo_id", "folder", "width", "height", "received_at")
    latest = tr.latest_photo_per_key(uploads, ["name"])
    bad = latest.filter(F.col("width").isNull() | F.col("height").isNull())
    return bad.select("photo_id", "folder", "name", F.lit("undecodable").alias("reason"))


def detection_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector boxes that no job can use, with the reason."""
    return unusable_boxes(read_table(spark, data_dir, "detections"))


def triage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive boxes, negative boxes, empty photos and their sum over the upload triage."""
    return tr.summary_rows(tr.triage_counts(review_uploads(spark, data_dir)))


def empty_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded photos in which the detector kept no box."""
    photos, detections = _tables(spark, data_dir)
    uploads = tr.uploads(photos).select("name", "photo_id", "folder", "width", "height", "received_at")
    chosen = tr.readable(tr.latest_photo_per_key(uploads, ["name"]))
    boxed = tr.attach_kept_boxes(chosen, detections, carry=())
    return boxed.filter(F.size("kept") == 0).select("name", "photo_id", "folder")


def triage_by_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload triage counts per camera folder."""
    photos, detections = _tables(spark, data_dir)
    results = tr.review(tr.uploads(photos), detections, keep=("name", "photo_id", "source"))
    counts = tr.triage_counts(results, by=["source"])
    return counts.select("source", "n_photos", "positive", "negative", "empty")


def animal_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each camera's uploaded animal photos grouped into visits, with the best usable shot of each.

    A visit ends where more than ``gap_minutes`` pass without a photo.  Photos are ordered within the
    days of a camera, and the days' last photos tell how a day begins, so no task gets a whole camera.
    Photos without a time, or from a clock that was never set, are left out.
    """
    photos, detections = _tables(spark, data_dir)
    results = tr.review(tr.uploads(photos), detections, keep=("photo_id", "source", "taken_at"))
    usable = F.filter(F.zip_with("confs", "classes", lambda p, c: F.when(c == 1, p)), lambda p: p.isNotNull())
    day = F.col("taken_at").cast("date")
    shots = results.filter((F.size("classes") > 0) & (day != F.lit("1970-01-01").cast("date"))).select(
        "source", "photo_id", "taken_at", day.alias("day"), F.array_max(usable).alias("best"))
    in_day = Window.partitionBy("source", "day").orderBy("taken_at", "photo_id")
    before = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = shots.groupBy("source", "day").agg(F.max("taken_at").alias("_last"))
    days = days.select("source", "day", F.max("_last").over(before).alias("_last"))
    previous = F.coalesce(F.lag("taken_at").over(in_day), "_last")
    begins = previous.isNull() | (F.col("taken_at") - previous > F.make_dt_interval(mins=F.lit(gap_minutes)))
    marked = shots.join(days, ["source", "day"]).withColumn("_start", F.when(begins, F.col("taken_at")))
    # A visit that is open at midnight goes on with the start of the last one before.
    opened = marked.groupBy("source", "day").agg(F.max("_start").alias("_open"))
    opened = opened.select("source", "day", F.max("_open").over(before).alias("_open"))
    start = F.coalesce(F.max("_start").over(in_day), "_open")
    visits = marked.join(opened, ["source", "day"]).withColumn("started_at", start)
    rank = F.struct("best", (-tr.microseconds(F.col("taken_at"))).alias("t"), (-F.col("photo_id")).alias("p"))
    return visits.groupBy("source", "started_at").agg(
        F.max("taken_at").alias("ended_at"), F.count("*").alias("n_photos"), F.count("best").alias("n_usable"),
        F.max_by("photo_id", F.when(F.col("best").isNotNull(), rank)).alias("best_photo"))


def triage_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """One triage summary per upload session; a re-sent name counts in each of its sessions."""
    photos, detections = _tables(spark, data_dir)
    results = tr.review(tr.uploads(photos), detections, dedupe_keys=("session", "name"),
                        keep=("session", "name", "photo_id"))
    counts = tr.triage_counts(results, by=["session"])
    return counts.select("session", "positive", "negative", "empty", "all")


def size_rule_sweep(spark: SparkSession, data_dir: str, sizes=SIZE_CHOICES) -> DataFrame:
    """Triage counts for each minimum box size a reviewer can choose, in one scan."""
    photos, detections = _tables(spark, data_dir)
    uploads = tr.uploads(photos).select("name", "photo_id", "width", "height", "received_at")
    chosen = tr.readable(tr.latest_photo_per_key(uploads, ["name"]))
    boxed = tr.attach_kept_boxes(chosen, detections, carry=("logit_a",))
    per_box = boxed.select(F.size("kept").alias("n_kept"), F.explode_outer("kept").alias("b"))
    side = F.least(F.col("b.fx2").cast("int") - F.col("b.fx1").cast("int"),
                   F.col("b.fy2").cast("int") - F.col("b.fy1").cast("int"))
    base = decide(F.col("b.logit_a")) == 1
    aggs = [F.count("b").alias("boxes"),
            F.sum(F.when(F.col("n_kept") == 0, 1).otherwise(0)).alias("empty")]
    aggs += [F.sum(F.when(F.col("b").isNotNull() & base & (side >= m), 1).otherwise(0)).alias(f"p{m}")
             for m in sizes]
    totals = per_box.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("min_size"), F.col(f"p{m}").alias("positive"))
                     for m in sizes])
    out = totals.select("boxes", "empty", F.explode(rows).alias("r"))
    return out.select(
        F.col("r.min_size").cast("int").alias("min_size"),
        F.coalesce(F.col("r.positive"), F.lit(0)).cast("bigint").alias("positive"),
        (F.col("boxes") - F.coalesce(F.col("r.positive"), F.lit(0))).cast("bigint").alias("negative"),
        F.coalesce(F.col("empty"), F.lit(0)).cast("bigint").alias("empty"))


def review_folder(spark: SparkSession, data_dir: str, folder: str = "images_empty") -> DataFrame:
    """Triage all readable photos of one named folder; a folder with no photos is an error."""
    photos, detections = _tables(spark, data_dir)
    chosen = photos.filter(F.col("folder") == F.lit(folder))
    if not chosen.select("photo_id").limit(1).collect():
        raise FileNotFoundError(f"no photos in folder {folder!r}")
    results = tr.review(chosen, detections, readable_first=True)
    return results.select(*tr.PHOTO_RESULT_COLS)


def filter_results(spark: SparkSession, data_dir: str, modes=RESULT_FILTERS) -> DataFrame:
    """The photos each export filter keeps, one row per kept photo and mode."""
    results = review_uploads(spark, data_dir)
    tagged = results.select("name", "photo_id", "classes", F.array(*[F.lit(m) for m in modes]).alias("modes"))
    exploded = tagged.select("name", "photo_id", "classes", F.explode("modes").alias("mode"))
    keep = ((F.col("mode") == "all")
            | ((F.col("mode") == "positive") & F.array_contains("classes", 1))
            | ((F.col("mode") == "negative") & F.array_contains("classes", 0)))
    return exploded.filter(keep).select("mode", "name", "photo_id")


def with_annotation_json(results: DataFrame) -> DataFrame:
    """The JSON document stored beside each exported image: bboxes, confs, classes in order."""
    doc = F.to_json(F.struct("bboxes", "confs", "classes"))
    return results.withColumn("json_name", with_extension(F.col("name"), "json")).withColumn("json", doc)


def annotation_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload's triage result as its export JSON document."""
    return with_annotation_json(review_uploads(spark, data_dir)).select("name", "json_name", "json")


def export_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct upload names whose export JSON (and label) file names would collide."""
    names = review_uploads(spark, data_dir).select("name").distinct()
    keyed = names.withColumn("json_name", with_extension(F.col("name"), "json"))
    grouped = keyed.groupBy("json_name").agg(F.count(F.lit(1)).alias("n_names"),
                                             F.array_sort(F.collect_list("name")).alias("names"))
    return grouped.filter(F.col("n_names") >= 2)


def bundle_manifest(spark: SparkSession, data_dir: str, mode: str = "positive") -> DataFrame:
    """Entries of the result bundle: each kept image and its JSON label file."""
    kept = tr.filter_results(review_uploads(spark, data_dir), mode).select("name")
    entries = F.array(
        F.struct(F.concat(F.lit("images/"), F.col("name")).alias("entry"), F.lit("image").alias("kind")),
        F.struct(F.concat(F.lit("labels/"), with_extension(F.col("name"), "json")).alias("entry"),
                 F.lit("label").alias("kind")))
    return kept.select("name", F.explode(entries).alias("e")).select("name", "e.entry", "e.kind")


def suppress_overlaps(spark: SparkSession, data_dir: str, iou: float = 0.3,
                      min_conf: float = 0.25, max_boxes: int = 300) -> DataFrame:
    """Training-time suppression of every photo's latest detector run; kept boxes as rows."""
    detections = read_table(spark, data_dir, "detections")
    return suppressed_rows(detections, iou=iou, min_conf=min_conf, max_boxes=max_boxes)


def _folder_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable annotated-folder photo with the array ``kept`` of its boxes."""
    photos, detections = _tables(spark, data_dir)
    chosen = tr.readable(photos.filter(F.col("folder") == "images").select("photo_id", "name", "width", "height"))
    return tr.attach_kept_boxes(chosen, detections)


def folder_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotated-folder photo, its kept boxes with ``cls``, the two-classifier decision."""
    boxed = _folder_results(spark, data_dir)
    return boxed.select("photo_id", F.transform("kept", lambda b: b.withField(
        "cls", decide(blend_logits([b["logit_a"], b["logit_b"]])))).alias("kept"))


def _folder_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept boxes of every readable annotated-folder photo, one row per box with its position."""
    return _folder_results(spark, data_dir).select(
        "photo_id", "name", "width", "height", F.posexplode("kept").alias("box_idx", "b"))


def predict_folder_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch prediction of the annotated folder with two classifiers blended in logit space."""
    boxes = _folder_boxes(spark, data_dir)
    xc, yc, w, h = normalised_from_corners(F.col("b.fx1"), F.col("b.fy1"), F.col("b.fx2"),
                                           F.col("b.fy2"), F.col("width"), F.col("height"))
    blend = blend_logits([F.col("b.logit_a"), F.col("b.logit_b")])
    return boxes.select(
        "photo_id", F.col("box_idx").cast("int").alias("box_idx"), F.col("name").alias("Name"),
        box_text(xc, yc, w, h).alias("Bbox"), xc.alias("xc"), yc.alias("yc"), w.alias("w"),
        h.alias("h"), decide(blend).alias("Class"))


def ensemble_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boxes where the two-model blend and the small model alone disagree."""
    boxes = _folder_boxes(spark, data_dir)
    blend = decide(blend_logits([F.col("b.logit_a"), F.col("b.logit_b")]))
    single = decide(F.col("b.logit_a"))
    out = boxes.select("photo_id", F.col("box_idx").cast("int").alias("box_idx"),
                       F.col("b.logit_a").alias("logit_a"), F.col("b.logit_b").alias("logit_b"),
                       single.alias("single"), blend.alias("blend"))
    return out.filter(F.col("single") != F.col("blend"))


def file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and JSON file names of every photo, replacing only the last extension."""
    photos = read_table(spark, data_dir, "photos")
    return photos.select("photo_id", join_path(F.col("folder"), F.col("name")).alias("path"),
                         stem(F.col("name")).alias("stem"),
                         with_extension(F.col("name"), "txt").alias("label_name"),
                         with_extension(F.col("name"), "json").alias("json_name"))


def list_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files of every folder with their path parts; other files are skipped."""
    photos = read_table(spark, data_dir, "photos")
    return photos.filter(is_image_name(F.col("name"))).select(
        "photo_id", "folder", "name", join_path(F.col("folder"), F.col("name")).alias("path"),
        stem(F.col("name")).alias("stem"), F.lower(extension(F.col("name"))).alias("ext"))


def image_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files that cannot be used, with the first reason that applies."""
    photos = read_table(spark, data_dir, "photos")
    reason = (F.when(F.col("n_bytes") == 0, "empty_file")
              .when(F.col("width").isNull() | F.col("height").isNull(), "undecodable")
              .when(~is_image_name(F.col("name")), "not_an_image"))
    return photos.select("photo_id", "folder", "name", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names uploaded more than once, and which upload's result wins."""
    photos = read_table(spark, data_dir, "photos")
    grouped = tr.uploads(photos).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_sends"), F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.max_by("photo_id", F.struct("received_at", "photo_id")).alias("winner"))
    return grouped.filter(F.col("n_sends") >= 2)


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above whose
# result plain SQL can state; the tests compare each job with its statement.

_STEM_SQL = ("CASE WHEN strpos(name, '.') > 0 THEN regexp_extract(name, '^(.*)[.][^.]*$', 1) "
             "ELSE name END")
_EXT_SQL = "CASE WHEN strpos(name, '.') > 0 THEN regexp_extract(name, '[.]([^.]*)$', 1) END"

FILE_NAMES_SQL = f"""
SELECT photo_id, folder || '/' || name AS path, {_STEM_SQL} AS stem,
       {_STEM_SQL} || '.txt' AS label_name, {_STEM_SQL} || '.json' AS json_name
FROM photos
"""

LIST_IMAGES_SQL = f"""
SELECT photo_id, folder, name, folder || '/' || name AS path, {_STEM_SQL} AS stem,
       lower({_EXT_SQL}) AS ext
FROM photos
WHERE coalesce(lower({_EXT_SQL}) IN ('jpg', 'jpeg', 'png'), false)
"""

IMAGE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT photo_id, folder, name,
         CASE WHEN n_bytes = 0 THEN 'empty_file'
              WHEN width IS NULL OR height IS NULL THEN 'undecodable'
              WHEN NOT coalesce(lower({_EXT_SQL}) IN ('jpg', 'jpeg', 'png'), false) THEN 'not_an_image'
         END AS reason
  FROM photos)
WHERE reason IS NOT NULL
"""

DUPLICATE_UPLOADS_SQL = """
SELECT name, count(*) AS n_sends, min(received_at) AS first_at, max(received_at) AS last_at,
       (list(photo_id ORDER BY received_at DESC, photo_id DESC))[1] AS winner
FROM photos
WHERE starts_with(folder, 'uploads/')
GROUP BY name
HAVING count(*) >= 2
"""

EMPTY_FRAMES_SQL = """
WITH winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY received_at DESC, photo_id DESC) AS rn
    FROM photos WHERE starts_with(folder, 'uploads/'))
  WHERE rn = 1 AND width IS NOT NULL AND height IS NOT NULL),
latest AS (SELECT photo_id, max(detected_at) AS at FROM detections GROUP BY photo_id),
boxed AS (
  SELECT DISTINCT d.photo_id FROM detections d JOIN latest l
    ON d.photo_id = l.photo_id AND d.detected_at = l.at
  WHERE d.conf >= 0.25)
SELECT name, photo_id, folder FROM winners
WHERE photo_id NOT IN (SELECT photo_id FROM boxed)
"""


def _iou_sql(a: str, b: str) -> str:
    inter = (f"greatest(0, least({a}.fx2, {b}.fx2) - greatest({a}.fx1, {b}.fx1)) * "
             f"greatest(0, least({a}.fy2, {b}.fy2) - greatest({a}.fy1, {b}.fy1))")
    area_a = f"greatest(0, {a}.fx2 - {a}.fx1) * greatest(0, {a}.fy2 - {a}.fy1)"
    area_b = f"greatest(0, {b}.fx2 - {b}.fx1) * greatest(0, {b}.fy2 - {b}.fy1)"
    union = f"({area_a} + {area_b} - ({inter}))"
    return f"(CASE WHEN {union} > 0 THEN ({inter}) / {union} ELSE 0 END)"


def kept_boxes_sql(chosen: str, iou: float, min_conf: float, max_boxes: int = 300) -> str:
    """CTEs ``cand`` and ``kept``: greedy suppression per photo of the relation ``chosen``
    (which has ``photo_id``), as a recursive walk down each photo's confidence ranking that
    carries the list of kept boxes."""
    box = ("struct_pack(det_id := c.det_id, fx1 := c.fx1, fy1 := c.fy1, fx2 := c.fx2, fy2 := c.fy2, "
           "conf := c.conf, logit_a := c.logit_a, logit_b := c.logit_b)")
    return f"""
latest AS (SELECT photo_id, max(detected_at) AS at FROM detections GROUP BY photo_id),
cand AS (
  SELECT d.photo_id, d.det_id, d.fx1, d.fy1, d.fx2, d.fy2, d.conf, d.logit_a, d.logit_b,
         row_number() OVER (PARTITION BY d.photo_id ORDER BY d.conf DESC, d.det_id) AS k
  FROM detections d JOIN latest l ON d.photo_id = l.photo_id AND d.detected_at = l.at
  WHERE d.conf >= {min_conf} AND d.photo_id IN (SELECT photo_id FROM {chosen})),
walk(photo_id, k, kept) AS (
  SELECT c.photo_id, c.k, [{box}] FROM cand c WHERE c.k = 1
  UNION ALL
  SELECT w.photo_id, c.k,
         CASE WHEN len(w.kept) < {max_boxes}
                   AND NOT list_bool_or(list_transform(w.kept, lambda b: {_iou_sql('b', 'c')} > {iou}))
              THEN list_append(w.kept, {box}) ELSE w.kept END
  FROM walk w JOIN cand c ON c.photo_id = w.photo_id AND c.k = w.k + 1),
kept AS (
  SELECT photo_id, kept FROM (
    SELECT *, row_number() OVER (PARTITION BY photo_id ORDER BY k DESC) AS rn FROM walk)
  WHERE rn = 1)"""


def _winners_sql(where: str, keys: str = "name") -> str:
    return f"""
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY received_at DESC, photo_id DESC) AS rn
    FROM photos WHERE {where})
  WHERE rn = 1 AND width IS NOT NULL AND height IS NOT NULL)"""


_CLASS_SQL = ("CASE WHEN CAST(trunc(b.fx2) AS INTEGER) - CAST(trunc(b.fx1) AS INTEGER) < 128 "
              "OR CAST(trunc(b.fy2) AS INTEGER) - CAST(trunc(b.fy1) AS INTEGER) < 128 THEN 0 "
              "WHEN b.logit_a > 0 AND NOT isnan(b.logit_a) THEN 1 ELSE 0 END")


def _results_sql(where: str, keys: str = "name", extra: str = "") -> str:
    return "WITH RECURSIVE " + _winners_sql(where, keys) + "," + kept_boxes_sql("winners", 0.7, 0.25) + f""",
results AS (
  SELECT w.name, w.photo_id{extra},
         coalesce(list_transform(k.kept, lambda b: [CAST(trunc(b.fx1) AS INTEGER), CAST(trunc(b.fy1) AS INTEGER),
                                              CAST(trunc(b.fx2) AS INTEGER), CAST(trunc(b.fy2) AS INTEGER)]), []) AS bboxes,
         coalesce(list_transform(k.kept, lambda b: b.conf), []) AS confs,
         coalesce(list_transform(k.kept, lambda b: {_CLASS_SQL}), []) AS classes
  FROM winners w LEFT JOIN kept k ON w.photo_id = k.photo_id)
"""


_UPLOADS = "starts_with(folder, 'uploads/')"

REVIEW_UPLOADS_SQL = _results_sql(_UPLOADS) + "SELECT name, photo_id, bboxes, confs, classes FROM results"

REVIEW_FOLDER_SQL = _results_sql("folder = 'images_empty'") + \
    "SELECT name, photo_id, bboxes, confs, classes FROM results"

_COUNTS = """
  sum(list_count(list_filter(classes, lambda c: c = 1)))::BIGINT AS positive,
  sum(list_count(list_filter(classes, lambda c: c = 0)))::BIGINT AS negative,
  sum(CASE WHEN len(classes) = 0 THEN 1 ELSE 0 END)::BIGINT AS empty"""

TRIAGE_SUMMARY_SQL = _results_sql(_UPLOADS) + f"""
, totals AS (SELECT {_COUNTS} FROM results)
SELECT 'positive' AS category, positive AS n FROM totals
UNION ALL SELECT 'negative', negative FROM totals
UNION ALL SELECT 'empty', empty FROM totals
UNION ALL SELECT 'all', positive + negative + empty FROM totals
"""

TRIAGE_BY_CAMERA_SQL = _results_sql(_UPLOADS, extra=", w.source") + f"""
SELECT source, count(*)::BIGINT AS n_photos, {_COUNTS} FROM results GROUP BY source
"""

TRIAGE_BY_SESSION_SQL = _results_sql(_UPLOADS, keys="session, name", extra=", w.session") + f"""
SELECT session, positive, negative, empty, positive + negative + empty AS "all"
FROM (SELECT session, {_COUNTS} FROM results GROUP BY session)
"""

FILTER_RESULTS_SQL = _results_sql(_UPLOADS) + """
SELECT 'all' AS mode, name, photo_id FROM results
UNION ALL SELECT 'positive', name, photo_id FROM results WHERE list_contains(classes, 1)
UNION ALL SELECT 'negative', name, photo_id FROM results WHERE list_contains(classes, 0)
"""

EXPORT_NAME_CLASHES_SQL = _results_sql(_UPLOADS) + f"""
SELECT json_name, count(*)::BIGINT AS n_names, list(name ORDER BY name) AS names
FROM (SELECT DISTINCT name, {_STEM_SQL} || '.json' AS json_name FROM results)
GROUP BY json_name HAVING count(*) >= 2
"""

BUNDLE_MANIFEST_SQL = _results_sql(_UPLOADS) + f"""
SELECT name, 'images/' || name AS entry, 'image' AS kind FROM results WHERE list_contains(classes, 1)
UNION ALL
SELECT name, 'labels/' || {_STEM_SQL} || '.json', 'label' FROM results WHERE list_contains(classes, 1)
"""

SIZE_RULE_SWEEP_SQL = "WITH RECURSIVE " + _winners_sql(_UPLOADS) + "," + \
    kept_boxes_sql("winners", 0.7, 0.25) + """,
boxes AS (
  SELECT w.photo_id, unnest(k.kept) AS b FROM winners w JOIN kept k ON w.photo_id = k.photo_id),
sides AS (
  SELECT CASE WHEN b.logit_a > 0 AND NOT isnan(b.logit_a) THEN 1 ELSE 0 END AS pos,
         least(CAST(trunc(b.fx2) AS INTEGER) - CAST(trunc(b.fx1) AS INTEGER),
               CAST(trunc(b.fy2) AS INTEGER) - CAST(trunc(b.fy1) AS INTEGER)) AS side
  FROM boxes),
sizes AS (SELECT unnest([64, 96, 128, 160, 192, 256]) AS min_size),
empties AS (SELECT count(*)::BIGINT AS empty FROM winners WHERE photo_id NOT IN (SELECT photo_id FROM kept))
SELECT CAST(min_size AS INTEGER) AS min_size,
       coalesce(sum(CASE WHEN pos = 1 AND side >= min_size THEN 1 ELSE 0 END), 0)::BIGINT AS positive,
       coalesce(sum(CASE WHEN pos = 1 AND side >= min_size THEN 0 ELSE 1 END), 0)::BIGINT AS negative,
       (SELECT empty FROM empties) AS empty
FROM sizes LEFT JOIN sides ON true
GROUP BY min_size
"""

SUPPRESS_OVERLAPS_SQL = "WITH RECURSIVE " + kept_boxes_sql("detections", 0.3, 0.25) + """
SELECT b.det_id, photo_id, CAST(i - 1 AS INTEGER) AS rank, b.conf
FROM (SELECT photo_id, unnest(kept) AS b, unnest(generate_series(1, len(kept))) AS i FROM kept)
"""

_FOLDER_BOXES_SQL = """WITH RECURSIVE chosen AS (
  SELECT * FROM photos WHERE folder = 'images' AND width IS NOT NULL AND height IS NOT NULL),""" + \
    kept_boxes_sql("chosen", 0.7, 0.25) + """,
boxes AS (
  SELECT c.photo_id, unnest(k.kept) AS b, unnest(generate_series(0, len(k.kept) - 1)) AS box_idx
  FROM chosen c JOIN kept k ON c.photo_id = k.photo_id)
"""

ENSEMBLE_DISAGREEMENTS_SQL = _FOLDER_BOXES_SQL + """
SELECT * FROM (
  SELECT photo_id, CAST(box_idx AS INTEGER) AS box_idx, b.logit_a AS logit_a, b.logit_b AS logit_b,
         CASE WHEN b.logit_a > 0 AND NOT isnan(b.logit_a) THEN 1 ELSE 0 END AS single,
         CASE WHEN coalesce(0.5 * b.logit_a + 0.5 * b.logit_b > 0 AND NOT isnan(0.5 * b.logit_a + 0.5 * b.logit_b), false)
              THEN 1 ELSE 0 END AS blend
  FROM boxes)
WHERE single <> blend
"""


ANIMAL_VISITS_SQL = f"""
WITH shots AS (
  SELECT p.source, p.taken_at, r.photo_id, list_max([c FOR c, k IN r.confs IF r.classes[k] = 1]) AS best
  FROM ({REVIEW_UPLOADS_SQL}) r JOIN photos p USING (photo_id)
  WHERE len(r.classes) > 0 AND p.taken_at IS NOT NULL AND p.taken_at::DATE <> DATE '1970-01-01'),
marked AS (
  SELECT *, coalesce(taken_at - lag(taken_at) OVER w > INTERVAL 30 MINUTE, true) AS begins FROM shots
  WINDOW w AS (PARTITION BY source ORDER BY taken_at, photo_id)),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY source ORDER BY taken_at, photo_id) AS visit FROM marked)
SELECT source, min(taken_at) AS started_at, max(taken_at) AS ended_at, count(*) AS n_photos, count(best) AS n_usable,
       first(photo_id ORDER BY best DESC NULLS LAST, taken_at, photo_id) FILTER (best IS NOT NULL) AS best_photo
FROM numbered GROUP BY source, visit
"""
