"""Embedding and near-duplicate jobs: vector checks, pair joins, clusters and cluster-safe splits.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.  Clustering jobs run
their connected-components rounds eagerly (each round is checkpointed); everything after that is
lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phototriage.operators import clustering as cl
from phototriage.operators import splits
from phototriage.operators import vectors as vx
from phototriage.operators.pairs import approx_pairs
from phototriage.plans.dataset import annotation_pixels
from phototriage.session import checkpoint_root
from phototriage.sources.tables import read_table

ANNOTATED_FOLDER = "images"
EPS = 0.3
MIN_SAMPLES = 4
MIN_COSINE = 0.955


def vector_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored embeddings that cannot be clustered, with the first reason."""
    return vx.vector_quarantine(read_table(spark, data_dir, "photo_vectors"))


def unit_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unit-length vector per photo, from its latest usable stored embedding."""
    return vx.unit_normalise(read_table(spark, data_dir, "photo_vectors"))


def standardise_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit vectors standardised per dimension (population deviation)."""
    return vx.standardise(unit_normalise(spark, data_dir)).select("photo_id", "z")


def project_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two leading principal components of the standardised vectors."""
    return vx.project(standardise_vectors(spark, data_dir), "z", 2).select("photo_id", "pc1", "pc2")


def annotated_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of the photos in the annotated folder as they are stored, with the ``norm`` to divide them by."""
    photos = read_table(spark, data_dir, "photos").filter(F.col("folder") == ANNOTATED_FOLDER)
    latest = vx.latest_vectors(read_table(spark, data_dir, "photo_vectors"))
    return latest.join(photos.select("photo_id"), "photo_id", "left_semi")


def similar_pairs(spark: SparkSession, data_dir: str, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Every pair of photos whose unit embeddings have cosine at least ``min_cosine``."""
    return cl.similar_pairs(vx.latest_vectors(read_table(spark, data_dir, "photo_vectors")), min_cosine)


def neighbour_pairs(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """Every pair of annotated-folder photos within Euclidean distance ``eps``."""
    return cl.neighbour_pairs(annotated_vectors(spark, data_dir), eps)


def approx_neighbour_pairs(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """Near-duplicate pairs by random-projection LSH; each returned pair is a true pair."""
    unit = F.transform("vec", lambda x: x.cast("double") / F.col("norm"))
    return approx_pairs(annotated_vectors(spark, data_dir).select("photo_id", unit.alias("vec")), eps)


def dbscan_clusters(spark: SparkSession, data_dir: str, eps: float = EPS,
                    min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Density clusters of the annotated-folder photos: cluster, and role core/border/noise."""
    return cl.dbscan(annotated_vectors(spark, data_dir), eps, min_samples)


def threshold_clusters(spark: SparkSession, data_dir: str, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Connected components of the thresholded similarity graph of annotated-folder photos."""
    return cl.threshold_clusters(annotated_vectors(spark, data_dir), min_cosine)


def _split_by_clusters(rows: DataFrame, clusters: DataFrame, missing: Column, out: str) -> DataFrame:
    """``rows`` with ``cluster`` (``missing`` without one) and the side ``out`` that whole clusters take.

    A valid box's name says its photo, so clusters and sides are found for each name and the boxes
    themselves are neither stored nor sent anew.
    """
    checkpoint_root(rows.sparkSession)
    names = rows.groupBy("name", "photo_id").agg(F.count(F.lit(1)).alias("n"))
    joined = names.join(clusters.select("photo_id", F.col("cluster").alias("_c")), "photo_id", "left")
    counts = joined.select("name", F.coalesce("_c", missing).cast("bigint").alias("cluster"), "n").checkpoint()
    val = splits.validation_names(counts, 0.2).withColumn("_val", F.lit(True))
    side = F.when(F.col("_val"), "val").otherwise("train").alias(out)
    return rows.join(counts.join(val, "name", "left").select("name", "cluster", side), "name")


def cluster_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation rows split by whole DBSCAN clusters, smallest first, until val holds a fifth."""
    rows = annotation_pixels(spark, data_dir)
    out = _split_by_clusters(rows, dbscan_clusters(spark, data_dir), F.lit(cl.NOISE), "split_dbscan")
    return out.select("name", "box_idx", "cluster", "split_dbscan")


def threshold_cluster_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation rows split by whole similarity-threshold clusters; vector-less photos alone."""
    rows = annotation_pixels(spark, data_dir)
    out = _split_by_clusters(rows, threshold_clusters(spark, data_dir), F.col("photo_id"), "split_threshold")
    return out.select("name", "box_idx", "cluster", "split_threshold")


def classifier_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid annotated boxes with pixel corners, the random split and the cluster-safe split."""
    rows = annotation_pixels(spark, data_dir)
    out = _split_by_clusters(rows.withColumn("split", splits.image_side(F.col("name"))),
                             dbscan_clusters(spark, data_dir), F.lit(cl.NOISE), "split_dbscan")
    return out.select("name", "box_idx", "photo_id", "xc", "yc", "w", "h", "x1", "y1", "x2", "y2",
                      "label", "split", "cluster", "split_dbscan")


build_classifier_dataset = classifier_dataset


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per split and per split and class, for the random and cluster-safe splits."""
    return splits.class_balance(classifier_dataset(spark, data_dir), ["split", "split_dbscan"])


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photos and annotation rows per DBSCAN cluster, noise as one, and the cluster count."""
    clusters = dbscan_clusters(spark, data_dir)
    rows = annotation_pixels(spark, data_dir).groupBy("photo_id").agg(F.count(F.lit(1)).alias("r"))
    per = clusters.join(rows, "photo_id", "left").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_photos"), F.coalesce(F.sum("r"), F.lit(0)).alias("n_rows"))
    per = per.checkpoint()
    # One number for every row: counted once, then attached as a literal.
    n_clusters = per.count()
    return per.select("cluster", F.col("n_photos").cast("bigint"), F.col("n_rows").cast("bigint"),
                      F.lit(n_clusters).cast("bigint").alias("n_clusters"))


def export_images_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy plan of each clustered photo into ``clusters/<cluster>/<name>``."""
    clusters = dbscan_clusters(spark, data_dir)
    photos = read_table(spark, data_dir, "photos").select("photo_id", "folder", "name")
    joined = clusters.join(photos, "photo_id")
    return joined.select(
        "photo_id", F.concat_ws("/", "folder", "name").alias("source"),
        F.concat_ws("/", F.lit("clusters"), F.col("cluster").cast("string"), F.col("name")).alias("target"))


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity-threshold clusters whose rows fall on both sides of a split."""
    data = classifier_dataset(spark, data_dir).drop("cluster")
    groups = threshold_clusters(spark, data_dir).select("photo_id", "cluster")
    joined = data.join(groups, "photo_id")
    parts = []
    for col in ("split", "split_dbscan"):
        per = joined.groupBy("cluster").agg(
            F.sum(F.when(F.col(col) == "train", 1).otherwise(0)).cast("bigint").alias("n_train"),
            F.sum(F.when(F.col(col) == "val", 1).otherwise(0)).cast("bigint").alias("n_val"))
        parts.append(per.filter((F.col("n_train") > 0) & (F.col("n_val") > 0)).select(
            F.lit(col).alias("split_col"), "cluster", "n_train", "n_val"))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB, tables registered as views under their names); the tests compare
# each job with its statement.

VECTOR_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT photo_id, model,
         CASE WHEN vec IS NULL THEN 'null'
              WHEN len(vec) <> 32 OR list_count(vec) <> len(vec) THEN 'wrong_length'
              WHEN list_bool_or(list_transform(vec, lambda x: isnan(x) OR isinf(x))) THEN 'not_finite'
              WHEN list_bool_and(list_transform(vec, lambda x: x = 0)) THEN 'zero' END AS reason
  FROM photo_vectors)
WHERE reason IS NOT NULL
"""

UNIT_VECTORS_SQL = """
WITH usable AS (
  SELECT * FROM photo_vectors
  WHERE vec IS NOT NULL AND len(vec) = 32 AND list_count(vec) = 32
    AND NOT list_bool_or(list_transform(vec, lambda x: isnan(x) OR isinf(x)))
    AND NOT list_bool_and(list_transform(vec, lambda x: x = 0))),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY photo_id ORDER BY computed_at DESC, model) AS rn FROM usable)
  WHERE rn = 1),
unit AS (
  SELECT photo_id,
         list_transform(vec, lambda x: CAST(x AS DOUBLE)
                        / sqrt(list_sum(list_transform(vec, lambda y: CAST(y AS DOUBLE) * CAST(y AS DOUBLE))))) AS vec
  FROM latest)
"""

UNIT_NORMALISE_SQL = UNIT_VECTORS_SQL + "SELECT photo_id, vec FROM unit"

SIMILAR_PAIRS_SQL = UNIT_VECTORS_SQL + """
SELECT a.photo_id AS a, b.photo_id AS b, list_dot_product(a.vec, b.vec) AS cosine
FROM unit a JOIN unit b ON a.photo_id < b.photo_id
WHERE list_dot_product(a.vec, b.vec) >= 0.955
"""

NEIGHBOUR_PAIRS_SQL = UNIT_VECTORS_SQL + """
, annotated AS (SELECT * FROM unit WHERE photo_id IN (SELECT photo_id FROM photos WHERE folder = 'images'))
SELECT a.photo_id AS a, b.photo_id AS b, list_distance(a.vec, b.vec) AS distance
FROM annotated a JOIN annotated b ON a.photo_id < b.photo_id
WHERE list_distance(a.vec, b.vec) <= 0.3
"""

STANDARDISE_VECTORS_SQL = UNIT_VECTORS_SQL + """
, cells AS (SELECT photo_id, unnest(vec) AS x, unnest(generate_series(1, len(vec))) AS i FROM unit),
stats AS (SELECT i, avg(x) AS m, stddev_pop(x) AS s FROM cells GROUP BY i)
SELECT photo_id, list(CASE WHEN s > 0 THEN (x - m) / s ELSE x - m END ORDER BY i) AS z
FROM cells JOIN stats USING (i)
GROUP BY photo_id
"""

THRESHOLD_CLUSTERS_SQL = "WITH RECURSIVE " + UNIT_VECTORS_SQL.strip()[len("WITH "):] + """
, nodes AS (SELECT photo_id FROM unit WHERE photo_id IN (SELECT photo_id FROM photos WHERE folder = 'images')),
edges AS (
  SELECT a.photo_id AS a, b.photo_id AS b FROM unit a JOIN unit b ON a.photo_id < b.photo_id
  WHERE list_dot_product(a.vec, b.vec) >= 0.955
    AND a.photo_id IN (SELECT photo_id FROM nodes) AND b.photo_id IN (SELECT photo_id FROM nodes)),
both_ways AS (SELECT a, b FROM edges UNION ALL SELECT b, a FROM edges),
reach(node, root) AS (
  SELECT photo_id, photo_id FROM nodes
  UNION
  SELECT w.b, r.root FROM reach r JOIN both_ways w ON r.node = w.a),
labelled AS (SELECT node AS photo_id, min(root) AS cluster FROM reach GROUP BY node)
SELECT photo_id, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM labelled
"""


def _body(sql: str) -> str:
    """The CTE list of a ``WITH ...`` statement prefix, without the keyword."""
    text = sql.strip()
    for head in ("WITH RECURSIVE ", "WITH "):
        if text.startswith(head):
            return text[len(head):]
    raise ValueError("not a WITH prefix")


def _dataset_ctes() -> str:
    from phototriage.plans.dataset import DEFAULT_SEED, _VALID_ROWS_SQL, _draw_sql
    return ("WITH RECURSIVE " + _body(_VALID_ROWS_SQL) + ", " + _body(UNIT_VECTORS_SQL) + f"""
, nodes AS (SELECT * FROM unit WHERE photo_id IN (SELECT photo_id FROM photos WHERE folder = 'images')),
pairs AS (
  SELECT a.photo_id AS a, b.photo_id AS b FROM nodes a JOIN nodes b ON a.photo_id < b.photo_id
  WHERE list_distance(a.vec, b.vec) <= 0.3),
ends AS (SELECT a AS p FROM pairs UNION ALL SELECT b FROM pairs),
degree AS (SELECT p, count(*) AS n FROM ends GROUP BY p),
cores AS (SELECT photo_id FROM nodes LEFT JOIN degree ON p = photo_id WHERE coalesce(n, 0) + 1 >= 4),
core_edges AS (
  SELECT a, b FROM pairs WHERE a IN (SELECT photo_id FROM cores) AND b IN (SELECT photo_id FROM cores)
  UNION ALL
  SELECT b, a FROM pairs WHERE a IN (SELECT photo_id FROM cores) AND b IN (SELECT photo_id FROM cores)),
reach(node, root) AS (
  SELECT photo_id, photo_id FROM cores
  UNION
  SELECT e.b, r.root FROM reach r JOIN core_edges e ON r.node = e.a),
core_root AS (SELECT node AS photo_id, min(root) AS root FROM reach GROUP BY node),
numbered AS (SELECT root, CAST(dense_rank() OVER (ORDER BY root) - 1 AS BIGINT) AS cluster
             FROM (SELECT DISTINCT root FROM core_root)),
core_cluster AS (SELECT c.photo_id, n.cluster FROM core_root c JOIN numbered n USING (root)),
border AS (
  SELECT x.p AS photo_id, min(cc.cluster) AS cluster
  FROM (SELECT a AS p, b AS q FROM pairs UNION ALL SELECT b, a FROM pairs) x
  JOIN core_cluster cc ON cc.photo_id = x.q
  WHERE x.p NOT IN (SELECT photo_id FROM cores)
  GROUP BY x.p),
dbscan AS (
  SELECT n.photo_id, CAST(coalesce(c.cluster, b.cluster, -1) AS BIGINT) AS cluster,
         CASE WHEN c.cluster IS NOT NULL THEN 'core' WHEN b.cluster IS NOT NULL THEN 'border'
              ELSE 'noise' END AS role
  FROM nodes n LEFT JOIN core_cluster c USING (photo_id) LEFT JOIN border b USING (photo_id)),
rows_c AS (
  SELECT v.*, coalesce(d.cluster, -1) AS cluster FROM valid v LEFT JOIN dbscan d USING (photo_id)),
group_sizes AS (SELECT cluster, count(*) AS size FROM rows_c GROUP BY cluster),
group_order AS (
  SELECT cluster, coalesce(sum(size) OVER (ORDER BY size, cluster ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING), 0) AS before
  FROM group_sizes),
val_names AS (
  SELECT DISTINCT name FROM rows_c
  WHERE cluster IN (SELECT cluster FROM group_order
                    WHERE before < trunc(0.2 * (SELECT count(*) FROM rows_c)))),
dataset AS (
  SELECT r.name, r.box_idx, r.photo_id, r.xc, r.yc, r.w, r.h,
         CAST(trunc((r.xc - r.w / 2) * r.width) AS INTEGER) AS x1,
         CAST(trunc((r.yc - r.h / 2) * r.height) AS INTEGER) AS y1,
         CAST(trunc((r.xc + r.w / 2) * r.width) AS INTEGER) AS x2,
         CAST(trunc((r.yc + r.h / 2) * r.height) AS INTEGER) AS y2, r.label,
         CASE WHEN {_draw_sql(DEFAULT_SEED, 'image_split', 'r.name')} > 0.2 THEN 'train' ELSE 'val' END AS split,
         r.cluster,
         CASE WHEN r.name IN (SELECT name FROM val_names) THEN 'val' ELSE 'train' END AS split_dbscan
  FROM rows_c r)
""")


DBSCAN_CLUSTERS_SQL = _dataset_ctes() + "SELECT photo_id, cluster, role FROM dbscan"

CLUSTER_SPLIT_SQL = _dataset_ctes() + "SELECT name, box_idx, cluster, split_dbscan FROM dataset"

BUILD_CLASSIFIER_DATASET_SQL = _dataset_ctes() + """
SELECT name, box_idx, photo_id, xc, yc, w, h, x1, y1, x2, y2, label, split, cluster, split_dbscan FROM dataset
"""

CLASS_BALANCE_SQL = _dataset_ctes() + """
SELECT 'split' AS split_col, split, CAST(label AS INTEGER) AS label, count(*)::BIGINT AS n
FROM dataset GROUP BY GROUPING SETS ((split, label), (split))
UNION ALL
SELECT 'split_dbscan', split_dbscan, CAST(label AS INTEGER), count(*)::BIGINT
FROM dataset GROUP BY GROUPING SETS ((split_dbscan, label), (split_dbscan))
"""

CLUSTER_PROFILE_SQL = _dataset_ctes() + """
, per AS (
  SELECT d.cluster, count(*)::BIGINT AS n_photos, coalesce(sum(r.n), 0)::BIGINT AS n_rows
  FROM dbscan d LEFT JOIN (SELECT photo_id, count(*) AS n FROM valid GROUP BY photo_id) r USING (photo_id)
  GROUP BY d.cluster)
SELECT cluster, n_photos, n_rows, (SELECT count(*) FROM per)::BIGINT AS n_clusters FROM per
"""

EXPORT_IMAGES_BY_CLUSTER_SQL = _dataset_ctes() + """
SELECT d.photo_id, p.folder || '/' || p.name AS source,
       'clusters/' || CAST(d.cluster AS VARCHAR) || '/' || p.name AS target
FROM dbscan d JOIN photos p USING (photo_id)
"""


_THRESHOLD_CTES = """
, t_nodes AS (SELECT photo_id FROM nodes),
t_edges AS (
  SELECT a.photo_id AS a, b.photo_id AS b FROM nodes a JOIN nodes b ON a.photo_id < b.photo_id
  WHERE list_dot_product(a.vec, b.vec) >= 0.955),
t_both AS (SELECT a, b FROM t_edges UNION ALL SELECT b, a FROM t_edges),
t_reach(node, root) AS (
  SELECT photo_id, photo_id FROM t_nodes
  UNION
  SELECT w.b, r.root FROM t_reach r JOIN t_both w ON r.node = w.a),
t_cluster AS (SELECT node AS photo_id, min(root) AS cluster FROM t_reach GROUP BY node),
t_rows AS (
  SELECT v.name, v.box_idx, CAST(coalesce(t.cluster, v.photo_id) AS BIGINT) AS cluster
  FROM valid v LEFT JOIN t_cluster t USING (photo_id)),
t_sizes AS (SELECT cluster, count(*) AS size FROM t_rows GROUP BY cluster),
t_order AS (
  SELECT cluster, coalesce(sum(size) OVER (ORDER BY size, cluster ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING), 0) AS before
  FROM t_sizes),
t_val AS (
  SELECT DISTINCT name FROM t_rows
  WHERE cluster IN (SELECT cluster FROM t_order WHERE before < trunc(0.2 * (SELECT count(*) FROM t_rows))))
"""

THRESHOLD_CLUSTER_SPLIT_SQL = _dataset_ctes() + _THRESHOLD_CTES + """
SELECT name, box_idx, cluster,
       CASE WHEN name IN (SELECT name FROM t_val) THEN 'val' ELSE 'train' END AS split_threshold
FROM t_rows
"""

SPLIT_LEAKAGE_CHECK_SQL = _dataset_ctes() + _THRESHOLD_CTES + """
, joined AS (SELECT d.*, t.cluster AS t_cluster FROM dataset d JOIN t_cluster t USING (photo_id)),
sides AS (
  SELECT 'split' AS split_col, t_cluster AS cluster,
         sum(CASE WHEN split = 'train' THEN 1 ELSE 0 END)::BIGINT AS n_train,
         sum(CASE WHEN split = 'val' THEN 1 ELSE 0 END)::BIGINT AS n_val
  FROM joined GROUP BY t_cluster
  UNION ALL
  SELECT 'split_dbscan', t_cluster,
         sum(CASE WHEN split_dbscan = 'train' THEN 1 ELSE 0 END)::BIGINT,
         sum(CASE WHEN split_dbscan = 'val' THEN 1 ELSE 0 END)::BIGINT
  FROM joined GROUP BY t_cluster)
SELECT split_col, cluster, n_train, n_val FROM sides WHERE n_train > 0 AND n_val > 0
"""
