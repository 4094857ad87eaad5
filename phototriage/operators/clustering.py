"""Near-duplicate clustering of photo embeddings: DBSCAN and thresholded-similarity components.

Both compare vectors by the exact join of :mod:`phototriage.operators.pairs`, so no pair within the
radius is missed (a missed pair could put two near copies on opposite sides of a split), and both
find connected components with :mod:`phototriage.operators.components`.  Pairs are never stored:
the join gives a few links for each photo, so a burst of many copies stays small.  Vectors are of unit
length, or become so when divided by their column ``norm``.

DBSCAN (Ester et al., 1996) here is deterministic:

* the neighbours of a photo are the photos within ``eps`` plus the photo itself, and it is a
  *core* photo when it has at least ``min_samples`` of them;
* clusters are the components of the core photos joined by core-to-core pairs only, numbered
  0, 1, ... by their smallest core photo id;
* a non-core photo next to a core photo is a *border* photo of the smallest such cluster; any
  other photo is *noise*, cluster -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phototriage.operators.components import component_roots, label_components
from phototriage.operators.ordering import with_global_rank
from phototriage.operators.pairs import NearBlocks, cosine_radius, exact_pairs

NOISE = -1


def neighbour_pairs(vectors: DataFrame, eps: float = 0.3) -> DataFrame:
    """All pairs ``a < b`` of unit vectors within Euclidean distance ``eps``: ``a, b, distance``."""
    return exact_pairs(vectors, eps).select("a", "b", "distance")


def similar_pairs(vectors: DataFrame, min_cosine: float = 0.955) -> DataFrame:
    """All pairs ``a < b`` of unit vectors with cosine at least ``min_cosine``: ``a, b, cosine``."""
    return exact_pairs(vectors, _covering_radius(min_cosine), min_cosine).select("a", "b", "cosine")


def _covering_radius(min_cosine: float) -> float:
    return cosine_radius(min_cosine) * (1.0 + 1e-9) + 1e-12


def dbscan(vectors: DataFrame, eps: float = 0.3, min_samples: int = 4) -> DataFrame:
    """``photo_id, cluster, role`` for every row of ``vectors`` (``photo_id, vec``)."""
    if min_samples < 1:
        raise ValueError("min_samples must be at least 1")
    blocks = NearBlocks(vectors, eps)
    links = blocks.links(min_samples - 1).checkpoint()
    ends = links.select("core", F.explode(F.array("a", "b")).alias("photo_id"))
    near = ends.groupBy("photo_id").agg(F.max("core").alias("sure"), F.count_if(~F.col("core")).alias("n_near"))
    nodes = blocks.placed.select(F.col("id").alias("photo_id")).join(near, "photo_id", "left").select(
        "photo_id", (F.coalesce("sure", F.lit(False)) | (F.coalesce("n_near", F.lit(0)) + 1 >= min_samples)).alias("core")).checkpoint()
    cores = nodes.filter("core").select("photo_id")

    a_core, b_core = (nodes.select(F.col("photo_id").alias(c), F.col("core").alias(f"{c}_core")) for c in ("a", "b"))
    others = links.filter(~F.col("core")).select("a", "b").join(a_core, "a").join(b_core, "b").checkpoint()
    core_edges = links.filter("core AND a != b").select("a", "b").unionByName(others.filter("a_core AND b_core").select("a", "b"))
    labelled = label_components(cores, core_edges, node_col="photo_id", out="root")

    roots = labelled.select("root").distinct()
    numbered = with_global_rank(roots, ["root"], out="_rank").select(
        "root", (F.col("_rank") - 1).cast("bigint").alias("cluster"))
    core_clusters = labelled.join(numbered, "root").select("photo_id", "cluster")

    # Border photos: the smallest cluster among their core neighbours.
    beside = others.filter("a_core != b_core")
    to_core = beside.select(F.when(F.col("a_core"), F.col("b")).otherwise(F.col("a")).alias("border_id"),
                            F.when(F.col("a_core"), F.col("a")).otherwise(F.col("b")).alias("photo_id"))
    border = to_core.join(core_clusters, "photo_id").groupBy(F.col("border_id").alias("photo_id")).agg(
        F.min("cluster").alias("cluster"))

    out = nodes.join(core_clusters, "photo_id", "left").join(
        border.withColumnRenamed("cluster", "b_cluster"), "photo_id", "left")
    cluster = F.coalesce(F.col("cluster"), F.col("b_cluster"), F.lit(NOISE)).cast("bigint")
    role = (F.when(F.col("core"), "core").when(F.col("b_cluster").isNotNull(), "border")
            .otherwise("noise"))
    return out.select("photo_id", cluster.alias("cluster"), role.alias("role")).checkpoint()


def threshold_clusters(vectors: DataFrame, min_cosine: float = 0.955) -> DataFrame:
    """``photo_id, cluster, size``: components of the ``cosine >= min_cosine`` graph.

    ``cluster`` is the smallest photo id of the component; a photo with no link is its own.
    """
    blocks = NearBlocks(vectors, _covering_radius(min_cosine), min_cosine)
    links = blocks.links().filter("a != b").select("a", "b")
    labelled = label_components(blocks.placed.select(F.col("id").alias("photo_id")), links, node_col="photo_id", out="cluster")
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    out = labelled.join(sizes, "cluster").select("photo_id", "cluster", F.col("size").cast("bigint"))
    return out.checkpoint()


__all__ = ["NOISE", "component_roots", "dbscan", "neighbour_pairs", "similar_pairs",
           "threshold_clusters"]
