"""Embedding vectors: checks, one vector per photo, unit length, standardising and projection.

Vectors stay ``array<double>`` columns handled by higher-order functions on the JVM; MLlib's
vector type is used only at the PCA call.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIM = 32


def vector_problem(vec: Column, dim: int = DIM) -> Column:
    """First reason a stored vector cannot be clustered, or null when it can."""
    has_null = F.exists(vec, lambda x: x.isNull())
    not_finite = F.exists(vec, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    all_zero = F.forall(vec, lambda x: x == 0)
    return (F.when(vec.isNull(), "null")
            .when((F.size(vec) != dim) | has_null, "wrong_length")
            .when(not_finite, "not_finite")
            .when(all_zero, "zero"))


def vector_quarantine(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows whose vector fails, repeated rows kept, with the first reason."""
    return vectors.select("photo_id", "model", vector_problem(F.col("vec"), dim).alias("reason")).filter(
        F.col("reason").isNotNull())


def l2_norm(vec: Column) -> Column:
    return F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def latest_vectors(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """One stored vector per photo, from its latest usable row, and the ``norm`` that makes it unit length.

    Ties on ``computed_at`` go to the smaller model name.  The choice is a ``min_by``
    aggregation, reduced map-side, so a photo stored many times never lands whole in one task.
    """
    usable = vectors.filter(vector_problem(F.col("vec"), dim).isNull())
    # Microseconds since the epoch, computed on the zone-free value (no session time zone).
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', computed_at)")
    newest_first = F.struct((-micros).alias("t"), F.col("model").alias("m"))
    latest = usable.groupBy("photo_id").agg(F.min_by("vec", newest_first).alias("vec"))
    return latest.select("photo_id", "vec", l2_norm(F.col("vec")).alias("norm"))


def unit_normalise(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """One unit-length ``array<double>`` per photo from its latest usable row."""
    return latest_vectors(vectors, dim).select(
        "photo_id", F.transform("vec", lambda x: x.cast("double") / F.col("norm")).alias("vec"))


def dimension_stats(vectors: DataFrame, col: str = "vec") -> list[tuple[float, float]]:
    """Per-dimension mean and population deviation; one small row per dimension reaches the driver."""
    exploded = vectors.select(F.posexplode(col).alias("i", "x"))
    stats = exploded.groupBy("i").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).collect()
    by_dim = {r.i: (r.m, r.s) for r in stats}
    return [by_dim[i] for i in sorted(by_dim)]


def standardise(vectors: DataFrame, col: str = "vec", out: str = "z") -> DataFrame:
    """Per-dimension z-scores with the population deviation; a constant dimension is only centred."""
    stats = dimension_stats(vectors, col)
    means = F.array(*[F.lit(float(m)) for m, _ in stats])
    devs = F.array(*[F.lit(float(s) if s else 0.0) for _, s in stats])
    z = F.zip_with(F.zip_with(F.col(col), means, lambda x, m: x - m), devs,
                   lambda c, s: F.when(s > 0, c / s).otherwise(c))
    return vectors.withColumn(out, z)


def project(vectors: DataFrame, col: str = "z", k: int = 2) -> DataFrame:
    """Dot products with the ``k`` leading principal components (input already centred)."""
    feats = vectors.withColumn("_f", array_to_vector(F.col(col)))
    model = PCA(k=k, inputCol="_f", outputCol="_pc").fit(feats)
    out = model.transform(feats).withColumn("_pc", vector_to_array("_pc"))
    return out.select("*", *[F.col("_pc")[i].alias(f"pc{i + 1}") for i in range(k)]).drop("_f", "_pc")


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
