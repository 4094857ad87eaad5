"""Train/validation splits that never leak: per image, per cluster, per fold, and exact-size.

All randomness is a keyed hash of the seed and the row's key (:mod:`phototriage.functions.keyed`),
so a split is the same on every rerun, cluster size and retry.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototriage.functions.keyed import keyed_flag, keyed_uniform
from phototriage.operators.ordering import with_global_rank, with_running_sum
from phototriage.session import checkpoint_root

NOISE = -1


def random_image_split(boxes: DataFrame, val_fraction: float = 0.2, seed: int = 5,
                       key: str = "name") -> DataFrame:
    """One draw per image: ``train`` when ``u > val_fraction``, else ``val``; sizes approximate."""
    return boxes.select(key).distinct().withColumn("split", image_side(F.col(key), val_fraction, seed))


def image_side(name: Column, val_fraction: float = 0.2, seed: int = 5) -> Column:
    """The side that the image's draw gives it."""
    u = keyed_uniform(seed, "image_split", name)
    return F.when(u > F.lit(float(val_fraction)), "train").otherwise("val")


def exact_split(items: DataFrame, val_fraction: float = 0.1, seed: int = 5,
                key: str = "name") -> DataFrame:
    """Exactly ``ceil(val_fraction·n)`` rows go to ``val``, chosen by a seeded shuffle.

    The shuffle is the order of a keyed hash (ties by key), ranked globally without a
    single-task window.
    """
    n = items.count()
    n_val = math.ceil(Fraction(str(val_fraction)) * n)
    drawn = items.withColumn("_u", keyed_uniform(seed, "exact_split", F.col(key)))
    ranked = with_global_rank(drawn, ["_u", key], out="_r")
    return ranked.withColumn("split", F.when(F.col("_r") <= n_val, "val").otherwise("train")).drop("_u", "_r")


def cluster_split(boxes: DataFrame, cluster_col: str = "cluster", val_fraction: float = 0.2,
                  name_col: str = "name", out: str = "split_dbscan", noise: str = "group") -> DataFrame:
    """Whole clusters, smallest first, go to validation until it holds ``val_fraction`` of rows.

    * Size counts rows (repeated rows too); groups order by size, then cluster id.
    * A group is ``val`` when the rows of the groups before it number fewer than
      ``trunc(val_fraction·N)``; the group crossing the target is included whole.
    * A row is ``val`` when its image name occurs in any validation group.
    * All noise (cluster -1) is one group, like any other; with ``noise="singletons"`` each image
      without a cluster is a group of its own, so that much noise cannot fill one side.
    """
    checkpoint_root(boxes.sparkSession)
    counts = boxes.groupBy(F.col(name_col).alias("name"), F.col(cluster_col).alias("cluster")).agg(F.count(F.lit(1)).alias("n"))
    val_names = validation_names(counts.checkpoint(), val_fraction, noise).select(F.col("name").alias(name_col), F.lit(True).alias("_val"))
    return boxes.join(val_names, name_col, "left").select(*boxes.columns, F.when(F.col("_val"), "val").otherwise("train").alias(out))


def validation_names(counts: DataFrame, val_fraction: float = 0.2, noise: str = "group") -> DataFrame:
    """The image names that :func:`cluster_split` puts into validation.

    ``counts`` holds ``name, cluster`` and the number ``n`` of their rows; it is read several times.
    """
    if noise not in ("group", "singletons"):
        raise ValueError("noise must be 'group' or 'singletons'")
    group = ["cluster", "_single"]
    alone = (F.col("cluster") == NOISE) & F.lit(noise == "singletons")
    counts = counts.withColumn("_single", F.when(alone, F.col("name")).otherwise(""))
    target = int(math.floor(val_fraction * (counts.agg(F.sum("n")).first()[0] or 0)))
    sizes = counts.groupBy(*group).agg(F.sum("n").alias("_n"))
    before = with_running_sum(sizes, ["_n", *group], F.col("_n"), out="_before", exclusive=True)
    val_groups = before.filter(F.col("_before") < F.lit(target)).select(*group)
    return counts.join(val_groups, group, "left_semi").select("name").distinct()


def select_split(df: DataFrame, mode: str, split_col: str, fold: int | None = None) -> DataFrame:
    """Rows of one side: ``split_col == mode``, or with a fold, val ``== fold`` and train ``!= fold``.

    A null fold counts as training data.
    """
    if fold is None:
        return df.filter(F.col(split_col) == F.lit(mode))
    same = F.col(split_col).eqNullSafe(F.lit(fold))
    if mode == "val":
        return df.filter(same)
    if mode == "train":
        return df.filter(~same)
    raise ValueError("mode must be 'train' or 'val'")


def fold_modes(df: DataFrame, fold_col: str, fold: int) -> DataFrame:
    """Every row tagged with the side it takes for cross-validation fold ``fold``."""
    same = F.col(fold_col).eqNullSafe(F.lit(fold))
    return df.withColumn("mode", F.when(same, "val").otherwise("train"))


def class_balance(df: DataFrame, split_cols: list[str], label_col: str = "label") -> DataFrame:
    """Row counts per split value (label null) and per split value and label, for each split column."""
    parts = []
    for col in split_cols:
        per = df.groupBy(F.col(col).alias("split"), F.col(label_col).alias("label")).agg(
            F.count(F.lit(1)).alias("n"))
        totals = per.groupBy("split").agg(F.sum("n").alias("n")).select(
            "split", F.lit(None).cast("int").alias("label"), "n")
        parts.append(per.unionByName(totals).select(F.lit(col).alias("split_col"), "split",
                                                    F.col("label").cast("int"), F.col("n").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def add_synthetic_negatives(samples: DataFrame, seed: int, epoch: int | Column,
                            p_neg: float = 1.0, p_resize: float = 0.5,
                            keys: tuple[str, ...] = ("name", "box_idx")) -> DataFrame:
    """Each row gives variant ``orig``; a positive also gives, with chance ``p_neg``, a class-0
    ``partial`` (chance ``p_resize``) or ``blur`` copy.  One scan, no union."""
    key_cols = [F.col(k) for k in keys]
    ep = epoch if isinstance(epoch, Column) else F.lit(int(epoch))
    make_neg = (F.col("label") == 1) & keyed_flag(seed, "negative", p_neg, ep, *key_cols)
    kind = F.when(keyed_flag(seed, "resize", p_resize, ep, *key_cols), "partial").otherwise("blur")
    variants = F.when(make_neg, F.array(
        F.struct(F.lit("orig").alias("variant"), F.col("label").alias("v_label")),
        F.struct(kind.alias("variant"), F.lit(0).alias("v_label")))).otherwise(
        F.array(F.struct(F.lit("orig").alias("variant"), F.col("label").alias("v_label"))))
    out = samples.withColumn("_v", F.explode(variants))
    return out.withColumn("variant", F.col("_v.variant")).withColumn("label", F.col("_v.v_label")).drop("_v")


def assign_batches(parents: DataFrame, batch_size: int, seed: int, epoch: int,
                   keys: tuple[str, ...] = ("name", "box_idx"), shuffle: bool = True) -> DataFrame:
    """Number batches from 0: parents ranked by a per-epoch keyed draw (or by key), cut into
    ``batch_size`` groups; only the last batch may be short."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    order = list(keys)
    drawn = parents
    if shuffle:
        drawn = parents.withColumn("_u", keyed_uniform(seed, f"batch:{int(epoch)}", *[F.col(k) for k in keys]))
        order = ["_u", *keys]
    ranked = with_global_rank(drawn, order, out="_r")
    out = ranked.withColumn("batch", F.floor((F.col("_r") - 1) / F.lit(batch_size)).cast("bigint")).drop("_r")
    return out.drop("_u") if shuffle else out
