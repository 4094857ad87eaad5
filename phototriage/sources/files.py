"""Readers for folders of files: image listings, decoded images and checkpoint folders.

Listings use the ``binaryFile`` source without selecting its ``content`` column, so only file
metadata is read; decoding uses Spark's ``image`` source, which decodes on the executors.
Both sources skip zero-byte files and names starting with '_' or '.', as Spark's file sources
do; jobs that need every annotated image flag the missing ones instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototriage.functions.names import IMAGE_EXTENSIONS, is_image_name

def image_glob(extensions=IMAGE_EXTENSIONS) -> str:
    """A filter for file names with one of the extensions, in any case."""
    return "{" + ",".join(_case_free_glob(e) for e in extensions) + "}"


# Case-insensitive globs for the image extensions: Spark's glob filter is case-sensitive.
def _case_free_glob(ext: str) -> str:
    return "*." + "".join(f"[{c.lower()}{c.upper()}]" for c in ext)


def list_image_files(spark: SparkSession, folder: str, extensions=IMAGE_EXTENSIONS,
                     recursive: bool = False) -> DataFrame:
    """``path, folder, name, n_bytes, modified_at`` of the image files directly in ``folder``.

    A folder that does not exist raises, so a mistyped folder is reported, never silently empty.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", image_glob(extensions))
               .option("recursiveFileLookup", str(recursive).lower()).load(folder))
    files = listing.select("path", "length", "modificationTime")
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    return files.select(
        "path", F.regexp_replace(F.col("path"), r"/[^/]*$", "").alias("folder"), name.alias("name"),
        F.col("length").alias("n_bytes"), F.col("modificationTime").alias("modified_at")).filter(
        is_image_name(F.col("name")))


def read_images(spark: SparkSession, folder: str, extensions=IMAGE_EXTENSIONS) -> DataFrame:
    """Decoded images of a folder: ``name, path, width, height, image`` plus ``error``.

    Pixels stay in Spark's image struct (8-bit, BGR).  A file that cannot be decoded keeps its
    row with ``error = 'undecodable'`` and no size, so quarantines can list it.
    """
    images = spark.read.format("image").option("pathGlobFilter", image_glob(extensions)).load(folder)
    # The image source spells the origin as a URL; decode it before taking the name.
    path = F.url_decode(F.regexp_replace(F.col("image.origin"), r"^file:(//)?", ""))
    bad = F.col("image.width") < 0
    return images.select(
        F.regexp_extract(path, r"([^/]*)$", 1).alias("name"), path.alias("path"),
        F.when(~bad, F.col("image.width")).alias("width"), F.when(~bad, F.col("image.height")).alias("height"),
        "image", F.when(bad, F.lit("undecodable")).alias("error"))


def read_checkpoint_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path, folder, n_bytes, saved_at`` of every file under a checkpoint folder, ready for
    the checkpoint-name parser."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return listing.select(
        F.regexp_replace("path", r"^file:", "").alias("path"),
        F.regexp_replace(F.regexp_replace("path", r"^file:", ""), r"/[^/]*$", "").alias("folder"),
        F.col("length").alias("n_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("saved_at"))


def read_annotation_csv(spark: SparkSession, path: str) -> DataFrame:
    """A raw annotation export ``Name,Bbox,Class`` (``Bbox`` is one quoted field with commas).

    Columns are read as text with a declared schema and renamed to ``name, bbox, label``;
    ``label`` becomes an integer only where the text is one, so bad rows reach the quarantine
    instead of failing the read.  An unnamed index column, when the export has one, is kept as
    ``row_index`` so box order can follow the export.
    """
    raw = spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path)
    index = [c for c in raw.columns if c in ("", "_c0", "Unnamed: 0")]
    out = raw.select(F.col("Name").alias("name"), F.col("Bbox").alias("bbox"),
                     F.trim(F.col("Class")).try_cast("int").alias("label"),
                     *[F.col(c).try_cast("bigint").alias("row_index") for c in index[:1]])
    return out
