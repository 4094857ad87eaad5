"""Pixel jobs over image tables: crops, flips, model inputs, synthetic degradations, overlays.

Images use Spark's image struct (``origin, height, width, nChannels, mode, data``), 8-bit,
row-major ``height x width x channels``, channels in BGR order as Spark's image source decodes
them.  Geometry (which window, which flip, which kernel) is decided on the JVM as columns --
keyed draws, so reruns agree -- and only the pixel arithmetic runs in Python, as NumPy over
Arrow batches.  Pixel columns are dropped before any shuffle that does not need them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phototriage.functions.keyed import keyed_flag, keyed_uniform

OCV_8UC3 = 16
# Output batches are cut at this many bytes of pixels, so a batch of large images or tensors
# never exceeds what one Arrow buffer holds.
MAX_BATCH_BYTES = 64 << 20


def image_struct(height: Column, width: Column, channels: Column, data: Column,
                 origin: Column | None = None) -> Column:
    """An image struct column from its parts."""
    return F.struct((origin if origin is not None else F.lit("")).alias("origin"),
                    height.cast("int").alias("height"), width.cast("int").alias("width"),
                    channels.cast("int").alias("nChannels"), F.lit(OCV_8UC3).alias("mode"),
                    data.alias("data"))


def _as_array(data: bytes, h: int, w: int, c: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8, count=h * w * c).reshape(h, w, c)


def _flat(df: DataFrame, col: str, prefix: str) -> DataFrame:
    return df.select("*", *[F.col(f"{col}.{f}").alias(f"{prefix}_{f}") for f in ("height", "width", "nChannels", "data")]).drop(col)


# ---------------------------------------------------------------------------------------------
# Crops

CROP_SCHEMA = T.StructType([
    T.StructField("crop_key", T.StringType()),
    T.StructField("box_idx", T.IntegerType()),
    T.StructField("crop_w", T.IntegerType()),
    T.StructField("crop_h", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixel_sum", T.LongType()),
    T.StructField("data", T.BinaryType()),
])


def _crop_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {k: [] for k in CROP_SCHEMA.fieldNames()}
        for row in pdf.itertuples(index=False):
            h, w, c = int(row.img_height), int(row.img_width), int(row.img_nChannels)
            pixels = _as_array(row.img_data, h, w, c) if h > 0 and w > 0 else np.zeros((0, 0, max(c, 1)), np.uint8)
            for b in row.boxes:
                x1, y1 = max(int(b["x1"]), 0), max(int(b["y1"]), 0)
                x2, y2 = min(int(b["x2"]), w), min(int(b["y2"]), h)
                cw, ch = max(x2 - x1, 0), max(y2 - y1, 0)
                crop = pixels[y1:y1 + ch, x1:x1 + cw, :] if cw and ch else pixels[0:0, 0:0, :]
                out["crop_key"].append(row.crop_key)
                out["box_idx"].append(int(b["box_idx"]))
                out["crop_w"].append(cw if ch else 0)
                out["crop_h"].append(ch if cw else 0)
                out["channels"].append(c)
                out["pixel_sum"].append(int(crop.sum(dtype=np.int64)))
                out["data"].append(np.ascontiguousarray(crop).tobytes())
        yield pd.DataFrame(out)


def extract_crops(images: DataFrame, boxes: DataFrame, key: str = "name",
                  image_col: str = "image") -> DataFrame:
    """One row per box: the pixels ``[y1:y2, x1:x2]`` of its image, corners clamped to the image.

    ``boxes`` holds ``key, box_idx, x1, y1, x2, y2`` (integer pixels, half-open).  Boxes are
    grouped per image before the join, so each image's pixels cross the shuffle once however
    many boxes it has.  Returns ``key, box_idx, crop_w, crop_h, pixel_sum, crop`` (an image
    struct) and ``error`` ('empty_crop' when the clamped window holds no pixel).
    """
    grouped = boxes.groupBy(key).agg(F.collect_list(F.struct(
        F.col("box_idx").cast("int").alias("box_idx"), F.col("x1").cast("int").alias("x1"),
        F.col("y1").cast("int").alias("y1"), F.col("x2").cast("int").alias("x2"),
        F.col("y2").cast("int").alias("y2"))).alias("boxes"))
    pix = _flat(images.select(F.col(key).cast("string").alias("crop_key"), image_col), image_col, "img")
    # Boxes are looked up by hash, so that pixels are not sorted.
    joined = pix.join(grouped.withColumnRenamed(key, "crop_key").hint("shuffle_hash"), "crop_key")
    crops = joined.mapInPandas(_crop_batches, CROP_SCHEMA)
    empty = (F.col("crop_w") == 0) | (F.col("crop_h") == 0)
    return crops.select(
        F.col("crop_key").alias(key), "box_idx", "crop_w", "crop_h", "pixel_sum",
        image_struct(F.col("crop_h"), F.col("crop_w"), F.col("channels"), F.col("data")).alias("crop"),
        F.when(empty, F.lit("empty_crop")).alias("error"))


def crop_quarantine(crops: DataFrame, key: str = "name") -> DataFrame:
    """Crops that cannot feed a model, with the reason."""
    return crops.filter(F.col("error").isNotNull()).select(key, "box_idx", F.col("error").alias("reason"))


# ---------------------------------------------------------------------------------------------
# Per-crop transforms: one Python pass applying a NumPy function decided by columns

def _map_crops(df: DataFrame, col: str, carry: list[str], params: list[str], fn,
               out_col: str) -> DataFrame:
    """Apply ``fn(pixels, **params) -> pixels`` to the image struct ``col`` of every row.

    The output holds the ``carry`` columns (scalars) and ``out_col``; pixels, carried values and
    parameters travel together through one Python pass, so no join is needed to reattach them.
    """
    inputs = list(dict.fromkeys(carry + params))
    work = _flat(df.select(*inputs, col), col, "img")
    fields = [df.schema[c] for c in carry]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields] + [
        T.StructField("o_height", T.IntegerType()), T.StructField("o_width", T.IntegerType()),
        T.StructField("o_channels", T.IntegerType()), T.StructField("o_data", T.BinaryType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows, size = {k: [] for k in schema.fieldNames()}, 0
            for r in pdf.to_dict("records"):
                h, w, c = int(r["img_height"]), int(r["img_width"]), int(r["img_nChannels"])
                arr = _as_array(r["img_data"], h, w, c) if h and w else np.zeros((h, w, c), np.uint8)
                res = fn(arr, **{p: r[p] for p in params}) if h and w else arr
                for k in carry:
                    rows[k].append(r[k])
                rows["o_height"].append(res.shape[0])
                rows["o_width"].append(res.shape[1])
                rows["o_channels"].append(res.shape[2] if res.ndim == 3 else 1)
                rows["o_data"].append(np.ascontiguousarray(res).tobytes())
                size += len(rows["o_data"][-1])
                if size >= MAX_BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=schema.fieldNames())
                    rows, size = {k: [] for k in schema.fieldNames()}, 0
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    done = work.mapInPandas(run, schema)
    return done.select(*carry, image_struct(F.col("o_height"), F.col("o_width"), F.col("o_channels"),
                                            F.col("o_data")).alias(out_col))


def flip(arr: np.ndarray, hflip: bool, vflip: bool) -> np.ndarray:
    if hflip:
        arr = arr[:, ::-1, :]
    if vflip:
        arr = arr[::-1, :, :]
    return arr


def random_flips(crops: DataFrame, seed: int, epoch: int, p: float = 0.5,
                 keys: tuple[str, ...] = ("name", "box_idx"), col: str = "crop") -> DataFrame:
    """Independent horizontal and vertical flips, each with chance ``p`` per crop and epoch."""
    key_cols = [F.lit(int(epoch))] + [F.col(k) for k in keys]
    flagged = crops.withColumn("hflip", keyed_flag(seed, "hflip", p, *key_cols)).withColumn(
        "vflip", keyed_flag(seed, "vflip", p, *key_cols))
    return _map_crops(flagged, col, [*keys, "hflip", "vflip"], ["hflip", "vflip"], flip, col)


def _resize_bilinear(arr: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres (the common convention of image libraries)."""
    h, w = arr.shape[:2]
    if h == out_h and w == out_w:
        return arr.astype(np.float32)
    ys = np.clip((np.arange(out_h) + 0.5) * h / out_h - 0.5, 0, h - 1)
    xs = np.clip((np.arange(out_w) + 0.5) * w / out_w - 0.5, 0, w - 1)
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    wy, wx = (ys - y0)[:, None, None], (xs - x0)[None, :, None]
    # Each source row that is used is stretched once, however many rows of the result it serves.
    used, places = np.unique(np.concatenate([y0, y1]), return_inverse=True)
    a = arr[used].astype(np.float32)
    rows = a[:, x0] * (1 - wx) + a[:, x1] * wx
    top, bottom = rows[places[:out_h]], rows[places[out_h:]]
    top *= 1 - wy
    bottom *= wy
    top += bottom
    return top


def _to_uint8(a: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(a), 0, 255).astype(np.uint8)


def keep_window(arr: np.ndarray, fx: float, fy: float, area: float) -> np.ndarray:
    """Keep a window of ``area`` of the crop (same aspect), at relative offset ``fx, fy``."""
    h, w = arr.shape[:2]
    side = float(np.sqrt(area))
    wh, ww = max(1, int(round(h * side))), max(1, int(round(w * side)))
    y0 = int(fy * (h - wh + 1)) if h > wh else 0
    x0 = int(fx * (w - ww + 1)) if w > ww else 0
    window = arr[y0:y0 + wh, x0:x0 + ww, :]
    return _to_uint8(_resize_bilinear(window, h, w))


def degrade_partial(crops: DataFrame, seed: int, keys: tuple[str, ...] = ("name", "box_idx"),
                    col: str = "crop", low: float = 0.1, high: float = 0.5) -> DataFrame:
    """Synthetic unusable samples: a random window of ``low``..``high`` of the crop's area,
    resized back to the crop's size.  ``area`` records the kept share."""
    key_cols = [F.col(k) for k in keys]
    area = F.lit(low) + F.lit(high - low) * keyed_uniform(seed, "partial_area", *key_cols)
    drawn = (crops.withColumn("area", area)
             .withColumn("fx", keyed_uniform(seed, "partial_x", *key_cols))
             .withColumn("fy", keyed_uniform(seed, "partial_y", *key_cols)))
    return _map_crops(drawn, col, [*keys, "area"], ["fx", "fy", "area"], keep_window, col)


def gaussian_kernel(ksize: int) -> np.ndarray:
    """1-D Gaussian weights for an odd size, with the size-derived deviation image libraries use
    when none is given: ``0.3·((ksize - 1)·0.5 - 1) + 0.8``."""
    sigma = 0.3 * ((ksize - 1) * 0.5 - 1) + 0.8
    x = np.arange(ksize) - (ksize - 1) / 2.0
    k = np.exp(-(x * x) / (2 * sigma * sigma))
    return k / k.sum()


def gaussian_blur(arr: np.ndarray, ksize: int) -> np.ndarray:
    k = gaussian_kernel(int(ksize))
    r = len(k) // 2
    a = arr.astype(np.float32)
    pad = np.pad(a, ((r, r), (0, 0), (0, 0)), mode="reflect") if a.shape[0] > r else np.pad(a, ((r, r), (0, 0), (0, 0)), mode="edge")
    a = sum(k[i] * pad[i:i + arr.shape[0]] for i in range(len(k)))
    pad = np.pad(a, ((0, 0), (r, r), (0, 0)), mode="reflect") if a.shape[1] > r else np.pad(a, ((0, 0), (r, r), (0, 0)), mode="edge")
    a = sum(k[i] * pad[:, i:i + arr.shape[1]] for i in range(len(k)))
    return _to_uint8(a)


def degrade_blur(crops: DataFrame, seed: int, keys: tuple[str, ...] = ("name", "box_idx"),
                 col: str = "crop", smallest: int = 11, largest: int = 21) -> DataFrame:
    """Synthetic unusable samples: Gaussian blur with a random odd kernel size in the range."""
    n_sizes = (largest - smallest) // 2 + 1
    pick = F.floor(keyed_uniform(seed, "blur_kernel", *[F.col(k) for k in keys]) * n_sizes)
    drawn = crops.withColumn("ksize", (F.lit(smallest) + F.lit(2) * pick).cast("int"))
    return _map_crops(drawn, col, [*keys, "ksize"], ["ksize"], gaussian_blur, col)


def _resize_nearest(arr: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    h, w = arr.shape[:2]
    ys = np.minimum((np.arange(out_h) * h / out_h).astype(int), h - 1)
    xs = np.minimum((np.arange(out_w) * w / out_w).astype(int), w - 1)
    return arr[ys][:, xs]


def _prepare(arr: np.ndarray, size: int, then_size: int | None = None) -> np.ndarray:
    """Square resize, values to [-1, 1], channels first, as float32 laid out ``C x S x S``.

    With ``then_size`` the bilinear result is resized again by nearest neighbour, the way a
    model served at a smaller size reuses inputs prepared for a larger one.
    """
    rgb = arr[:, :, ::-1] if arr.shape[2] == 3 else arr
    resized = _resize_bilinear(rgb, int(size), int(size))
    if then_size:
        resized = _resize_nearest(resized, int(then_size), int(then_size))
    resized /= 255.0
    resized -= 0.5
    resized /= 0.5
    return np.transpose(resized, (2, 0, 1)).astype(np.float32, order="C")


def prepare_inputs(crops: DataFrame, size: int, keys: tuple[str, ...] = ("name", "box_idx"),
                   col: str = "crop", then_size: int | None = None, means: bool = False) -> DataFrame:
    """Model inputs: each crop resized to ``size x size``, scaled to [-1, 1], RGB channel first.

    ``tensor`` holds the float32 values in ``3 x size x size`` order; ``size`` records the side.
    Empty crops give no tensor (they belong in the crop quarantine).  With ``means`` each tensor
    stays in its task, and ``n_bytes`` and ``mean`` describe it instead.
    """
    # Crops may be tiny and lie in one partition, but their tensors are not: every task gets a share.
    shares = int(crops.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work = _flat(crops.select(*keys, col).repartition(shares), col, "img")
    schema = T.StructType([crops.schema[k] for k in keys] + [T.StructField("tensor", T.BinaryType())])
    if means:
        schema = T.StructType([*schema.fields[:-1], T.StructField("n_bytes", T.IntegerType()), T.StructField("mean", T.DoubleType())])

    def describe(tensor: bytes | None) -> tuple:
        return (len(tensor), float(np.frombuffer(tensor, np.float32).mean(dtype=np.float64))) if tensor else (None, None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out, n_bytes = {k: [] for k in schema.fieldNames()}, 0
            for r in pdf.to_dict("records"):
                h, w, c = int(r["img_height"]), int(r["img_width"]), int(r["img_nChannels"])
                for k in keys:
                    out[k].append(r[k])
                tensor = _prepare(_as_array(r["img_data"], h, w, c), size, then_size).tobytes() if h and w else None
                if means:
                    for name, value in zip(("n_bytes", "mean"), describe(tensor)):
                        out[name].append(value)
                    continue
                out["tensor"].append(tensor)
                n_bytes += len(tensor or b"")
                if n_bytes >= MAX_BATCH_BYTES:
                    yield pd.DataFrame(out, columns=schema.fieldNames())
                    out, n_bytes = {k: [] for k in schema.fieldNames()}, 0
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return work.mapInPandas(run, schema).withColumn("size", F.lit(int(then_size or size)))


# ---------------------------------------------------------------------------------------------
# Overlays

RED, GREEN = (255, 0, 0), (0, 255, 0)
LINE = 5


def draw_boxes(picture: np.ndarray, bboxes, classes, line: int = LINE, rgb: bool = True) -> np.ndarray:
    """A copy of the picture with each box outlined, red for class 0, else green; later boxes on top."""
    out = picture.copy()
    h, w = out.shape[:2]
    t = line // 2
    for box, cls in zip(bboxes, classes):
        x1, y1, x2, y2 = (int(v) for v in box)
        colour = np.array(GREEN if cls else RED, dtype=np.uint8)[::1 if rgb else -1][: out.shape[2]]
        xa, xb = max(min(x1, x2), 0), min(max(x1, x2), w - 1)
        ya, yb = max(min(y1, y2), 0), min(max(y1, y2), h - 1)
        if xa > xb or ya > yb:
            continue
        for yy in (y1, y2):
            if -t <= yy < h + t:
                out[max(yy - t, 0):min(yy + t + 1, h), xa:xb + 1] = colour
        for xx in (x1, x2):
            if -t <= xx < w + t:
                out[ya:yb + 1, max(xx - t, 0):min(xx + t + 1, w)] = colour
    return out


def draw_overlays(images: DataFrame, results: DataFrame, key: str = "name",
                  image_col: str = "image") -> DataFrame:
    """Each image with its kept boxes outlined, five pixels wide: red for class 0, else green.

    ``results`` holds ``key, bboxes, classes`` (one row per image, as the triage nests them).
    """
    # Boxes are looked up by hash, so that pixels are not sorted.
    joined = images.join(results.select(key, "bboxes", "classes").hint("shuffle_hash"), key)
    return _map_crops(joined, image_col, [key], ["bboxes", "classes"], partial(draw_boxes, rgb=False), "overlay")


@F.pandas_udf(T.LongType())
def byte_sum(data: pd.Series) -> pd.Series:
    """Sum of all 8-bit values of an image's pixel bytes (0 for no pixels)."""
    return data.map(lambda b: int(np.frombuffer(b, np.uint8).sum(dtype=np.int64)) if b is not None else 0)


@F.pandas_udf(T.DoubleType())
def tensor_mean(data: pd.Series) -> pd.Series:
    """Mean of a float32 tensor stored as bytes (null for no tensor)."""
    return data.map(lambda b: float(np.frombuffer(b, np.float32).mean()) if b is not None and len(b) else None)
