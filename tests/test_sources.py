"""Folder readers: listings, decoded images and checkpoint folders built in a temporary folder."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
from pyspark.sql import functions as F

from phototriage.operators import checkpoints as ck
from phototriage.operators import pixels
from phototriage.sources import files as src


def _png(pixels_rgb: np.ndarray) -> bytes:
    """A minimal 8-bit RGB PNG, written by hand for the test (no image library needed)."""
    h, w, _ = pixels_rgb.shape
    raw = b"".join(b"\x00" + pixels_rgb[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(tag, data):
        body = tag + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body) & 0xFFFFFFFF)

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def _folder(tmp_out):
    folder = os.path.join(tmp_out, "shots")
    os.makedirs(folder)
    rng = np.random.default_rng(3)
    arrays = {}
    for name in ("a.png", "B c.PNG", "d.png"):
        arr = rng.integers(0, 256, size=(6, 8, 3), dtype=np.uint8)
        arrays[name] = arr
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(_png(arr))
    with open(os.path.join(folder, "broken.png"), "wb") as fh:
        fh.write(b"not a picture")  # made-up corrupt file for the test
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("x")
    return folder, arrays


def test_listing_keeps_image_names_only(spark, tmp_out):
    folder, arrays = _folder(tmp_out)
    names = {r.name for r in src.list_image_files(spark, folder).collect()}
    assert names == set(arrays) | {"broken.png"}


def test_decoded_pixels_and_crops(spark, tmp_out):
    folder, arrays = _folder(tmp_out)
    images = src.read_images(spark, folder)
    rows = {r.name: r for r in images.collect()}
    assert rows["broken.png"].error == "undecodable"
    for name, arr in arrays.items():
        r = rows[name]
        assert (r.width, r.height) == (8, 6)
        bgr = np.frombuffer(r.image.data, np.uint8).reshape(6, 8, 3)
        assert np.array_equal(bgr[:, :, ::-1], arr)
    boxes = images.filter(F.col("error").isNull()).select("name", F.lit(0).alias("box_idx"), F.lit(2).alias("x1"),
                                                          F.lit(1).alias("y1"), F.lit(5).alias("x2"), F.lit(4).alias("y2"))
    crops = {r.name: r.pixel_sum for r in pixels.extract_crops(images.filter(F.col("error").isNull()), boxes).collect()}
    for name, arr in arrays.items():
        assert crops[name] == int(arr[1:4, 2:5].sum())


def test_checkpoint_folder_parses(spark, tmp_out):
    run = os.path.join(tmp_out, "experiments", "run1")
    os.makedirs(run)
    for fname in ("best_model#384#vit#split#0.5.pth", "best_model#384#vit#split#0.7.pth", "last.pth",
                  "best_model#vit#split#0.9.pth"):
        with open(os.path.join(run, fname), "wb") as fh:
            fh.write(b"w")
    parsed = ck.mark_best(ck.parse_checkpoint_names(src.read_checkpoint_folder(spark, os.path.join(tmp_out, "experiments"))))
    rows = {os.path.basename(r.path): r.keep for r in parsed.collect()}
    assert rows == {"best_model#384#vit#split#0.5.pth": False, "best_model#384#vit#split#0.7.pth": True}


def test_annotation_csv_keeps_bbox_commas(spark, tmp_out):
    path = os.path.join(tmp_out, "ann.csv")
    with open(path, "w") as fh:
        fh.write(',Name,Bbox,Class\n0,a.jpg,"0.5,0.5,0.2,0.1",1\n1,b.jpg,"0.1, 0.2,0.3,0.4",0\n2,c.jpg,nan,x\n')
    rows = src.read_annotation_csv(spark, path).orderBy("row_index").collect()
    assert [(r.name, r.bbox, r.label, r.row_index) for r in rows] == [
        ("a.jpg", "0.5,0.5,0.2,0.1", 1, 0), ("b.jpg", "0.1, 0.2,0.3,0.4", 0, 1), ("c.jpg", "nan", None, 2)]
