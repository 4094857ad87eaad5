"""Annotation files against Python's own CSV reader."""

from __future__ import annotations

import csv
import io
import math
from collections import Counter

from phototriage.plans.dataset import import_annotation_files
from phototriage.sources.annotation_files import read_annotation_files


def _number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def _plain(path, content):
    records = [r for r in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")) if r]
    header, places = records[0], Counter()
    for i, r in enumerate(records[1:]):
        get = lambda c: r[header.index(c)] if c in header and header.index(c) < len(r) else None
        box = [_number(v) for v in (get("Bbox") or "").split(",")]
        reason = ("header" if not {"Name", "Bbox", "Class"} <= set(header) else "fields" if len(r) != len(header)
                  else "bad_bbox" if len(box) != 4 or any(v is None or not math.isfinite(v) for v in box)
                  else "bad_label" if _number(get("Class")) not in (0, 1) else None)
        if reason:
            yield path, i, *[None] * 11, reason
            continue
        whole = [None if _number(get(c)) is None else int(float(get(c))) for c in ("x1", "y1", "x2", "y2", "cluster_dbscan")]
        yield (path, i, get("Name"), places[get("Name")], get("Bbox"), int(float(get("Class"))), *whole[:4],
               get("split") or None, whole[4], get("split_dbscan") or None, None)
        places[get("Name")] += 1


def test_files_of_every_form(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        found = import_annotation_files(spark, folder).collect()
        files = spark.read.parquet(f"{folder}/annotation_files.parquet").collect()
        expected = [row for f in files for row in _plain(f.path, f.content)]
        assert sorted(map(str, (tuple(r)[:-1] for r in found))) == sorted(map(str, expected))
        text = {f.path: f.content for f in files}
        assert all((r.raw is None) == (r.reason is None) and (r.raw or "") in text[r.path] for r in found)


def test_small_files_with_faults(spark):
    """Contents made up for the test."""
    good = '"0.5,0.5,0.1,0.1"'
    contents = [
        "", "\n\n", "Name,Bbox\na,b\n\n\nc", f'Class,Name,Bbox\r\n\r\n1.0,"a ""b""\r\n, c",{good}\r\n2,a,{good}\r\n1,a',
        f'\ufeff"Name","Bbox","Class"\nx,{good},0\nx,{good},1e0\nx,"nan,0,0,0",1\nx,{good},\n,{good},1', f"Name,Bbox,Class,split\n a ,{good},1,\n,,,",
    ]
    files = [(str(i), c) for i, c in enumerate(contents)]
    found = read_annotation_files(spark.createDataFrame(files, "path string, content string")).collect()
    expected = [row for f in files[2:] for row in _plain(*f)]
    assert sorted(map(str, (tuple(r)[:-1] for r in found))) == sorted(map(str, expected))
    assert {r.raw for r in found if r.path == "3"} == {None, f"2,a,{good}", "1,a"}


def test_a_record_does_not_carry_its_whole_file(spark, capsys):
    """Long files would be copied once for each of their records."""
    read_annotation_files(spark.createDataFrame([("a", "Name,Bbox,Class")], "path string, content string")).explain()
    carried = [line.split("posexplode(records", 1)[1] for line in capsys.readouterr().out.splitlines() if "Generate posexplode(" in line]
    assert carried and not any("records#" in rest or "content#" in rest for rest in carried)
