from phototriage.llm import licences


def test_own_and_inherited_licences(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a.txt", "plain text"), ("x/b.txt", "more\nLicensed under CC BY-NC 4.0.\ntext"),
        ("x/y/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("x/y/z/c.txt", "deep"),
        ("x/yy/d.txt", "beside"), ("x/y/e.txt", None), (None, "lost"), ("x/f.txt", "a licence to kill the public domain"),
        ("x/y/LICENSE-note.txt", "nothing"), ("g.txt", "Text before. Licensed under the Apache License, Version 2.0. And after it."),
    ]
    found = {r.path: (r.license, r.license_dir) for r in
             licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "LICENSE": ("MIT", None), "a.txt": ("MIT", ""), "x/b.txt": ("CC-BY-NC-4.0", None), "x/y/COPYING": ("GPL-3.0", None),
        "x/y/z/c.txt": ("GPL-3.0", "x/y"), "x/yy/d.txt": ("MIT", ""), "x/y/e.txt": ("GPL-3.0", "x/y"), None: (None, None),
        "x/f.txt": ("MIT", ""), "x/y/LICENSE-note.txt": ("GPL-3.0", "x/y"), "g.txt": ("Apache-2.0", None)}


def test_whole_licences_and_headers_without_a_title(spark):
    texts = dict(licences.passages())
    header = ("# Foo is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
              "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\nimport foo\n")
    files = {f"{name}/LICENSE": f"Copyright (c) 2020 Jo Doe\n\n{text}" for name, text in texts.items()}
    files |= {"MIT/a.py": "# SPDX-License-Identifier: MIT\n", "GPL-2.0/a.c": header.format(2), "GPL-3.0/a.c": header.format(3),
              "GPL-2.0/b.c": "// SPDX-License-Identifier: GPL-2.0-or-later", "BSD-3-Clause/deep/a.txt": "plain"}
    found = licences.scan_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {path: path.split("/")[0] for path in files}


def test_every_place_and_every_name_counts(spark):
    gnu = dict(licences.PASSAGES)["LGPL-3.0"]
    partial = " ".join(gnu.split()[:16]) + " and so on, " + "word " * 40
    files = {"partial": partial * 4, "whole": partial * 4 + gnu, "both": "# SPDX-License-Identifier: MIT OR Apache-2.0\n",
             "nested": "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) AND MIT */",
             "one": "SPDX-License-Identifier: (MIT)", "denied": "This file is not licensed under the Apache License, Version 2.0."}
    found = {r.path: r.own_license for r in licences.scan_licences(
        spark.createDataFrame(list(files.items()), "path string, text string")).collect()}
    assert found == {"partial": None, "whole": "LGPL-3.0", "both": "MIT OR Apache-2.0",
                     "nested": "(GPL-2.0 WITH Linux-syscall-note) AND MIT", "one": "MIT", "denied": None}


def test_odd_rows(odd_docs, no_docs):
    found = licences.scan_licences(odd_docs, path_col="doc_id")
    assert found.count() == odd_docs.count() and found.filter("license is not null").isEmpty()
    assert licences.scan_licences(no_docs, path_col="doc_id").count() == 0
