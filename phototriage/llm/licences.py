"""Finds the licence of every file: its own notice, or that of the nearest directory above it.

Texts are compared with licences by the cosine of TF-IDF weights, with document frequencies counted
over all texts: each line with short notices, and longer passages with whole licence texts and the
usual headers of source files.  Such a passage is found by runs of words that it shares with a
licence, so line breaks, comment signs and text around it don't matter.  An SPDX tag counts as it is.  A licence file (``LICENSE``, ``COPYING`` and the
like) speaks for its directory; a file without a notice of its own takes the licence of the nearest
ancestor directory that has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototriage.llm.common import materialise, text_blocks

# SPDX identifiers and the notices that usually stand for them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution license, CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
GNU_HEADER = ("free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
              "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
CC_OPENING = ("Creative Commons {0} 4.0 International Public License. By exercising the Licensed Rights (defined below), You accept "
              "and agree to be bound by the terms and conditions of this Creative Commons {0} 4.0 International Public License")
# Headers of source files and openings; whole licences are in the folder licence_texts.
PASSAGES = [
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")), ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form "
                  "or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("CC-BY-4.0", CC_OPENING.format("Attribution")), ("CC-BY-SA-4.0", CC_OPENING.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", CC_OPENING.format("Attribution-NonCommercial")),
]
SPDX_NAME = r"\(*[A-Za-z0-9.+-]*[A-Za-z0-9+]\)*"
SPDX_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)")
# A sentence that says which licence does not hold.
DENIAL = re.compile(r"\b(?:not|never|no longer)\s+(?:\w+\s+)?(?:licen[cs]ed|released|available|distributed|covered)\b", re.IGNORECASE)
# Words in a row that lead from a text to a passage, and how far apart such runs begin in the passage.
RUN_WORDS = 5
RUN_STEP = 7
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
LEAST_COSINE = 0.75
TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
# Lines without any of these words can't reach the least cosine with any notice; passages are found without them.
CUE = re.compile(r"licen[cs]e|\bcc0?\b|public domain|mozilla", re.IGNORECASE)


def terms(text: str) -> Counter:
    return Counter(TERM.findall(text.lower()))


def passages() -> list[tuple[str, str]]:
    """Licence names with headers and whole licence texts."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in package_files(__package__).joinpath("licence_texts").iterdir()
             if f.name.endswith(".txt")]
    # The Affero licence is the general one under its own name, but for one section.
    affero = re.sub(r"(?i)GNU General", "GNU Affero General", dict(texts)["GPL-3.0"])
    return [*PASSAGES, *sorted(texts), ("AGPL-3.0", affero)]


def document_frequencies(files: DataFrame, text_col: str) -> tuple[dict[str, int], int]:
    """In how many texts each term of the notices and passages occurs, and the number of texts."""
    known = frozenset().union(*map(terms, [*NOTICES.values(), *(text for _, text in passages())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = Counter(), 0
        for batch in batches:
            for text in batch.column("text"):
                counts.update(known.intersection(TERM.findall((text.as_py() or "").lower())))
                n += 1
        counts[""] = n
        yield pa.RecordBatch.from_pydict({"term": list(counts), "n": list(counts.values())})

    rows = files.select(F.col(text_col).alias("text")).mapInArrow(run, "term string, n bigint")
    found = {r.term: r.n for r in rows.groupBy("term").agg(F.sum("n").alias("n")).collect()}  # a row for each known term
    return found, found.pop("", 0)


class NoticeMatcher:
    """Cosines of texts to notices and passages.  Terms that none of them has weigh as much as the rarest."""

    def __init__(self, frequencies: dict[str, int], n: int):
        self.rarest = math.log(n + 1) + 1
        self.weight = {t: math.log((n + 1) / (frequencies.get(t, 0) + 1)) + 1 for t in set().union(*map(terms, [*NOTICES.values(), *(text for _, text in passages())]))}
        self.notices = {name: self._vector(text) for name, text in NOTICES.items()}
        self.passages, self.runs = [], {}
        for name, text in passages():
            words = TERM.findall(text.lower())
            for at in range(0, len(words) - RUN_WORDS + 1, RUN_STEP):
                self.runs.setdefault(tuple(words[at:at + RUN_WORDS]), []).append((len(self.passages), at))
            self.passages.append((name, len(words), self._weighted(Counter(words))))

    def _vector(self, text: str) -> dict[str, float]:
        return self._weighted(terms(text))

    def _weighted(self, counts: Counter) -> dict[str, float]:
        raw = {t: c * self.weight.get(t, self.rarest) for t, c in counts.items()}
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        return {t: v / norm for t, v in raw.items()}

    def _best_passage(self, text: str) -> tuple[str | None, float]:
        """The passage closest to a stretch of ``text`` as long as itself, and its cosine."""
        words = TERM.findall(text.lower())
        places = {}
        for at, run in enumerate(zip(*(words[i:] for i in range(RUN_WORDS)))):
            for number, offset in self.runs.get(run, ()):
                places.setdefault(number, set()).add(max(0, at - offset))
        found = (None, 0.0)
        for number, starts in places.items():
            name, length, passage = self.passages[number]
            for start in sorted(starts):
                vector = self._weighted(Counter(words[start:start + length]))
                cosine = sum(v * passage.get(t, 0.0) for t, v in vector.items())
                if cosine >= LEAST_COSINE and (-cosine, name) < (-found[1], found[0] or "~"):
                    found = (name, cosine)
        return found

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence closest to any line or passage of ``text`` and its cosine; ties go to the first by name.

        An SPDX tag may name several licences; then the whole expression is returned.
        """
        tag = SPDX_TAG.search(text or "")
        if tag and tag[1].strip("()") not in ("NONE", "NOASSERTION"):
            names = re.sub(r"-(?:only|or-later)(?![\w.+-])", "", tag[1])
            return names if " " in names and names.count("(") == names.count(")") else re.sub("[()]", "", names), 1.0
        found = self._best_passage(text or "")
        for line in {x for x in (text or "").splitlines() if CUE.search(x)} if CUE.search(text or "") else ():
            for sentence in {line, *re.split(r"(?<=[.!?])\s+(?=[A-Z])", line)}:
                if DENIAL.search(sentence):
                    continue
                vector = self._vector(sentence)
                for name, notice in self.notices.items():
                    cosine = sum(v * vector.get(t, 0.0) for t, v in notice.items())
                    if cosine >= LEAST_COSINE and (-cosine, name) < (-found[1], found[0] or "~"):
                        found = (name, cosine)
        return found


def ancestors(directory: Column) -> Column:
    """The directory itself and all above it, each ending in ``/``; the root is the empty text."""
    parts = F.split(directory, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def scan_licences(files: DataFrame, *, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``path, own_license, cosine, license, license_dir`` for every row of ``files``.

    ``license`` is the file's own or else inherited from the directory ``license_dir``; null where
    neither is found.  If licence files of a directory disagree, the closest match counts.  Null
    texts have no notice, rows without a path inherit none.
    """
    frequencies, n = document_frequencies(files, text_col)
    matcher = NoticeMatcher(frequencies, n)
    rows = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                names, cosines = zip(*map(matcher.best, block.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([block.column("path"), pa.array(names, pa.string()), pa.array(cosines, pa.float64())],
                                                 names=["path", "own_license", "cosine"])

    found = rows.mapInArrow(run, "path string, own_license string, cosine double")
    # The directory keeps a last "/", so that each ancestor is a prefix of its parts.
    found = found.withColumn("dir", F.regexp_extract("path", r"^(.*/)?[^/]*$", 1))
    found = materialise(found, "licences")
    named = found.filter(F.col("own_license").isNotNull() & F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
    declared = named.groupBy(F.regexp_replace("dir", "/$", "").alias("license_dir")).agg(
        F.max_by("own_license", F.struct("cosine", "own_license")).alias("inherited"))
    dirs = found.filter("dir is not null").select("dir").distinct()
    above = dirs.select("dir", F.explode(ancestors(F.col("dir"))).alias("license_dir"))
    nearest = above.join(materialise(declared, "licence-directories"), "license_dir").groupBy("dir").agg(
        F.max_by(F.struct("license_dir", "inherited"), F.length("license_dir")).alias("near")).select("dir", "near.*")
    own = F.col("own_license").isNotNull()
    return found.join(materialise(nearest, "nearest-licences"), "dir", "left").select(
        "path", "own_license", "cosine", F.coalesce("own_license", "inherited").alias("license"),
        F.when(~own, F.col("license_dir")).alias("license_dir"))
