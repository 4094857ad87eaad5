"""Language of each text: first its family, then one-versus-one between the family's languages.

A text is described by the shares of its letter trigrams (lower case, anything but letters a
blank), hashed into a fixed number of features.  Linear support vector machines separate the
families one against the rest, and each pair of languages of a family from one another.  The
machines learn from a bounded sample of labelled rows; prediction covers every whole text in one
pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phototriage.llm.common import materialise, text_blocks

FEATURES = 4096
# Labelled texts that training uses at most: of one language, and of all together.
SAMPLE_PER_LANGUAGE, SAMPLE_ROWS = 600, 20_000
UNDETERMINED = "und"
# ISO 639-1 codes by language family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "indic": "hi mr ne bn pa gu ur",
    "turkic": "tr az kk uz ky tk",
    "uralic": "fi et hu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


@dataclass
class LanguageModel:
    """``families``: weights by family; ``pairs``: weights by two languages, positive for the first."""

    languages: dict[str, list[str]] = field(default_factory=dict)
    families: dict[str, np.ndarray] = field(default_factory=dict)
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)


def trigram_features(texts: list[str]) -> np.ndarray:
    """One row of length 1 for each text: square roots of the shares of its hashed letter trigrams."""
    pieces = [np.frombuffer(f" {NOT_LETTERS.sub(' ', t.lower())} ".encode("utf-32-le"), np.uint32) for t in texts]
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    codes = np.concatenate(pieces) if pieces else np.zeros(0, np.uint32)
    if len(codes) < 3:
        return np.zeros((len(texts), FEATURES), np.float32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    bins = ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)) * FEATURES, lengths)
    inside = owner[:-2] == owner[2:]
    counts = np.bincount((owner[:-2] + bins)[inside], minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)
    roots = np.sqrt(counts, dtype=np.float32)
    return roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1e-9)


def fit_machines(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of linear support vector machines (squared hinge), one for each column of ``positive``.

    The last row holds the offsets.  Both classes of a machine weigh the same whatever their sizes.
    Accelerated gradient steps; the step length follows from the largest possible curvature, so the
    fit needs no tuning.
    """
    y = np.where(positive, 1, -1).astype(x.dtype)
    share = np.where(positive, 0.5 / np.maximum(1, positive.sum(axis=0)), 0.5 / np.maximum(1, (~positive).sum(axis=0))).astype(x.dtype)
    weights = ahead = np.zeros((x.shape[1] + 1, y.shape[1]), x.dtype)
    rate = 1 / (2 * 2 + penalty)  # rows have squared length 2 with the offset
    for k in range(steps):
        pull = share * y * np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        step = ahead - rate * (penalty * ahead - 2 * np.vstack([x.T @ pull, pull.sum(axis=0)]))
        ahead, weights = step + x.dtype.type(k / (k + 3)) * (step - weights), step
    return weights


def labelled_sample(docs: DataFrame, *, text_col: str, label_col: str, order: Column, per_language: int,
                    in_all: int = SAMPLE_ROWS) -> DataFrame:
    """``lang, text``: up to ``per_language`` rows of each language, those of smallest hash of ``order``.

    With many languages each gets an equal share of ``in_all`` rows, one at least.  The hashes alone
    tell which rows these are, so no text is shuffled.
    """
    rows = docs.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(label_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(order, text_col).alias("h"))
    # Small tables, stored so that Spark knows their size: one row for each language.
    sizes = materialise(rows.groupBy("lang").count(), "languages")
    wanted = max(1, min(per_language, in_all // max(1, sizes.count())))
    # Hashes are thinned to a little over the number wanted, so that none of the languages' groups is large.
    unit = (F.col("h") / F.lit(2.0 ** 64)) + F.lit(0.5)
    thinned = rows.select("lang", "h").join(sizes, "lang").filter(unit * F.col("count") < F.lit(wanted * 1.2 + 50))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    last = materialise(thinned.distinct().withColumn("n", rank).filter(F.col("n") <= wanted).groupBy("lang").agg(
        F.max("h").alias("last")), "language-sample")
    chosen = rows.join(last, "lang").filter("h <= last")
    return chosen.select("lang", "text", "h")


def fit_languages(sample: DataFrame) -> LanguageModel:
    """Fit the machines on ``sample`` (``lang, text, h``), whose size the caller bounds.

    Rows of equal texts count once.  Only the features that a text has reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                x = trigram_features(block.column("text").to_pylist())
                held = [np.flatnonzero(r) for r in x]
                yield pa.RecordBatch.from_arrays(
                    [block.column("lang"), block.column("h"), pa.array([i.astype(np.uint16).tobytes() for i in held], pa.binary()),
                     pa.array([r[i].astype(np.float16).tobytes() for r, i in zip(x, held)], pa.binary())],
                    names=["lang", "h", "at", "x"])

    found = sample.mapInArrow(run, "lang string, h bigint, at binary, x binary").toArrow()
    found = found.sort_by([("lang", "ascending"), ("h", "ascending")])
    if not found.num_rows:
        return LanguageModel()
    lang, h = np.array(found.column("lang").to_pylist(), object), found.column("h").to_numpy()
    first = np.append(True, (lang[1:] != lang[:-1]) | (h[1:] != h[:-1]))
    lang = lang[first]
    x = np.zeros((len(lang), FEATURES), np.float32)
    for i, row in enumerate(np.flatnonzero(first).tolist()):
        x[i, np.frombuffer(found.column("at")[row].as_py(), np.uint16)] = np.frombuffer(found.column("x")[row].as_py(), np.float16)
    model = LanguageModel()
    for code in sorted(set(lang)):
        model.languages.setdefault(FAMILY_OF.get(code, code), []).append(code)
    family = np.array([FAMILY_OF.get(code, code) for code in lang], object)
    names = list(model.languages)
    for start in range(0, len(names), 256):
        some = names[start:start + 256]
        model.families |= zip(some, fit_machines(x, family[:, None] == np.array(some, object)).T)
    for name in names:
        for a, b in combinations(model.languages[name], 2):
            rows_ab = (lang == a) | (lang == b)
            model.pairs[a, b] = fit_machines(x[rows_ab], (lang[rows_ab] == a)[:, None])[:, 0]
    return model


def predict_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text.

    In the family the language that wins most pairs is taken, ties by the sum of the margins.
    The score is the smaller of the family's and the language's squashed margins.
    """
    known = np.array([bool(t and LETTER.search(t)) and bool(model.languages) for t in texts])
    names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    where = np.flatnonzero(known)
    if not len(where):
        return names.tolist(), scores
    x = trigram_features([texts[i] for i in where])
    squash = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))
    side = lambda w: x @ w[:-1] + w[-1]
    families = list(model.families)
    margins = np.stack([side(model.families[f]) for f in families])
    best = margins.argmax(axis=0)
    family_score = squash(margins.max(axis=0)) if len(families) > 1 else np.ones(len(where))
    for k, name in enumerate(families):
        rows, codes = best == k, model.languages[name]
        wins, total = np.zeros((len(codes), len(where))), np.zeros((len(codes), len(where)))
        for a, b in combinations(range(len(codes)), 2):
            margin = side(model.pairs[codes[a], codes[b]])
            wins[a] += margin >= 0
            wins[b] += margin < 0
            total[a] += np.tanh(margin)
            total[b] -= np.tanh(margin)
        chosen = (wins + total / (4 * len(codes))).argmax(axis=0)
        mean = total[chosen, np.arange(len(where))] / max(1, len(codes) - 1)
        score = squash(mean) if len(codes) > 1 else np.ones(len(where))
        names[where[rows]] = np.array(codes, object)[chosen[rows]]
        scores[where[rows]] = np.minimum(family_score, score)[rows]
    return names.tolist(), scores


def identify(docs: DataFrame, model: LanguageModel, *, text_col: str = "text", keep: list[Column]) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there was
    nothing to learn from.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"))
    schema = f"kept {rows.schema['kept'].dataType.simpleString()}, lang_pred string, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                names, scores = predict_texts(model, block.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([block.column("kept"), pa.array(names, pa.string()), pa.array(scores)],
                                                 names=["kept", "lang_pred", "score"])

    return rows.mapInArrow(run, schema).select("kept.*", "lang_pred", "score")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the rows that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_on_documents(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Machines learnt from the labelled documents that aren't held out."""
    return fit_languages(labelled_sample(docs.filter(~held_out()), text_col="text", label_col="lang",
                                         order=F.col("doc_id"), per_language=per_language))


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether its label was held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, fit_on_documents(docs), keep=[F.col("doc_id"), held_out().alias("held_out")])
    return found.select("doc_id", "held_out", "lang_pred", "score")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the labels name; no other column changes.

    A text without letters has no language and goes.  Every text goes if no row has a label.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    found = identify(rows, fit_on_documents(docs), keep=[F.col("row")])
    return found.filter(F.col("lang_pred") != UNDETERMINED).select("row.*")
