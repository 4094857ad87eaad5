import random
from collections import Counter

from phototriage.llm import substrings


def brute_force(texts, window):
    words = [(t or "").encode().split() for t in texts]
    runs = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        keep = [True] * len(w)
        for i in range(len(w) - window + 1):
            if runs[tuple(w[i:i + window])] > 1:
                keep[i:i + window] = [False] * window
        out.append((len(w), len(w) - sum(keep), b" ".join(x for x, k in zip(w, keep) if k).decode()))
    return out


def made_up_texts(rng, n):
    """Texts of a small vocabulary with shared passages, copies with single changes, and repetitions."""
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(5, 90))] for _ in range(12)]
    texts = []
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(passages)) if rng.random() < 0.6 else [f"w{rng.randint(0, 10 ** 6)}" for _ in range(40)]
            if part and rng.random() < 0.5:
                part[rng.randrange(len(part))] = f"x{rng.randint(0, 10 ** 6)}"
            words += part[rng.randint(0, 9):]
        texts.append(rng.choice([" ", "\n", "\t \x0b"]).join(words))
    return [*texts, "go " * 80, "go " * 34, "ab ba " * 30, "", None]


def test_same_as_brute_force(spark):
    rng = random.Random(4)
    for window, anchor, n in ((35, 12, 150), (6, 3, 60), (4, 4, 30)):
        texts = made_up_texts(rng, n)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
        found = substrings.remove_repeats(docs, window=window, anchor=anchor).collect()
        assert [tuple(r)[1:] for r in sorted(found)] == brute_force(texts, window)


def test_odd_rows(odd_docs, no_docs):
    found = substrings.remove_repeats(odd_docs).collect()
    texts = [r.text for r in odd_docs.collect()]
    assert sorted(tuple(r)[1:] for r in found) == sorted(brute_force(texts, 35))
    assert substrings.remove_repeats(no_docs).count() == 0
