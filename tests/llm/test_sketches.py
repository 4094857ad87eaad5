import hashlib

import numpy as np

from phototriage.llm import sketches


def test_containment_of_unequal_texts():
    words = [f"w{i}" for i in range(20_000)]
    long, part, half, other = sketches.sketch_texts(
        [" ".join(words), " ".join(words[5000:7000]), " ".join(words[:1000] + [f"x{i}" for i in range(1000)]), "a b c"])
    assert sketches.likeness(long, part) == 1 and abs(sketches.likeness(long, half) - 0.5) < 0.12
    assert abs(len(long) - 20_000 / 3) < 300 and len(other) == 1 and sketches.likeness(other, long) == 0
    both = sketches.sketch_texts([" ".join(words[:7000])])[0]
    first = sketches.sketch_texts([" ".join(words[:5004])])[0]
    assert np.array_equal(sketches.union(first, part), both)


def test_short_passages_of_a_long_text():
    words = [f"w{i}" for i in range(24_000)]
    long, *parts = sketches.sketch_texts([" ".join(words), *(" ".join(words[i:i + 12]) for i in range(0, 24_000, 12))])
    assert np.mean([sketches.likeness(part, long) == 0 for part in parts]) < 0.05


def test_union_is_the_sketch_of_both_texts():
    rng = np.random.default_rng(3)
    texts = [[" ".join(rng.choice(list("abcdefgh"), 5)) for _ in range(rng.integers(1, 4))] for _ in range(300)]
    for a, b in zip(texts[::2], texts[1::2]):
        one, two = (sketches.sketch_texts(part) for part in (a, b))
        whole = one[0]
        for s in one[1:] + two:
            whole = sketches.union(whole, s)
        hashes = np.unique(np.concatenate(one + two))
        low = hashes[hashes < (1 << 24) // 3]
        assert np.array_equal(whole, low if len(low) else hashes[:1])


def test_likeness_estimates_the_shared_shingles():
    rng = np.random.default_rng(5)

    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    for _ in range(60):
        base = rng.integers(0, 50_000, 6000).astype(str).tolist()
        start, length, fresh = rng.integers(0, 3000), rng.integers(500, 3000), rng.integers(0, 2000)
        other = base[start:start + length] + rng.integers(50_000, 99_000, fresh).astype(str).tolist()
        a, b = sketches.sketch_texts([" ".join(base), " ".join(other)])
        exact = len(shingles(base) & shingles(other)) / min(len(shingles(base)), len(shingles(other)))
        # Five standard deviations of a share estimated from a third of the shingles.
        assert abs(sketches.likeness(a, b) - exact) < 5 * (exact * (1 - exact) / (len(b) or 1)) ** 0.5 + 0.01


def test_edited_texts_in_order(spark, small_dir, odd_docs, no_docs):
    for docs in (spark.read.parquet(f"{small_dir}/documents.parquet"), odd_docs, odd_docs.limit(1)):
        rows = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()), reverse=True)
        found = sketches.fingerprint_texts(docs.repartition(3)).collect()
        assert len(found) == len(rows)
        plain = {sketches.as_bytes(s).hex() for s in sketches.sketch_texts([text for _, _, text in rows])}
        assert {r.fingerprint for r in found} == plain
        digests = {}
        for r in found:
            digests.setdefault(r.doc_id, set()).add((r.n_chars, r.edited_sha256, r.edited_fingerprint))
            assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        for (known, i, text), (_, _, following) in zip(rows, [*rows[1:], rows[0]]):
            if known:
                new = sketches.edited(text, following)
                sketch = sketches.as_bytes(sketches.sketch_texts([new])[0]).hex()
                assert (len(text), hashlib.sha256(new.encode()).hexdigest(), sketch) in digests[i]
    assert sketches.fingerprint_texts(no_docs).count() == 0
