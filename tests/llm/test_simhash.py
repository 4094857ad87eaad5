import random

import numpy as np
import xxhash

from phototriage.llm import simhash


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fps, radius):
    root = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= radius and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_fingerprint_counts_repeated_shingles():
    texts = ["a b c d e", "x", "x y", "", "  ", "go go go go go stop", "Ä B c\td\x0be"]
    assert [simhash.text_fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    fps = []
    for _ in range(40):
        fp = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            fps.append(fp)
            fp ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3])))
    fps = sorted(set(fps))
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    for radius in (0, 1, 2, 3):
        rows = spark.createDataFrame(list(enumerate(signed)), "node bigint, fp bigint")
        for bucket_rows in (4096, 7):  # the second cuts the buckets into parts
            links = simhash.fingerprint_links(rows, radius, bucket_rows).collect()
            assert all((fps[r.a] ^ fps[r.b]).bit_count() <= radius for r in links)
            root = list(range(len(fps)))
            for r in links:
                low, high = sorted((root[r.a], root[r.b]))
                root = [low if x == high else x for x in root]
            assert root == plain_components(fps, radius)


def test_odd_rows(odd_docs, no_docs):
    found = simhash.simhash_groups(odd_docs).collect()
    assert len(found) == odd_docs.count()
    by_id = {r.id: r for r in found if r.id}
    assert by_id[2].component_id == by_id[3].component_id == by_id[4].component_id == 2
    assert by_id[5].component_id == by_id[6].component_id == 5
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 5, 7]
    assert simhash.simhash_groups(no_docs).count() == simhash.drop_near_duplicates(no_docs).count() == 0
