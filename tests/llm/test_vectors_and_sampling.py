"""Clustering, largest inner products and target sampling against plain Python and SQL."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import centroids, metric_tree, target_sampling
from tests.compare import assert_same
from tests.llm.rows import documents, empty, prose

VECTORS = "vec_id long, embedding array<float>, id string, tree string, distance string"


def vectors(spark, n=300, length=64):
    """Vectors in loose groups, with repeated ones, ties, nulls, unusable components and other lengths."""
    draw = random.Random(5)
    rows = [(i, [draw.gauss(i % 3 - 1, 0.4) for _ in range(length)], "x", None, None) for i in range(n)]
    rows += [(1000 + i, rows[7][1], None, "t", "d") for i in range(60)] + [(2000, [0.0] * length, None, None, None)]
    odd = [None, [], [None] + [0.5] * (length - 1), [float("nan")] * length, [float("inf")] * length, [1.0] * (length - 1)]
    return spark.createDataFrame([*rows, *[(3000 + 20 * i, v, None, None, None) for i, v in enumerate(odd)]], VECTORS)


def usable(row):
    return row.embedding is not None and all(x is not None and math.isfinite(x) for x in row.embedding)


def test_dot_products_of_bit_planes_are_exact():
    draw = np.random.default_rng(2)
    for most in (1, 30, 1 << 20):
        a, b = draw.integers(-most, most, (50, 64)), draw.integers(-3 * most, most, (9, 64))
        assert (centroids.dots(centroids.to_planes(a), centroids.to_planes(b)) == a @ b.T).all()
    with pytest.raises(ValueError):
        centroids.to_planes(np.full((1, 64), 1 << 27))


def plain_clusters(rows, k, rounds, seed):
    kept = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in rows if usable(r) and len(r.embedding) == 64]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in order[:k]]
    for turn in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(middle)) for _, v in kept]
        if turn < rounds:
            for i in range(len(middle)):
                own = [v for (_, v), (_, cluster) in zip(kept, near) if cluster == i]
                middle[i] = [sum(column) // len(own) for column in zip(*own)] if own else middle[i]
    total = [sum(d for d, c in near if c == i) for i in range(len(middle))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return sorted((str(id_), c, d, total[c], sum(total), digest[c]) for (id_, _), (d, c) in zip(kept, near))


@pytest.mark.parametrize("clusters, seed", [(16, 1), (5, 3), (500, 1)])
def test_clusters_match_plain_rounds(spark, clusters, seed):
    table = vectors(spark, 90).union(spark.createDataFrame([(None, [0.1] * 64, None, None, None)], VECTORS))
    found = centroids.cluster_vectors(table, clusters, 3, seed=seed).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == plain_clusters(table.collect(), clusters, 3, seed)


def test_largest_products_match_sql(spark, duck, sf001):
    duck.execute(f"CREATE OR REPLACE VIEW embeddings AS SELECT * FROM read_parquet('{sf001}/embeddings.parquet')")
    assert_same(metric_tree.embedding_neighbours(spark, sf001), duck, metric_tree.LARGEST_INNER_PRODUCTS_SQL)


@pytest.mark.parametrize("length, tree, page", [(64, 8192, 256), (64, 50, 8), (3, 40, 4)])
def test_largest_products_match_brute_force(spark, monkeypatch, length, tree, page):
    monkeypatch.setattr(metric_tree, "TREE", tree)
    monkeypatch.setattr(metric_tree, "VISITS", 20)
    table = vectors(spark, length=length)
    found = sorted(tuple(r) for r in metric_tree.largest_products(table, k=20, every=20).collect())
    rows = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in table.collect() if usable(r)]
    expected = []
    for id_, query in rows:
        if id_ % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(query, v)), other) for other, v in rows if other != id_)[:20]
            expected += [(id_, rank, other, -score) for rank, (score, other) in enumerate(best, 1)]
    assert found == sorted(expected)


def test_search_skips_pages_out_of_reach(monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE", 16)
    draw = np.random.default_rng(1)
    rows = np.floor(np.repeat(draw.normal(0, 500, (40, 8)), 50, 0) + draw.normal(0, 5, (2000, 8)))
    pages = metric_tree.grow(rows, np.arange(2000))
    opened = []

    class Watched(list):
        def __getitem__(self, number):
            opened.append(number)
            return super().__getitem__(number)

    _, ids, scores = metric_tree.search(Watched(pages), rows[3:4], np.array([3]), 10, np.array([-np.inf]))
    products = rows @ rows[3]
    products[3] = -np.inf
    assert scores.tolist() == np.sort(products)[::-1][:10].tolist()
    assert len(opened) < len(pages) / 4


def test_tables_without_usable_vectors(spark):
    for table in (spark.createDataFrame([], VECTORS), spark.createDataFrame([(20, None, "x", None, None)], VECTORS)):
        assert centroids.cluster_vectors(table).collect() == []
        assert metric_tree.largest_products(table).collect() == []


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_run_buckets_match_plain_features(monkeypatch, longest):
    texts = [prose(1, 30), None, "", "--", "a", "A a!a 7é\x00ÀB\x7fb", prose(2, 9)]
    bucket, owner, words = target_sampling.run_buckets(pa.array(texts), longest, 997)
    for i, text in enumerate(texts):
        runs, n = features(text, longest)
        assert sorted(bucket[owner == i]) == sorted(zlib.crc32(r.encode()) % 997 for r in runs) and words[i] == n


@pytest.mark.parametrize("longest, percent, slice_chars", [(1, 10, 1 << 22), (2, 55, 700)])
def test_resampling_matches_plain_python(spark, monkeypatch, longest, percent, slice_chars):
    monkeypatch.setattr(target_sampling, "SLICE_CHARS", slice_chars)
    extra = [(None, prose(70, 40), "s0", None), (5, prose(5, 95), "s0", None), (900, prose(9, 30_000), "s1", None)]
    docs = documents(spark, extra)
    target = spark.createDataFrame([(i, "Lantern tea " + prose(i, 12)) for i in range(9)] + [(99, None)], "item_id long, text string")
    found = target_sampling.resample(docs, target, percent, longest=longest, buckets=500).collect()

    def counts(rows):
        total = [0] * 500
        for row in rows:
            for run in features(row.text, longest)[0]:
                total[zlib.crc32(run.encode()) % 500] += 1
        return total

    s, t = counts(docs.collect()), counts(target.collect())
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 500) / ((a + 1) * (sum(t) + 500)))) for a, b in zip(s, t)]
    expected, enough = [], []
    for row in docs.collect():
        runs, n = features(row.text, longest)
        weight = sum(gain[zlib.crc32(r.encode()) % 500] for r in runs)
        h = int(hashlib.sha256(f"2024:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        (enough if n >= 20 else expected).append((row.doc_id, len(runs), weight, score, None))
    enough.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = len(enough) * percent // 100
    expected += [(*r[:4], i + 1 if i < drawn else None) for i, r in enumerate(enough)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_resampling_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert target_sampling.resample(empty(spark), nothing).collect() == []
    rows = target_sampling.resample(documents(spark), nothing).collect()
    assert len(rows) == 64 and max(r.rank or 0 for r in rows) == 6
