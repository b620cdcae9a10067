"""Filling in the middle and clustering against plain Python, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from crashlens.llm.centroid_clusters import cluster_vectors
from crashlens.llm.fill_in_middle import fill_in_middle, restored

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def odd_texts() -> list[str | None]:
    made = random.Random(3)
    texts = ["".join(made.choice(["a", "é", "漢", "😀", "<", " ", " ", "\n", "\u0085"]) for _ in range(made.randrange(60))) for _ in range(300)]
    long = [" ".join(made.choice(["ka", "löban", "漢字"]) for _ in range(9000)) + end for end in ("", " \n", "x" * 5000)]
    return [None, "", " ", "one", "has <P> inside", *texts, *long, *long]


def rearranged(key: int, text: str) -> tuple:
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_the_middle_moves_to_the_end_and_back(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, output string").repartition(3)
    found = fill_in_middle(docs)
    rows = found.withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: rearranged(i, t or "") for i, t in enumerate(texts)}
    assert {r.form for r in rows} == {"plain", "spm", "psm"}
    assert all(r.restored == (texts[r.doc_id] or "") for r in rows)


def test_rearranging_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b"), (1, "a b")], "doc_id int, text string")
    assert fill_in_middle(docs, rate=100).count() == 3
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert {r.form for r in fill_in_middle(docs, rate=0).collect()} == {"plain"}


def clusters_by_hand(vectors: dict, count: int, rounds: int) -> tuple[dict, list]:
    whole = {k: [int(np.floor(256 * float(np.float32(x)))) for x in v] for k, v in vectors.items()}
    centroids = [whole[k] for k in sorted(whole, key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())[:count]]
    for step in range(rounds + 1):
        near = {k: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids)) for k, v in whole.items()}
        for i in range(len(centroids) if step < rounds else 0):
            own = [whole[k] for k, (_, c) in near.items() if c == i]
            centroids[i] = [sum(column) // len(own) for column in zip(*own, strict=True)] if own else centroids[i]
    return {k: (c, d) for k, (d, c) in near.items()}, centroids


def test_clusters_are_exact(spark):
    made = random.Random(8)
    vectors = {i: [made.gauss(i % 5, 1.5) for _ in range(4)] for i in range(300)}
    vectors |= {300 + i: vectors[7] for i in range(40)}
    rows = [*vectors.items(), (900, None), (901, [1.0] * 3), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("-inf")] * 4), (905, [1e30] * 4)]
    frame = spark.createDataFrame([(k, v, 0) for k, v in rows], "vec_id long, embedding array<float>, cluster int").repartition(3)
    for rounds in (0, 1, 5):
        found, centroids = cluster_vectors(frame, count=12, rounds=rounds, size=4)
        expected, places = clusters_by_hand(vectors, 12, rounds)
        assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
        assert centroids.tolist() == places


def test_clusters_of_few_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [3.0, 3.0])], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(frame, count=12, size=2)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert len(centroids) == 3
    found, centroids = cluster_vectors(frame.limit(0), size=2)
    assert found.count() == 0 and len(centroids) == 0
