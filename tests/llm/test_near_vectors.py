import os

import numpy as np
import pytest

from pagestream.llm import near_vectors


def exact(rows, step, k):
    """Every ``step``-th row's nearest others, by comparing all."""
    ids = np.array([i for i, _ in rows])
    points = np.array([np.float32(v) for _, v in rows], float)
    out = {}
    for i, p in zip(ids, points):
        if i % step == 0:
            distances = np.sqrt(((points - p) ** 2).sum(1))
            order = [j for j in np.lexsort((ids, distances)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), distances[j]) for j in order]
    return out


def by_query(found):
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r[1])):
        out.setdefault(r.query_id, []).append((r[2], r[3]))
        assert r[1] == len(out[r.query_id])
    return out


def recall(found, expected):
    return np.mean([len({i for i, _ in found.get(q, ())} & {i for i, _ in e}) / len(e) for q, e in expected.items()])


def test_odd_rows_and_copies(spark, tmp_path):
    source = np.random.default_rng(3)
    rows = [(i, source.standard_normal(20).tolist()) for i in range(150)] + [(200 + i, [0.5] * 20) for i in range(120)]
    odd = [(400, None), (500, [0.0] * 20), (600, [None] * 20), (700, [float("nan")] * 20), (800, [float("inf")] * 20), (900, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 as id", "2 as vector", "3 as list")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = by_query(near_vectors.near_embeddings(spark, str(tmp_path)).collect())
    expected = exact(rows, 100, 10)
    assert {q: [i for i, _ in v] for q, v in found.items()} == {q: [i for i, _ in v] for q, v in expected.items()}
    assert np.allclose([d for q in expected for _, d in found[q]], [d for q in expected for _, d in expected[q]], atol=1e-15)
    assert found[200] == [(201 + i, 0.0) for i in range(10)]


@pytest.mark.parametrize("count", [0, 1, 4])
def test_few_rows(spark, tmp_path, count):
    spark.createDataFrame([(i * 100, [1.0 + i]) for i in range(count)], "vec_id int, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = near_vectors.near_embeddings(spark, str(tmp_path))
    assert found.count() == count * max(count - 1, 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]


def test_lists_and_slices_keep_most_neighbours(spark, monkeypatch):
    # short lists and slices, so that a small table needs many of both
    monkeypatch.setattr(near_vectors, "LIST_ROWS", 100)
    monkeypatch.setattr(near_vectors, "SLICE_ROWS", 60)
    monkeypatch.setattr(near_vectors, "QUERY_ROWS", 40)
    source = np.random.default_rng(6)
    middles = source.standard_normal((12, 24)) * 3
    rows = [(i, (middles[i % 12] + source.standard_normal(24)).tolist()) for i in range(2400)] + [(5000 + i, middles[0].tolist()) for i in range(1000)]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>")
    index = near_vectors.fit_index(vectors, 10)
    assert 20 < len(index.centres) and index.probes < len(index.centres) / 2
    found = by_query(near_vectors.nearest(vectors.where("id % 20 = 0"), vectors, 10).collect())
    expected = exact(rows, 20, 10)
    assert recall(found, expected) >= 0.95
    assert found[5000] == expected[5000]


def test_given_embeddings_keep_nine_of_ten_neighbours(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding]
    assert recall(by_query(near_vectors.near_embeddings(spark, folder).collect()), exact(rows, 100, 10)) >= 0.9
