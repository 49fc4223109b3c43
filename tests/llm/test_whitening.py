import numpy as np
import pytest

from pagestream.llm import spectral, whitening


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_components_equal_a_dense_solver(size):
    points = np.random.default_rng(size).standard_normal((size * 9 + 4, size))
    matrix = points.T @ points
    values, vectors = spectral.largest_components(matrix, 16)
    expected, basis = np.linalg.eigh(matrix)
    assert np.allclose(values, expected[::-1][:16], rtol=1e-13)
    assert np.allclose(np.abs((vectors * basis.T[::-1][:16]).sum(1)), 1, atol=1e-12)


@pytest.mark.parametrize("values", [[3, 2, 1], [5, 5, 5], [2, 2, 1, 1, 1], [1, 1e-9, 0, 0], [0, 0], [1 + 1e-12, 1, 1 - 1e-12]])
def test_equal_and_vanishing_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((len(values), len(values))))
    matrix = turn * np.array(values, float) @ turn.T
    found, vectors = spectral.largest_components((matrix + matrix.T) / 2, len(values))
    assert np.allclose(found, values, atol=1e-14)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-14)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-14)


@pytest.fixture(scope="module")
def table(spark):
    points = np.random.default_rng(4).standard_normal((60, 20)) * np.arange(1, 21)
    rows = [(i, p.tolist(), 1.0) for i, p in enumerate(points)]
    rows += [(100 + i, points[7].tolist(), None) for i in range(80)]
    rows += [(200, None, 0.0), (201, [None] * 20, 0.0), (202, [float("nan")] * 20, 0.0), (203, [float("inf")] * 20, 0.0), (204, [], 0.0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double")


def test_embeddings_equal_a_dense_computation(spark, table, tmp_path):
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    good = [r for r in table.collect() if r.vec_id < 200]
    codes = np.floor(64 * np.array([r.embedding for r in good])).astype(int) + 1_000_000
    fit = np.unique(codes, axis=0)
    n, sums = len(fit), fit.sum(0)
    matrix = np.cov(fit.T, bias=True)
    values, basis = np.linalg.eigh(matrix)
    values, basis = values[::-1][:16], basis[:, ::-1][:, :16]
    expected = (codes - sums / n) @ basis / np.sqrt(values)
    assert len(found) == 16 * len(good) and set(found.n) == {n} == {60}
    wide = found.pivot(index="vec_id", columns="component", values="whitened").loc[[r.vec_id for r in good]].to_numpy()
    signs = np.sign((wide * expected).sum(0))
    assert np.allclose(wide * signs, expected, atol=1e-9)
    first = found[found.component == 1].set_index("vec_id")
    assert [int(first.deviation[r.vec_id]) for r in good] == [sum((n * int(x) - int(s)) ** 2 for x, s in zip(c, sums)) for c in codes]
    assert np.allclose(found[found.vec_id == 0].sort_values("component").explained, values / np.trace(matrix), rtol=1e-12)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-12


def test_vectors_without_variance_have_no_components(spark, table, tmp_path):
    for name, rows in (("none", table.where("vec_id >= 200")), ("one", table.where("vec_id = 7")), ("empty", table.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitening.whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0
    flat = [(i, [float(i % 5), 1.0, float(i % 3)]) for i in range(30)] + [(40, [2.0])]
    spark.createDataFrame(flat, "vec_id int, embedding array<double>").write.parquet(f"{tmp_path}/flat/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, f"{tmp_path}/flat").toPandas()
    # a shorter vector is filled up with zeros, so the second entry varies too
    assert len(found) == 31 * 3 and found.identity_error[0] < 1e-12
