import numpy as np
import pytest

from loadpanel.llm import embedding_whitening as whitening

KINDS = "vec_id long, embedding array<float>, vector string"


def whitened(spark, tmp_path, rows):
    spark.createDataFrame([(*r, "extra") for r in rows], KINDS).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return whitening.embeddings_whitened(spark, str(tmp_path)).toPandas()


def test_components_equal_a_direct_eigendecomposition(spark, tmp_path):
    """Copies count once, and odd rows take no part."""
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 20)) * np.linspace(3, 0.5, 20) + 5).astype(np.float32)
    vectors[300:] = vectors[0]
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("inf")] * 20), (904, [1.0, 2.0]), (905, [])]
    found = whitened(spark, tmp_path, [(i, v.tolist()) for i, v in enumerate(vectors)] + odd)

    whole = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(whole, axis=0)
    n, total = len(fitted), fitted.sum(0)
    centred = fitted - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    expected = (whole - total / n) @ axes / np.sqrt(values)

    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert table.index.tolist() == list(range(400)) and table.columns.tolist() == list(range(1, 17))
    signs = np.sign((table.to_numpy() * expected).sum(0))
    assert np.abs(table.to_numpy() * signs - expected).max() < 1e-9
    assert set(found.n) == {n}
    share = found.groupby("component").explained.first().to_numpy()
    assert share == pytest.approx(values / np.trace(centred.T @ centred / n), rel=1e-9)
    deviation = ((n * whole - total) ** 2).sum(1)
    assert found.groupby("vec_id").deviation.first().tolist() == deviation.tolist()
    assert found.identity_error.max() < 1e-9


def test_equal_variances_are_all_found(spark, tmp_path):
    """Corners of a cross: each direction has the same variance, so one start alone would find one component."""
    corners = [[(2.0 if sign > 0 else -2.0) * (k == axis) for k in range(5)] for axis in range(4) for sign in (1, -1)]
    found = whitened(spark, tmp_path, list(enumerate(corners)))
    assert sorted(set(found.component)) == [1, 2, 3, 4]
    assert found.explained.tolist() == pytest.approx([0.25] * len(found))
    assert found.identity_error.max() < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_tables_without_variance_have_no_components(spark, tmp_path, rows):
    assert whitened(spark, tmp_path, rows).empty


def test_large_deviations_are_exact_or_null():
    centre = whitening.Centre(2**20, np.array([0, 0]), np.array([1, 2]))
    near, far = [3, 4], [2**31, 2**31]
    assert centre.deviations(np.array([near, far])) == [(3 * 2**20 - 1) ** 2 + (4 * 2**20 - 2) ** 2, None]
