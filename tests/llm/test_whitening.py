"""Whitening against numpy's own eigenvectors and exact whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from keymend.llm.whitening import fit_whitening, pivoted_cholesky, rotate_columns, to_whole_numbers, whiten

SCHEMA = "vec_id long, v array<float>, id string"


def made_rows():
    """Invented vectors: correlated, far apart in scale, with copies and rows that can't be used."""
    draw = np.random.default_rng(6)
    values = draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * [1, 5, 0.1, 1, 2, 30]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values.astype(np.float32))]
    rows += [(1000 + i, rows[0][1], "x") for i in range(100)] + [(5, rows[1][1], "x"), (None, rows[2][1], None)]
    return rows, [(1, None, "x"), (2, [], "x"), (3, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (4, [math.nan] * 6, "x"), (6, [math.inf] * 6, "x"), (7, [1.0, 2.0], "x")]


def test_whitened_vectors_match_eigenvectors(spark):
    good, bad = made_rows()
    table = to_whole_numbers(spark.createDataFrame(good + bad, SCHEMA).repartition(4), "v", 64, 1_000_000)
    model = fit_whitening(table, "v", components=4)
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v, _ in good])
    different = np.unique(x, axis=0)
    assert model.n == len(different)
    centred = different - different.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(different))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert np.allclose(model.variances, values[:4], rtol=1e-9)
    assert np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-9)
    assert np.allclose(np.abs((model.components * vectors[:, :4]).sum(0)), 1, atol=1e-12)
    assert model.identity_error < 1e-9
    got = whiten(table, model, "vec_id", "v").collect()
    assert len(got) == 4 * len(good)
    exact = {(i, sum((model.n * int(c) - int(s)) ** 2 for c, s in zip(v, different.sum(0)))) for (i, *_), v in zip(good, x)}
    assert {(r["id"], int(r["deviation"])) for r in got} == exact
    first = {r["component"]: r["whitened"] for r in got if r["id"] == 9}
    want = (x[9] - different.mean(0)) @ vectors[:, :4] / np.sqrt(values[:4])
    assert np.allclose(np.abs([first[k] for k in (1, 2, 3, 4)]), np.abs(want), atol=1e-9)


def test_flat_directions_give_no_component(spark):
    table = spark.createDataFrame([(i, [i % 5, 2 * (i % 5), 7]) for i in range(50)], "vec_id long, v array<long>")
    model = fit_whitening(table, "v")
    assert model.n == 5 and len(model.variances) == 1 and model.explained[0] == pytest.approx(1)
    same = fit_whitening(table.where("vec_id % 5 = 0"), "v")
    assert same.n == 1 and whiten(table, same, "vec_id", "v").count() == 0


def test_no_vectors(spark):
    table = to_whole_numbers(spark.createDataFrame([(1, None, "x")], SCHEMA), "v")
    model = fit_whitening(table, "v")
    assert model.n == 0
    assert whiten(table, model, "vec_id", "v").count() == 0


def test_huge_numbers_stay_exact(spark):
    table = spark.createDataFrame([(i, [i * 2**52, -i]) for i in range(9)], "vec_id long, v array<long>")
    got = {r["id"]: int(r["deviation"]) for r in whiten(table, fit_whitening(table, "v", 1), "vec_id", "v").collect()}
    assert got == {i: (9 * i * 2**52 - 36 * 2**52) ** 2 + (36 - 9 * i) ** 2 for i in range(9)}


def test_factor_and_rotation_of_a_near_singular_matrix():
    draw = np.random.default_rng(7)
    rows = draw.normal(size=(400, 33)) * np.logspace(0, -6, 33)
    scatter = rows.T @ rows
    factor = pivoted_cholesky(scatter)
    assert np.allclose(factor @ factor.T, scatter, rtol=0, atol=1e-12 * scatter.max())
    turned = rotate_columns(factor)
    assert np.allclose(np.sort((turned**2).sum(0)), np.linalg.svd(rows, compute_uv=False)[::-1] ** 2, rtol=1e-6)
