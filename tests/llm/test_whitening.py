"""Incremental spectra and whitening against a direct eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelrank.llm.spectrum import Spectrum
from reelrank.llm.whitening import whiten


@pytest.mark.parametrize(("size", "count"), [(1, 4), (3, 2), (5, 3), (12, 300)])
def test_spectra_add_up(size, count):
    draw = np.random.default_rng(size)
    rows = np.floor(draw.normal(size=(count, size)) * np.linspace(1, 9, size) * 5) + 1e6
    rows[count // 2:] = rows[:count - count // 2]  # copies, so values repeat and vanish
    total = Spectrum.empty(size)
    for part in np.array_split(rows, 2):
        one = Spectrum.empty(size)
        for row in part:
            one.add_vectors(row[None])
        total.add_spectrum(one)
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    assert total.count == count
    assert np.allclose(total.vectors * total.values @ total.vectors.T, scatter, atol=1e-7 * max(1, scatter.max()))
    assert np.allclose(total.vectors.T @ total.vectors, np.eye(size), atol=1e-11)
    assert (np.diff(total.values) >= 0).all()


def test_whitening_equals_a_direct_calculation(spark):
    draw = np.random.default_rng(5)
    rows = [(k, (draw.normal(size=6) * [0.1, 0.5, 1, 2, 4, 9] + 3).tolist()) for k in range(400)]
    rows += [(1000 + k, rows[7][1]) for k in range(300)]          # one vector makes up much of the table
    odd = [(1, None), (2, []), (3, [1.0, 2.0]), (4, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (5, [math.nan] * 6),
           (6, [math.inf] + [0.0] * 5)]
    usable = rows + [(None, rows[9][1]), (3, rows[3][1]), (8000, [500.0, 0.0, 0.0, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*row, 1) for row in usable + odd], "vec_id long, embedding array<double>, n int")
    found = whiten(table.repartition(7), components=4).collect()
    assert len(found) == 4 * len(usable)

    grid = np.floor(64 * np.array([vector for _, vector in usable])).astype(np.int64) + 1_000_000
    fit = np.unique(grid, axis=0)
    count, sums = len(fit), fit.sum(axis=0)
    centred = (count * fit - sums) / count
    values, turns = np.linalg.eigh(centred.T @ centred / count)
    values, turns = values[::-1][:4], turns[:, ::-1][:, :4]
    expected = ((count * grid - sums) / count) @ turns / np.sqrt(values)
    deviations = ((count * grid - sums) ** 2).sum(axis=1)

    by_place = {}
    for row in found:
        assert row.n == count and row.identity_error < 1e-10
        by_place.setdefault((row.deviation, row.vec_id), {})[row.component] = row
    signs = None
    for (vec_id, _), line, deviation in zip(usable, expected, deviations.tolist()):
        got = by_place[deviation, vec_id]
        line_found = np.array([got[k].whitened for k in range(1, 5)])
        signs = np.sign(line_found * line) if signs is None else signs
        assert np.allclose(line_found * signs, line, atol=1e-8)
    trace = (centred**2).sum() / count
    assert [by_place[deviations[0], 0][k].explained for k in range(1, 5)] == pytest.approx((values / trace).tolist())


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [math.nan, 1.0])], schema)).count() == 0
    assert whiten(spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], schema)).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(k, [float(2**44 * k), float(k % 2)]) for k in range(4)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert found and all(row.deviation is None for row in found if row.vec_id in (0, 3))
