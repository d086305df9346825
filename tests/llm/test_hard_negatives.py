"""Hard negatives against a full comparison of small sets of vectors."""

import numpy as np
import pytest

from strata.llm import hard_negatives
from strata.llm.hard_negatives import hilbert_positions, mine_hard_negatives


def test_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 3), (3, 2), (4, 1)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        places = hilbert_positions(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1)
        assert set(steps) == {1}


def _brute(rows, anchors):
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    label, out = {i: one for i, _, one in rows}, []
    for a in anchors:
        ranked = sorted((-int(x[a] @ x[i]), i) for i in x if i != a)
        for minus, p in [r for r in ranked if label[r[1]] == label[a]][:5]:
            fits = [(m, i) for m, i in ranked if label[i] != label[a] and 80 * -minus <= -100 * m <= 100 * -minus]
            out += [(a, p, n + 1, i, -minus, -m) for n, (m, i) in enumerate(fits[:5])]
    return sorted(out)


def test_all_hard_negatives_are_found(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ZONES", 4)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(4, 12))
    rows = [(i, [float(c) for c in centres[i % 4] + 0.6 * rnd.normal(size=12)], int(i % 4 if i % 7 else 3)) for i in range(600)]
    rows += [(1000 + i, rows[5][1], i % 2) for i in range(40)]  # ties
    # Made up: vectors that take no part, a repeated row, and columns named like the operator's own.
    odd = [(None, rows[0][1], 1), (9001, None, 1), (9002, [1.0] * 11 + [None], 1), (9003, [float("nan")] * 12, 1),
           (9004, [float("inf")] * 12, 1), (9005, [], 1), (9006, rows[0][1], None), rows[10]]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id long, embedding array<double>, label int, place int, id int")
    got = sorted(tuple(r) for r in mine_hard_negatives(table.repartition(4), table.filter("vec_id % 20 = 0")).collect())
    assert got == _brute(rows, [i for i, _, _ in rows if i % 20 == 0])


def test_odd_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(ValueError, match="different lengths"):
        mine_hard_negatives(table, table)
    assert mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert mine_hard_negatives(table.limit(1), table.limit(1)).count() == 0
