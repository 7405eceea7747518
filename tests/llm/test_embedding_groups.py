"""Embedding groups against all pairs, with a group cut over several cells."""

from __future__ import annotations

import numpy as np

from tallyspark.llm import cells
from tallyspark.llm.embedding_groups import embedding_groups


def test_all_links_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(cells.in_cells, "__defaults__", (25,))
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((30, 16))
    vectors = [centres[i % 30] + draw.standard_normal(16) * (0.02 if i % 3 else 0.3) for i in range(150)]
    vectors += [centres[0] + draw.standard_normal(16) * 0.05 for _ in range(80)] + [vectors[3]] * 6
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.float32(vectors))]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    smallest = cells.smallest_reached(linked, np.arange(len(rows)))
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] + [1.0] * 15), (904, [None] + [1.0] * 15),
           (905, [float("inf")] * 16), (906, rows[0][1][:8]), (0, rows[0][1])]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_groups(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    want = {i: (int(linked[i].sum()), int(smallest[i]), bool(smallest[i] == i)) for i in range(len(rows))}
    assert found == want | {i: (0, i, True) for i in range(900, 907)}
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
