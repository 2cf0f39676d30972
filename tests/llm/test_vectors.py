"""Near-duplicate vectors against all pairs. Vectors are made up for the tests."""

import numpy as np

from stockflow.llm import stable_hash_links
from stockflow.llm.stable_hash_links import linked_vectors


def test_links_match_all_pairs_also_when_a_bucket_is_split(spark, monkeypatch):
    monkeypatch.setattr(stable_hash_links, "BLOCK", 16)
    r = np.random.default_rng(1)
    centres = r.standard_normal((6, 24))
    rows = [(k, (centres[k % 6] + 0.25 * r.standard_normal(24)).tolist(), k % 2) for k in range(150)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0] * 3]
    rows += [(150 + k, v, 1) for k, v in enumerate(odd)] + [(156, rows[0][1], None)]
    found = {x.vec_id: x for x in linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows[:150]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.arange(150) % 2
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(150, dtype=bool)
    assert near.sum() > 500
    assert [found[k].n_links for k in range(157)] == near.sum(axis=1).tolist() + [0] * 7
    group = np.arange(150)
    for _ in range(150):
        group = np.minimum(group, np.where(near, group, 999).min(axis=1))
    assert [found[k].component_id for k in range(157)] == group.tolist() + list(range(150, 157))
