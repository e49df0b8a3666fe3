"""Edges of the proximity graph, and what choosing them costs."""

from __future__ import annotations

import numpy as np

from sparkbars.llm.neighbours import _robust_prune


def test_free_places_among_candidates_are_not_compared(monkeypatch):
    draw = np.random.default_rng(3)
    points, own = draw.normal(size=(300, 8)).astype(np.float32), np.arange(300, dtype=np.int32)
    near = draw.integers(0, 300, (300, 12), dtype=np.int32)
    near[:5] = -1  # points without any candidate keep themselves
    expected = _robust_prune(points, own, near, 6, 1.2)
    compared, matmul = [], np.matmul
    monkeypatch.setattr(np, "matmul", lambda a, b: compared.append(a.shape[1]) or matmul(a, b))
    found = _robust_prune(points, own, np.concatenate([near, np.full((300, 40), -1, dtype=np.int32)], axis=1), 6, 1.2)
    assert max(compared) == 12
    assert (found == expected).all() and (found[:5] == own[:5, None]).all() and (found[5:, 0] != own[5:]).all()
