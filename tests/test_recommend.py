"""The best unseen items of a factor model against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from countwise.operators import recommend


def _made_up(n, rng):
    factors = rng.normal(0.5, 0.4, (n, 6)).astype(np.float32)
    factors[n // 2] = factors[0]  # equal scores
    return factors


@pytest.mark.parametrize("slice_size", [recommend.ITEMS_PER_SLICE, 400])
def test_top_unseen_matches_all_pairs(spark, monkeypatch, slice_size):
    monkeypatch.setattr(recommend, "ITEMS_PER_SLICE", slice_size)
    rng = np.random.default_rng(5)
    users, items = _made_up(60, rng), _made_up(900, rng)
    users[7] = -users[7]
    seen = {(u, int(i)) for u in range(1, 60) for i in rng.integers(0, 900, 40)}
    seen |= {(3, i) for i in range(895)}  # fewer than ten are left
    tables = [spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(f)], "id int, features array<float>")
              for f in (users, items)]
    known = spark.createDataFrame(sorted(seen), "user int, item int")
    got = {(r["user"], r["rank"]): (r["item"], r["score"]) for r in recommend.top_unseen(*tables, known, 10).collect()}
    scores = sum(np.multiply.outer(x, y) for x, y in zip(users.T, items.T))
    want = {}
    for u, row in enumerate(scores):
        left = sorted((-s, i) for i, s in enumerate(row.tolist()) if (u, i) not in seen)[:10]
        want |= {(u, rank): (i, -s) for rank, (s, i) in enumerate(left, 1)}
    assert got == want


def test_more_items_leave_a_smaller_share_to_score():
    rng = np.random.default_rng(6)
    users = rng.normal(0.5, 0.4, (200, 6)).astype(np.float32)

    class Counted(np.ndarray):
        """Counts the scores that are computed from it."""

        scored = 0

        def __matmul__(self, other):
            if np.ndim(other) == 2:
                Counted.scored += self.shape[0] * other.shape[1]
            return np.asarray(self) @ np.asarray(other)

    shares = []
    for n in (2_000, 200_000):
        items = recommend._Pieces(np.arange(n, dtype=np.int32), rng.normal(0.5, 0.4, (n, 6)).astype(np.float32))
        Counted.scored = 0
        recommend._best_of_tile(users.view(Counted), np.zeros(0, np.int64), items, 10)
        shares.append(Counted.scored / (n * len(users)))
    assert 0 < shares[1] < 0.1 and shares[1] < shares[0] / 3
