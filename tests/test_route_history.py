"""History is folded once for all trials."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seatcast.operators import analysis as ana


@pytest.mark.parametrize("fold", [ana.undirected_mean, ana.undirected_sum,
                                  lambda rows: ana.route_competitors(ana.undirected_mean(rows))])
def test_history_folds_once_for_all_trials(spark, fold):
    backtests = spark.createDataFrame(
        [(t, c, o, d, q, 10.0 * q, p, 1.0) for t, first in ((1, 5), (2, 6)) for q in (first, first + 1)
         for c, o, d, p in (("AB", "X", "Y", 3.0), ("AB", "Y", "X", 5.0), ("CD", "X", "Y", None))],
        "trial int, carrier string, orig string, dest string, qidx int, seats double, pred double, std double")
    history = spark.createDataFrame(
        [(c, o, d, q, 1.0 * q + len(o)) for q in range(1, 9) for c, o, d in (("AB", "X", "Y"), ("AB", "Y", "X"), ("CD", "Y", "X"))],
        "carrier string, orig string, dest string, qidx int, seats double")
    seen = []

    def steps(rows):
        seen.append(rows.count())
        return fold(rows)

    together = ana.union_history(backtests, history, steps=steps)
    assert seen == [8, 24]
    apart = fold(ana.union_history(backtests, history))
    assert sorted(together.select(apart.columns).collect(), key=str) == sorted(apart.collect(), key=str)
    assert together.filter(F.col("trial") == 2).count() > 0
