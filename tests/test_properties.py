"""Randomized checks of the survivor rule and the refresh failure rule."""

import math
import random

import pytest

from layerloom.operators.quality import first_per_key, first_per_key_by_aggregate
from layerloom.plans import layers


def _sort_key(v):
    # Ascending, NaN above numbers, NULLs last.
    if v is None:
        return (2, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0.0)
    return (0, v)


def _brute(rows, keys, order):
    best = {}
    for r in rows:
        k = tuple(r[i] for i in keys)
        k = tuple(("nan",) if isinstance(x, float) and math.isnan(x) else x for x in k)
        cand = tuple(_sort_key(r[i]) for i in order)
        if k not in best or cand < best[k][0]:
            best[k] = (cand, r)
    return sorted((tuple(str(x) for x in v[1]) for v in best.values()))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_per_key_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    vals = [None, float("nan"), -1.0, 0.0, 2.5, 7.0]
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice(["a", "b", None]),
             rnd.choice(vals), rnd.choice(vals), rnd.choice([None, "x", "y", "É"])) for _ in range(400)]
    df = spark.createDataFrame(rows, "k1 int, k2 string, a double, b double, c string").repartition(7)
    want = _brute(rows, [0, 1], [2, 3, 4])
    for pick in (first_per_key, first_per_key_by_aggregate):
        got = sorted(tuple(str(x) for x in r) for r in pick(df, ["k1", "k2"], ["a", "b", "c"]).collect())
        assert got == want


def test_failed_step_stops_the_refresh(spark, tmp_path):
    wh = layers.Warehouse(str(tmp_path / "wh"))
    src = layers.RawSource(str(tmp_path / "missing.parquet"), "parquet", "raw/trips")
    ran = []
    with pytest.raises(Exception):
        layers.refresh_trips(spark, src, wh, on_step=ran.append)
    assert ran == ["bronze_trips"]
    assert not wh.silver_trips(spark).exists()
    with pytest.raises(ValueError):
        layers.refresh_trips(spark, layers.RawSource("x", "xml", "raw"), wh)
