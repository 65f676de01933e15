"""Estimates, medians and shared movements on made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from regimekit.operators.clean import clean_indicators
from regimekit.operators import leading
from regimekit.operators.leading import leading_series, movement_ranks
from regimekit.operators.outlook import common_factors, exact_medians, late_month_estimates
from regimekit.schemas import OBSERVATIONS

AS_OF = dt.date(2026, 6, 10)


def _month(n):
    return dt.date(2022 + n // 12, n % 12 + 1, 1)


def test_medians_are_exact(spark):
    rng = np.random.default_rng(1)
    groups = {"wide": rng.normal(size=20_001), "even": rng.integers(0, 50, 5000).astype(float), "two": [1.0, 4.0], "one": [3.0], "ties": [2.0] * 900}
    rows = [(k, float(v)) for k, own in groups.items() for v in own] + [("wide", None), ("none", None)]
    got = exact_medians(spark.createDataFrame(rows, "k string, v double").repartition(7), "k", "v").collect()
    assert dict(map(tuple, got)) == {k: float(np.median(own)) for k, own in groups.items()}


def test_estimates_follow_the_series_that_reported(spark):
    rng = np.random.default_rng(2)
    moves = rng.normal(0, 4, 53)
    loaded = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows, truth = [], {}
    for s in range(40):
        late, value, slope = s < 10, 100.0, 0.5 + s % 3
        for n in range(53):  # up to May 2026, the month before the run
            value *= 1 + (1 + slope * moves[n] + rng.normal(0, 0.1)) / 100
            if late and n == 52:
                truth[f"S{s}"] = value
                rows.append((f"S{s}", _month(n), float(value), loaded + dt.timedelta(20), "x"))  # known only after the run
            elif s != 9 or n > 45:  # the tenth has too short a history
                rows.append((f"S{s}", _month(n), float(value), loaded, "x"))
    got = late_month_estimates(clean_indicators(spark.createDataFrame(rows, OBSERVATIONS)), AS_OF).collect()
    assert {r.indicator_id for r in got} == set(truth) and {r.month for r in got} == {dt.date(2026, 5, 1)}
    for row in got:
        if row.indicator_id == "S9":
            assert row.estimate is None
        else:
            error = abs(row.estimate - truth[row.indicator_id])
            assert error < 0.2 * abs(row.previous_value - truth[row.indicator_id]) or error < 0.5


@pytest.mark.parametrize("block", [2, 1000])
def test_leaders_are_found_across_blocks(spark, block):
    rng = np.random.default_rng(4)
    moves = rng.normal(0, 3, 90)
    rows = []
    for name, own in {
        "A": moves, None: np.roll(moves, 4), "B": -np.roll(moves, 7), "FLAT": moves * 0, "SHORT": moves[:59],
    }.items():
        values = 100 * np.cumprod(1 + np.concatenate([[0], own]) / 100)
        rows += [(name, _month(n), float(v)) for n, v in enumerate(values)]
    monthly = spark.createDataFrame(rows, "indicator_id string, month date, current_value double")
    ranks = movement_ranks(monthly)
    found = {r.indicator_id: r for r in leading_series(ranks, block).collect()}
    assert (found[None].leader_id, found[None].lag_months) == ("A", 4) and found[None].correlation > 0.99
    assert (found["B"].leader_id, found["B"].lag_months) == (None, 3) and found["B"].correlation < -0.99
    assert not {"FLAT", "SHORT"} & ({r.leader_id for r in found.values()} | set(found))
    assert leading_series(ranks.limit(0)).count() == 0


def test_few_pairs_are_correlated_to_find_the_strongest_leads(monkeypatch):
    rng, rows = np.random.default_rng(6), []
    for s in range(400):
        months = np.sort(rng.choice(100, 100 - s % 3, replace=False))
        rows.append((f"S{s:03}", months, 2 * rng.permutation(len(months)) + 2))
    series = pd.DataFrame(rows, columns=["indicator_id", "months", "places"])
    counted, whole = [], leading._correlations
    monkeypatch.setattr(leading, "TILE", 50)
    monkeypatch.setattr(leading, "_correlations", lambda *sides: counted.append(whole(*sides)) or counted[-1])
    found = leading._strongest((0, 0), series, series).set_index("indicator_id")
    assert sum(r.size for r in counted) < 400 * 400 * 12 / 3

    places = np.full((400, 100), np.nan)
    for at, (_, months, own) in enumerate(rows):
        places[at, months] = own
    frame = lambda part: pd.DataFrame(part.T)
    for at in (0, 1, 2, 200):
        best = (0, None, 0)
        for lag in range(1, 13):
            now = frame(places).corrwith(pd.Series(places[at]), axis=0).abs()
            r = frame(places[:, :-lag]).corrwith(pd.Series(places[at, lag:]), axis=0)
            r[(r.abs() <= now) | (r.index == at)] = 0
            best = max(best, (r.abs().max(), f"S{r.abs().idxmax():03}", lag), key=lambda lead: lead[0])
        row = found.loc[f"S{at:03}"]
        assert (row.leader_id, row.lag_months) == best[1:] and abs(abs(row.correlation) - best[0]) < 1e-9


def test_factors_are_the_principal_components(spark):
    rng = np.random.default_rng(3)
    shared = rng.normal(size=(2, 53))
    rows, changes = [], []
    for s in range(12):
        value = np.exp(rng.normal(size=2) @ shared * 0.2 + rng.normal(size=53) * 0.02) * 50 * (1 if s else 1e6)
        kept = [n for n in range(53) if s != 5 or n < 40]
        rows += [(None if s == 3 else f"S{s}", _month(n), float(value[n])) for n in kept]
        yearly = np.array([value[n] / value[n - 12] - 1 if n in kept else np.nan for n in range(17, 53)])
        changes.append(np.nan_to_num((yearly - np.nanmean(yearly)) / np.nanstd(yearly)))
    rows += [("FLAT", _month(n), 5.0) for n in range(53)]
    monthly = spark.createDataFrame(rows, "indicator_id string, month date, current_value double")
    got = common_factors(monthly, AS_OF).collect()
    left, strength, right = np.linalg.svd(np.array(changes), full_matrices=False)
    assert len(got) == 3 * 36 and min(r.month for r in got) == _month(17)
    for factor in range(3):
        own = sorted((r for r in got if r.factor == factor + 1), key=lambda r: r.month)
        sign = np.sign(left[:, factor].sum())
        assert [r.value for r in own] == pytest.approx(list(sign * right[factor] * 6), abs=1e-6)
        assert own[0].share == pytest.approx(strength[factor] ** 2 / (strength**2).sum())
    assert common_factors(monthly.limit(0), AS_OF).count() == 0
