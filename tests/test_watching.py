"""Known readings, unusual values, seasons and silences on rows with stated results."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from regimekit.operators.clean import clean_indicators, clean_prices
from regimekit.operators.known import prices_with_known_indicators
from regimekit.operators.seasonal import seasonally_adjusted
from regimekit.operators.unusual import outlier_observations
from regimekit.schemas import OBSERVATIONS
from regimekit.streaming.silence import stream_silent_series
from tests.builders import observations, prices

UTC = dt.timezone.utc


def _loaded(spark, rows):
    """Raw observations from (id, date, value, load time)."""
    return spark.createDataFrame([(*row, "FRED_API") for row in rows], OBSERVATIONS)


def test_a_price_sees_only_what_was_loaded_before_its_day(spark):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour, tzinfo=UTC)
    known = [
        ("UNRATE", jan, 3.0, at(1)), (" unrate", feb, 4.0, at(3)), ("UNRATE", feb, 5.0, at(5)), ("UNRATE", feb, 6.0, at(5)),
        ("UNRATE", jan, 9.0, at(6)), ("UNRATE", dt.date(2024, 3, 1), 7.0, None), ("T10Y2Y", feb, -1.0, at(4, 23)),
    ]
    sold = prices(spark, [("A", dt.date(2024, 3, d), 1.0) for d in (1, 2, 3, 4, 5, 5, 6, 9)] + [(None, dt.date(2024, 3, 4), 2.0)])
    got = prices_with_known_indicators(clean_prices(sold), clean_indicators(_loaded(spark, known))).collect()
    assert sorted((r.price_date.day, r.close_price, r.unemployment_rate, r.yield_curve, r.price_level) for r in got) == [
        (1, 1.0, None, None, None), (2, 1.0, 3.0, None, None), (3, 1.0, 3.0, None, None), (4, 1.0, 4.0, None, None),
        (4, 2.0, 4.0, None, None), (5, 1.0, 4.0, -1.0, None), (5, 1.0, 4.0, -1.0, None), (6, 1.0, 6.0, -1.0, None),
        (9, 1.0, 6.0, -1.0, None),
    ]


def test_outliers_lie_outside_for_the_allowed_quartiles(spark):
    rng = np.random.default_rng(4)
    day = dt.date(2024, 1, 1)
    values = {"BIG": np.round(rng.standard_t(2, 20_000), 4), None: np.array([1.0, 2.0, 3.0, 50.0]), "ONE": np.array([7.0, 7.0, 8.0])}
    rows = observations(spark, [(name, day, float(v)) for name, own in values.items() for v in own])
    got = {}
    for row in outlier_observations(clean_indicators(rows.repartition(9))).collect():
        got.setdefault(row.indicator_id, []).append(row.value)
    assert set(got[None]) <= {50.0} and set(got.get("ONE", [])) <= {8.0}
    big = values["BIG"]
    inner, outer = np.quantile(big, [0.26, 0.74]), np.quantile(big, [0.24, 0.76])
    surely = big[(big < outer[0] - 3 * (outer[1] - outer[0])) | (big > outer[1] + 3 * (outer[1] - outer[0]))]
    maybe = big[(big < inner[0] - 3 * (inner[1] - inner[0])) | (big > inner[1] + 3 * (inner[1] - inner[0]))]
    assert len(surely) > 50 and set(surely) <= set(got["BIG"]) <= set(maybe)
    assert len(surely) <= len(got["BIG"]) <= len(maybe)


def test_a_yearly_pattern_comes_off_a_line(spark):
    pattern = np.array([5, -3, 0, 1, 2, -4, 6, -7, 3, -1, -2, 0.0])
    months = [(n, dt.date(2019 + n // 12, n % 12 + 1, 1)) for n in range(60) if n != 30]
    rows = [(None, month, float(100 + 2 * n + pattern[n % 12])) for n, month in months]
    rows += [("SHORT", month, 1.0) for _, month in months[:20]]
    got = seasonally_adjusted(spark.createDataFrame(rows, "indicator_id string, month date, current_value double")).collect()
    line = {month: 100.0 + 2 * n for n, month in months}
    assert len(got) == len(rows)
    for row in got:
        n = (row.month.year - 2019) * 12 + row.month.month - 1
        if row.indicator_id is None:
            assert row.adjusted_value == pytest.approx(line[row.month])
            assert row.seasonal == pytest.approx(pattern[n % 12])
            assert (row.trend is None) == (n < 6 or n > 53 or 24 <= n <= 36)
        else:
            assert row.seasonal is None and row.adjusted_value is None


def test_silences_across_a_restart(spark, tmp_path):
    start = dt.date(2024, 1, 1)
    feed = lambda loads: _loaded(spark, [
        (name, start, value, dt.datetime(2024, 1, 1, 9, tzinfo=UTC) + dt.timedelta(day)) for name, value, day in loads
    ])
    run = lambda: sorted(
        ((r.last_loaded_on - start).days, r.indicator_id or "", r.usual_days, (r.alerted_on - start).days)
        for r in stream_silent_series(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress"), start + dt.timedelta(60)
        ).collect()
    )
    arrive = lambda loads: feed(loads).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    arrive([("A", 1.0, 0), (" a", 1.0, 2), ("A", 1.0, 2), ("B", 1.0, 0), ("B", 1.0, 3), ("A", 1.0, 8), ("ONCE", 1.0, 1), (None, 2.0, 0), (None, 2.0, 1)])
    # A comes back after exactly three times its usual two days; the nameless series is overdue on day 5.
    assert run() == [(1, "", 1.0, 5)]
    arrive([("B", float("nan"), 12), ("C", 1.0, 14)])  # B is overdue on day 13, its empty row doesn't count
    assert run() == [(1, "", 1.0, 5), (3, "B", 3.0, 13)]
    arrive([("B", 1.0, 20), ("A", 1.0, 58)])
    arrive([(None, None, 70)])
    # A was silent for long before it came back. C loaded once only, and B fell silent again.
    want = [(1, "", 1.0, 5), (3, "B", 3.0, 13), (8, "A", 4.0, 21), (20, "B", 10.0, 51)]
    assert run() == want and run() == want
