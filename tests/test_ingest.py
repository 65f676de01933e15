"""Parsing the landed feed, judging series and replacing the raw table."""

from __future__ import annotations

import datetime as dt
import tempfile

from regimekit.operators.ingest import (
    failed_series_rows,
    ingest_lookback,
    parse_landed_rows,
    series_judgement,
)
from regimekit.plans.loader import ingest_landed_series
from regimekit.sinks.store import TableStore
from tests.builders import config, config_row, landed, month, observations

AS_OF = dt.date(2024, 6, 15)
RUN_TS = dt.datetime(2024, 6, 15, 6, tzinfo=dt.timezone.utc)


def test_parse_statuses(spark):
    cases = {
        ("2024-01-01", " 1.5 "): ("ok", 1.5),
        ("2024-01-01", "\t-2\t"): ("ok", -2.0),
        ("2024-01-01", "1e3"): ("ok", 1000.0),
        ("2024-01-01", ""): ("missing", None),
        ("2024-01-01", None): ("missing", None),
        ("2024-01-01", "NaN"): ("missing", None),
        ("2024-01-01", "nan"): ("missing", None),
        ("2024-01-01", "n/a"): ("bad_value", None),
        ("2024-01-01", "#N/A"): ("bad_value", None),
        ("2024-01-01", "4,25"): ("bad_value", None),
        ("2024-01-01", "1.2.3"): ("bad_value", None),
        ("2024-01-01", "--"): ("bad_value", None),
        ("2024-01-01", "."): ("bad_value", None),
        ("2024-02-30", "1"): ("bad_date", 1.0),
        ("2024-13-01", "1"): ("bad_date", 1.0),
        ("05/01/2024", "1"): ("bad_date", 1.0),
        ("", "x"): ("bad_date", None),
        (None, "1"): ("bad_date", 1.0),
    }
    df = landed(spark, [("S", d, v) for d, v in cases])
    got = parse_landed_rows(df).collect()
    for (d, v), row in zip(cases, got):
        assert (row.status, row.value) == cases[(d, v)], (d, v)


def _feed(spark):
    rows = [("A", "2024-01-01", "1.0"), ("A", "2024-02-01", ""), ("A", "2019-01-01", "2.0")]
    rows += [("B", "2024-01-01", "1.0"), ("B", "2024-02-01", "n/a")]
    rows += [("Z", "2024-01-01", "3.0")]
    return landed(spark, rows)


def _config(spark):
    return config(
        spark,
        [config_row("A"), config_row("A"), config_row("B"), config_row("C"),
         ("D", "D", "GROWTH", None, "HIGHER_IS_RISKIER", True, None),
         config_row("Z", active=False)],
    )


def test_judgement_per_config_row(spark):
    got = sorted(
        (r.indicator_id, r.status, r.n_fetched, r.n_kept)
        for r in series_judgement(_feed(spark), _config(spark), AS_OF).collect()
    )
    assert got == [
        ("A", "ok", 2, 1), ("A", "ok", 2, 1), ("B", "malformed", 0, 0),
        ("C", "missing", 0, 0), ("D", "missing", 0, 0),
    ]


def test_failed_series_rows(spark):
    got = sorted(
        (r.indicator_id, r.value, r.reason)
        for r in failed_series_rows(_feed(spark), _config(spark)).collect()
    )
    assert got == [("B", "1.0", "ok"), ("B", "n/a", "bad_value")]


def test_landed_rows_are_not_sorted_to_find_their_series(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for series too many to send everywhere
    try:
        failed_series_rows(_feed(spark), _config(spark)).explain()
        plan = capsys.readouterr().out
        assert "ShuffledHashJoin" in plan and plan.count("SortMergeJoin") == 1  # of the config with the counts
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookback_is_inclusive(spark):
    df = landed(
        spark,
        [("S", "1996-08-15", "1"), ("S", "1996-08-16", "1"), ("S", "2001-08-15", "1"),
         ("S", "2001-08-16", "1")],
    )
    got = sorted(r.observation_date for r in ingest_lookback(parse_landed_rows(df), dt.date(2001, 8, 15)).collect())
    assert got == [dt.date(1996, 8, 16), dt.date(2001, 8, 15)]


def test_loader_replaces_keeps_or_empties(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="loader-"))
    old = observations(spark, [("OLD", month(2020, 1), 1.0)])

    first = ingest_landed_series(store, _feed(spark), _config(spark), old, AS_OF, RUN_TS)
    assert first.replaced
    assert sorted((r.indicator_id, r.value) for r in first.raw.collect()) == [("A", 1.0), ("A", 1.0)]
    assert {r.source for r in first.raw.collect()} == {"FRED_API"}

    broken = landed(spark, [("A", "2024-01-01", "abc"), ("B", "bad", "1")])
    second = ingest_landed_series(store, broken, _config(spark), old, AS_OF, RUN_TS)
    assert not second.replaced
    assert second.raw.count() == 2

    empty = landed(spark, [("A", "2024-01-01", "NaN"), ("B", "2024-01-01", "NaN")])
    third = ingest_landed_series(store, empty, _config(spark), old, AS_OF, RUN_TS)
    assert third.replaced
    assert third.raw.count() == 0
    assert store.read("raw", "fred_indicators").count() == 0
