"""A refresh in parts gives what a full build gives, and leaves the rest alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regimekit.operators import clean, decisions, gold, scoring, signals
from regimekit.plans.incremental import DECISIONS, GOLD, MEANS, RAW, bring_up_to_date, incremental_rebuild
from regimekit.plans.loader import ingest_landed_series
from regimekit.sinks import parts
from regimekit.sinks.parts import PartedTables
from regimekit.sinks.store import TableStore
from regimekit.sources.raw import scan_raw
from tests.builders import config, config_row, observations
from tests.compare import diff_rows
from tests.conftest import data_dir

AS_OF, BEFORE = dt.date(2026, 12, 15), dt.date(2026, 11, 15)
RUN_TS = dt.datetime(2026, 12, 15, 6, tzinfo=dt.timezone.utc)
RUN_BEFORE = dt.datetime(2026, 11, 15, 6, tzinfo=dt.timezone.utc)


def _full(raw, rows, as_of, run_ts):
    silver = signals.monthly_signals(clean.clean_indicators(raw), as_of)
    inputs = gold.regime_inputs(scoring.scored_signals(silver, rows), run_ts)
    return inputs, decisions.regime_decisions(inputs, as_of, run_ts)


def _without_stamp(df):
    return df.select([name for name, kind in df.dtypes if kind != "timestamp"]).collect()


def _tables(spark, tmp_path):
    return PartedTables(TableStore(spark, str(tmp_path / "warehouse")))


@pytest.mark.parametrize("scale", ["odd"])
def test_a_load_gives_what_a_full_build_gives(spark, tmp_path, scale):
    raw, landed, rows = (scan_raw(spark, data_dir(scale), name) for name in ("fred_indicators", "landed_observations", "seed_indicators"))
    tables = _tables(spark, tmp_path)
    built = bring_up_to_date(tables, raw, rows, BEFORE, RUN_BEFORE)
    assert diff_rows(built.collect(), _full(raw, rows, BEFORE, RUN_BEFORE)[1].collect()) == []
    got = incremental_rebuild(tables, landed, rows, AS_OF, RUN_TS)
    merged = ingest_landed_series(TableStore(spark, str(tmp_path / "full")), landed, rows, raw, AS_OF, RUN_TS, merge=True).raw
    inputs, decided = _full(merged, rows, AS_OF, RUN_TS)
    assert diff_rows(_without_stamp(got), _without_stamp(decided)) == []
    assert diff_rows(_without_stamp(tables.read(GOLD, inputs.schema)), _without_stamp(inputs)) == []
    stored = dict(tables.parts)
    incremental_rebuild(PartedTables(tables.store), landed, rows, AS_OF, RUN_TS)  # the same batch again
    assert PartedTables(tables.store).parts == stored


def _history(spark, values, series="UNRATE"):
    return observations(spark, [(series, dt.date(2024 + m // 12, m % 12 + 1, 1), float(v)) for m, v in values.items()])


def test_only_what_a_value_reaches_is_rewritten(spark, tmp_path):
    rows = config(spark, [config_row("UNRATE"), config_row("OTHER")])
    values = {m: 100 + m for m in range(34)}
    tables = _tables(spark, tmp_path)
    raw = _history(spark, values).union(_history(spark, values, "OTHER"))
    bring_up_to_date(tables, raw, rows, BEFORE, RUN_BEFORE)
    before = dict(tables.parts)
    late = _history(spark, {15: 300.0}, " unrate ")  # April 2025, and with it the yearly change of April 2026
    got = bring_up_to_date(tables, late, rows, BEFORE, RUN_TS)
    changed = {key for key in before if tables.parts.get(key) != before[key]}
    assert {month for table, month in changed if table in (RAW, MEANS)} == {"2025-04-01"}
    assert {month for table, month in changed if table == DECISIONS} == {"2025-04-01", "2026-04-01"}
    stamps = {r.month.isoformat(): r.decision_timestamp for r in got.withColumn("decision_timestamp", F.unix_seconds("decision_timestamp")).collect()}
    assert {m for m, stamp in stamps.items() if stamp == int(RUN_TS.timestamp())} == {"2025-04-01", "2026-04-01"}
    # A changed config renews the scores, a later date lets old months go.
    bring_up_to_date(tables, late, config(spark, [config_row("UNRATE", polarity="LOWER_IS_RISKIER")]), dt.date(2027, 3, 2), RUN_TS)
    assert min(tables.months(GOLD)) == "2024-04-01" == min(tables.months(DECISIONS))
    assert tables.months(MEANS) == {month for table, month in before if table == MEANS}


def test_a_failed_write_leaves_all_tables(spark, tmp_path, monkeypatch):
    rows, tables = config(spark), _tables(spark, tmp_path)
    bring_up_to_date(tables, _history(spark, {m: 100 + m for m in range(30)}), rows, BEFORE, RUN_BEFORE)
    stored = dict(PartedTables(tables.store).parts)
    late = _history(spark, {20: 7.0})
    stage = PartedTables.stage

    def failing(self, table, *args, **kwargs):
        if table == DECISIONS:
            raise OSError("disk full")
        return stage(self, table, *args, **kwargs)

    monkeypatch.setattr(parts.PartedTables, "stage", failing)
    with pytest.raises(OSError):
        bring_up_to_date(PartedTables(tables.store), late, rows, BEFORE, RUN_TS)
    monkeypatch.undo()
    again = PartedTables(tables.store)
    assert again.parts == stored
    bring_up_to_date(again, late, rows, BEFORE, RUN_TS)  # the whole load takes effect now
    assert {month for (table, month), entry in again.parts.items() if table == MEANS and stored[table, month] != entry} == {"2025-09-01"}
