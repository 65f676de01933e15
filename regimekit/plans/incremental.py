"""Monthly refresh that redoes only what a load or the new date touches.

Observations, monthly means, gold and decisions are kept in monthly parts
(``regimekit.sinks.parts``). A load rewrites the parts of the months that it has
rows for. From there on each step compares its result with what is stored and
passes on only what differs: changed means lead to the months whose yearly change
rests on them, and changed gold months to their decisions. Reloading the same
batch changes nothing. All tables switch to their new parts in one step at the
end, so a refresh that fails on the way leaves them all as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions.text import normalise_id
from regimekit.operators.clean import clean_indicators
from regimekit.operators.decisions import regime_decisions
from regimekit.operators.gold import regime_inputs
from regimekit.operators.ingest import drop_missing_values, parse_landed_rows, series_judgement, tag_rows
from regimekit.operators.scoring import scored_signals
from regimekit.operators.signals import monthly_mean, signals_from_monthly
from regimekit.plans.loader import merged
from regimekit.rules import DEFAULT_RULES, Rules
from regimekit.schemas import INDICATOR_CONFIG, MONTHLY_MEANS, OBSERVATIONS
from regimekit.sinks.parts import NO_MONTH, PartedTables, part_name
from regimekit.timeutil import months_before

RAW, CONFIG, MEANS, GOLD, DECISIONS = "observations", "indicator_config", "monthly_mean", "regime_inputs", "regime_decisions"


def _months(rows: DataFrame) -> set[str]:
    """Part names of the distinct months of ``rows``; no more than the calendar has."""
    return {part_name(row.month) for row in rows.select("month").distinct().collect()}


def _load(tables: PartedTables, arrived: DataFrame, rules: Rules) -> DataFrame:
    """Merge rows into the observations, renew the means they touch; returns the means that changed.

    The result has ``indicator_id, month``, one row for each mean that is new or different.
    """
    month = F.trunc("observation_date", "month")
    keys = arrived.select(normalise_id(F.col("indicator_id")).alias("series"), month.alias("month")).distinct().persist()
    covers = _months(keys)
    stored = tables.months(RAW) & covers
    changed = tables.stage(RAW, merged(tables.read(RAW, OBSERVATIONS, covers), arrived), month, covers)
    rows = clean_indicators(tables.read(RAW, OBSERVATIONS, changed))
    before = tables.read(MEANS, MONTHLY_MEANS, changed)
    kept = before
    if stored:
        same = F.col("series").eqNullSafe(F.col("indicator_id"))
        rows = rows.join(keys, same & (F.col("month") == month), "left_semi")
        renewed = keys.withColumnRenamed("month", "renewed")
        kept = before.join(renewed, same & (F.col("renewed") == F.col("month")), "left_anti")
    tables.stage(MEANS, monthly_mean(rows, rules).unionByName(kept), F.col("month"), changed - {NO_MONTH})
    keys.unpersist()
    value, none = F.col("current_value"), F.lit(None).cast("double")
    both = before.select("indicator_id", "month", value.alias("old"), none.alias("new")).unionByName(
        tables.read(MEANS, MONTHLY_MEANS, changed).select("indicator_id", "month", none.alias("old"), value.alias("new"))
    )
    compared = both.groupBy("indicator_id", "month").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return compared.where(~F.col("old").eqNullSafe(F.col("new"))).select("indicator_id", "month")


def _resting_on(means: DataFrame, changed: DataFrame, rules: Rules) -> DataFrame:
    """``month`` of every mean that changed or has a changed one among those it is compared with."""
    reach = max(rows for _, rows in rules.lags)
    marks = changed.withColumn("changed", F.lit(1)).unionByName(means.select("indicator_id", "month", F.lit(0).alias("changed")))
    lately = Window.partitionBy("indicator_id").orderBy("month").rowsBetween(-reach, 0)
    return (
        marks.groupBy("indicator_id", "month").agg(F.max("changed").alias("changed"))
        .withColumn("touched", F.max("changed").over(lately)).where("touched = 1").select("month")
    )


def bring_up_to_date(
    tables: PartedTables,
    arrived: DataFrame,
    config: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge ``arrived`` observations and renew the stored decisions, which are returned.

    In empty tables this is the first full build. Afterwards all tables equal those
    of a full build for ``as_of``; months whose values stay keep their files and their
    earlier timestamps. A changed config renews all months.
    """
    changed = _load(tables, arrived, rules)
    means = tables.read(MEANS, MONTHLY_MEANS)
    first_signal, first_decision = months_before(as_of, rules.signal_months), months_before(as_of, rules.decision_months)
    wanted = {month for month in tables.months(MEANS) if month >= first_signal.isoformat()}
    no_month = F.lit(None).cast("date")
    if tables.stage(CONFIG, config, no_month, {NO_MONTH}):
        touched = wanted
    else:
        touched = wanted & (_months(_resting_on(means, changed, rules)) | (wanted - tables.months(GOLD)))
    signals = signals_from_monthly(means, as_of, rules).where(F.date_format("month", "yyyy-MM-dd").isin(sorted(touched)))
    gold = regime_inputs(scored_signals(signals, config, rules), run_ts, rules)
    stamps = tuple(name for name, kind in gold.dtypes if kind == "timestamp")
    renewed = tables.stage(GOLD, gold, F.col("month"), touched, ignoring=stamps)
    tables.drop_before(GOLD, first_signal)

    decided = regime_decisions(tables.read(GOLD, gold.schema, renewed), as_of, run_ts, rules)
    gone = tables.months(DECISIONS) - tables.months(GOLD)
    missing = {month for month in tables.months(GOLD) - tables.months(DECISIONS) if month >= first_decision.isoformat()}
    if missing - renewed:
        decided = regime_decisions(tables.read(GOLD, gold.schema, renewed | missing), as_of, run_ts, rules)
    tables.stage(DECISIONS, decided, F.col("month"), renewed | missing | gone, ignoring=("decision_timestamp",))
    tables.drop_before(DECISIONS, first_decision)
    tables.commit()
    return tables.read(DECISIONS, decided.schema)


def incremental_rebuild(
    tables: PartedTables,
    landed: DataFrame,
    config: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the landed feed into the stored observations and renew the decisions it touches.

    Only series judged ``ok`` on all their landed rows load, as in the full loader;
    days and series outside the batch keep their rows.
    """
    judged = series_judgement(landed, config, as_of, rules)
    batch = drop_missing_values(tag_rows(parse_landed_rows(landed), judged, as_of, run_ts, rules))
    return bring_up_to_date(tables, batch, config, as_of, run_ts, rules)
