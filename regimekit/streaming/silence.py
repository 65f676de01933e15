"""Alerts for series that stay silent much longer than usual, while observations stream in.

Each series keeps four numbers as state and a timer for the day on which its
silence becomes an alert. The clock is the load time of the stream, so a silent
series is noticed as soon as others load. Where nothing else may load, a row that
holds only ``loaded_at`` moves the clock on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from regimekit.functions.dates import utc_date
from regimekit.functions.text import normalise_id
from regimekit.operators.clean import CLEAN_INDICATORS_SQL
from regimekit.schemas import OBSERVATIONS
from regimekit.session import DEFAULT_AS_OF_SQL
from regimekit.streaming.jobs import _run_to_end, read_arrivals

# DuckDB SQL stating the expected alerts (raw tables as views under their names).

SILENT_SERIES_SQL = f"""
WITH days AS (
  SELECT DISTINCT indicator_id, (loaded_at AT TIME ZONE 'UTC')::DATE AS day FROM ({CLEAN_INDICATORS_SQL}) AS clean
  WHERE (loaded_at AT TIME ZONE 'UTC')::DATE <= {DEFAULT_AS_OF_SQL}
), counted AS (
  SELECT indicator_id, day, day - min(day) OVER w AS span, row_number() OVER w - 1 AS gaps,
         coalesce(lead(day) OVER w, {DEFAULT_AS_OF_SQL}) - day AS silence
  FROM days WINDOW w AS (PARTITION BY indicator_id ORDER BY day)
)
SELECT indicator_id, day AS last_loaded_on, span / gaps AS usual_days, day + (3 * span // gaps + 1)::INTEGER AS alerted_on
FROM counted WHERE gaps > 0 AND silence * gaps > 3 * span
"""

ALERT = "indicator_id string, last_loaded_on date, usual_days double, alerted_on date"
STATE = "first int, last int, days int, alerted boolean"
EPOCH = dt.date(1970, 1, 1)


def _distinct_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per series and day of each batch, so that a busy series shuffles little."""
    for batch in batches:
        if batch.num_rows:
            found = pa.Table.from_batches([batch]).group_by(["indicator_id", "day"]).aggregate([("loaded_at", "max")])
            yield from found.select(["indicator_id", "day", "loaded_at_max"]).rename_columns(batch.schema.names).combine_chunks().to_batches()


def _due(first: int, last: int, days: int, factor: Fraction) -> int:
    """The first day more than ``factor`` usual intervals after the last load day."""
    return last + (factor * (last - first)) // (days - 1) + 1


def silence_alerts(observations: DataFrame, as_of: dt.date, factor: float = 3) -> DataFrame:
    """A stream of alerts from a stream of raw observations in order of ``loaded_at``.

    A series' load days are the distinct UTC days, up to ``as_of``, on which usable
    observations of it were loaded. ``usual_days`` is the mean distance between them up
    to ``last_loaded_on``. ``alerted_on`` is the first day that is more than ``factor``
    times as far away, if no load day comes before it and it is not after ``as_of``.
    """
    until, times = (as_of - EPOCH).days, Fraction(factor)
    usable = F.col("observation_date").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
    day = F.unix_date(utc_date(F.col("loaded_at")))
    days = observations.where("loaded_at is not null").select(
        normalise_id(F.col("indicator_id")).alias("indicator_id"), F.when(usable, day).alias("day"), "loaded_at"
    )

    def watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last, count, alerted = state.get if state.exists else (None, None, 0, False)
        loaded = set() if state.hasTimedOut else {int(d) for part in parts for d in part["day"].dropna().unique()}
        found = []
        # The timer, or else each later load day, ends a silence that may be an alert.
        for now in [until] if state.hasTimedOut else sorted(d for d in loaded if d <= until):
            if last is not None and now <= last:
                continue
            if count > 1 and not alerted and (due := _due(first, last, count, times)) <= now:
                found.append((key[0], EPOCH + dt.timedelta(last), (last - first) / (count - 1), EPOCH + dt.timedelta(due)))
                alerted = True
            if not state.hasTimedOut:
                first, last, count, alerted = now if first is None else first, now, count + 1, False
        if count:
            state.update((first, last, count, alerted))
            if count > 1 and not alerted and (due := _due(first, last, count, times)) <= until:
                state.setTimeoutTimestamp(max(due * 86_400_000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(found, columns=["indicator_id", "last_loaded_on", "usual_days", "alerted_on"])

    return (
        days.mapInArrow(_distinct_days, days.schema).withWatermark("loaded_at", "0 seconds")
        .groupBy("indicator_id").applyInPandasWithState(watch, ALERT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )


def stream_silent_series(
    spark: SparkSession,
    arrivals: str,
    output: str,
    checkpoint: str,
    as_of: dt.date,
    factor: float = 3,
    files_per_batch: int = 1,
) -> DataFrame:
    """Write alerts to ``output`` as observation files arrive in order of their load times.

    A restart with the same checkpoint neither loses nor repeats an alert.
    """
    alerts = silence_alerts(read_arrivals(spark, arrivals, OBSERVATIONS, files_per_batch), as_of, factor)
    _run_to_end(alerts.writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.schema(alerts.schema).parquet(output)
