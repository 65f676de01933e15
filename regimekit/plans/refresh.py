"""Monthly end-to-end refresh, restartable after a stop.

A run is identified by its run date and run timestamp. Every table a run
stores carries that run key in its version token, so a restarted run with the
same parameters finds what the stopped attempt completed and redoes only the
rest: the raw table is replaced at most once, and each stored table becomes
visible only when complete.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from regimekit.operators.decisions import regime_decisions_sql
from regimekit.plans.loader import INGEST_LANDED_SERIES_SQL, LoadResult, ingest_landed_series
from regimekit.plans.models import QUALITY, publish_quality_report, rebuild_models, release_layers
from regimekit.rules import DEFAULT_RULES, Rules
from regimekit.sinks.store import TableStore
from regimekit.timeutil import run_timestamp

STEPS = ("ingest", "models", "quality")

# DuckDB SQL stating the expected results (raw tables as views under their names): the
# decisions of a refresh are those computed over the raw table after its load.
MONTHLY_REFRESH_SQL = f"""
WITH refreshed_raw AS ({INGEST_LANDED_SERIES_SQL})
{regime_decisions_sql("refreshed_raw")}
"""

# The newest decisions after a load and a rebuild on one warehouse.
REFRESH_IN_STEPS_SQL = f"""
SELECT month, regime, confidence, rationale FROM ({MONTHLY_REFRESH_SQL}) AS decided
ORDER BY month DESC LIMIT 3
"""


def run_key(as_of: dt.date, run_ts: dt.datetime) -> str:
    """Key of a run, carried by every version it stores."""
    stamp = run_timestamp(run_ts).strftime("%Y%m%dT%H%M%S%f")
    return f"run{as_of:%Y%m%d}x{stamp}"


@dataclass
class RefreshResult:
    """Outcome of a refresh: the load, the published layers and the report."""
    load: LoadResult | None
    layers: dict[str, DataFrame]
    quality: DataFrame | None

    @property
    def decisions(self) -> DataFrame:
        return self.layers["decisions"]


def monthly_refresh(
    store: TableStore,
    landed: DataFrame,
    config: DataFrame,
    fallback_raw: DataFrame,
    raw_prices: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    rules: Rules = DEFAULT_RULES,
    until: str = "quality",
) -> RefreshResult:
    """Ingest, rebuild every layer, then run the data checks.

    ``until`` names the last step to run (``ingest``, ``models`` or
    ``quality``), for partial runs. Calling again with the same run parameters
    resumes a run that stopped: completed steps are read back, not redone. After
    a run that finished, the same parameters start a new one.
    """
    if until not in STEPS:
        raise ValueError(f"until must be one of {STEPS}")
    key, finished = run_key(as_of, run_ts), 0
    while store.run_version_path(*QUALITY, key) is not None:
        finished += 1
        key = f"{run_key(as_of, run_ts)}n{finished}"
    load = ingest_landed_series(
        store, landed, config, fallback_raw, as_of, run_ts, rules, run_key=key
    )
    if until == "ingest":
        return RefreshResult(load, {}, None)
    layers = rebuild_models(
        store, load.raw, config, raw_prices, as_of, run_ts, rules, run_key=key,
        cache_monthly=until == "quality",
    )
    if until == "models":
        return RefreshResult(load, layers, None)
    quality = publish_quality_report(store, layers, rules, run_key=key)
    release_layers(layers)
    return RefreshResult(load, layers, quality)
