"""Transform run: raw tables to bronze and silver views, gold and decision tables.

One run date and one run timestamp serve every layer, so the views and the
stored tables agree on cutoffs and stamps. Gold is stored and read back
before decisions are computed from it: the decision step then reads a small
table instead of re-running the whole aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from regimekit.operators.clean import CLEAN_INDICATORS_VIEW, CLEAN_PRICES_VIEW, clean_indicators, clean_prices
from regimekit.operators.decisions import regime_decisions
from regimekit.operators.gold import regime_inputs
from regimekit.operators.quality import declared_checks, null_counts_from_profile, quality_report
from regimekit.operators.scoring import scored_signals
from regimekit.operators.signals import MONTHLY_SIGNALS_VIEW, monthly_profile, monthly_signals, signals_from_monthly
from regimekit.rules import DEFAULT_RULES, Rules
from regimekit.sinks.store import TableStore, publish_view

LAYERS = ("raw", "bronze", "silver", "gold", "decisions")
GOLD = ("gold", "fct_regime_inputs")
DECISIONS = ("decisions", "decision_monthly_regime")
QUALITY = ("audit", "quality_report")


def _stored_or_published(
    store: TableStore, df_factory, layer: str, name: str, run_key: str | None
) -> DataFrame:
    if run_key is not None:
        path = store.run_version_path(layer, name, run_key)
        if path is not None:
            # The stopped attempt may have ended between write and registration.
            store.register(layer, name, path)
            return store.spark.read.parquet(path)
    return store.publish(df_factory(), layer, name, run_key)


def define_layer_views(store: TableStore, observations: str, prices: str, as_of: dt.date) -> None:
    """Define the bronze and silver models as catalog views, each in its own layer.

    ``observations`` and ``prices`` name the raw tables in SQL. The views store
    nothing and show whatever these tables hold when they are read.
    """
    store.define_view("bronze", "stg_fred_indicators", CLEAN_INDICATORS_VIEW.format(raw=observations))
    store.define_view("bronze", "stg_market_prices", CLEAN_PRICES_VIEW.format(raw=prices))
    store.define_view(
        "silver", "int_macro_signals", MONTHLY_SIGNALS_VIEW.format(bronze="bronze.stg_fred_indicators", as_of=as_of)
    )


def rebuild_models(
    store: TableStore,
    raw_observations: DataFrame,
    config: DataFrame,
    raw_prices: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    rules: Rules = DEFAULT_RULES,
    run_key: str | None = None,
    cache_monthly: bool = False,
) -> dict[str, DataFrame]:
    """Publish every layer and return them; ``decisions`` is the result.

    With ``run_key``, stored tables this run already completed are reused.
    ``cache_monthly`` keeps the monthly profile (one row per series and
    month, with row counts) cached for later steps of the same run: silver is
    derived from it, and the bronze data checks are answered from its counts,
    so the raw table is scanned once. Release it with ``release_layers``.
    """
    for layer in LAYERS:
        store.ensure_layer(layer)
    bronze = publish_view(clean_indicators(raw_observations), "bronze", "stg_fred_indicators")
    prices = publish_view(clean_prices(raw_prices), "bronze", "stg_market_prices")
    layers: dict[str, DataFrame] = {}
    if cache_monthly:
        profile = monthly_profile(bronze, rules).persist(StorageLevel.MEMORY_AND_DISK)
        layers["bronze_profile"] = profile
        means = profile.select("indicator_id", "month", "current_value")
        signals = signals_from_monthly(means, as_of, rules)
    else:
        signals = monthly_signals(bronze, as_of, rules)
    silver = publish_view(signals, "silver", "int_macro_signals")
    gold = _stored_or_published(
        store,
        lambda: regime_inputs(scored_signals(silver, config, rules), run_ts, rules),
        *GOLD,
        run_key,
    )
    decisions = _stored_or_published(
        store,
        lambda: regime_decisions(gold, as_of, run_ts, rules),
        *DECISIONS,
        run_key,
    )
    layers.update(
        bronze=bronze, bronze_prices=prices, silver=silver, gold=gold, decisions=decisions
    )
    return layers


def release_layers(layers: dict[str, DataFrame]) -> None:
    """Drop cached layers; their views then evaluate their plans again."""
    for df in layers.values():
        if df.is_cached:
            df.unpersist()


def publish_quality_report(
    store: TableStore,
    layers: dict[str, DataFrame],
    rules: Rules = DEFAULT_RULES,
    run_key: str | None = None,
) -> DataFrame:
    """Run the declared checks over the published layers and store the report.

    With a cached monthly profile among the layers, the bronze NULL checks
    come from its counts rather than another scan of the raw table. The
    report informs; it never blocks publication.
    """
    null_counts = {}
    if "bronze_profile" in layers:
        null_counts["bronze"] = null_counts_from_profile(layers["bronze_profile"])
    return _stored_or_published(
        store,
        lambda: quality_report(layers, declared_checks(rules), null_counts),
        *QUALITY,
        run_key,
    )
