"""Job entry points: each takes a SparkSession and the folder of raw tables.

``root`` holds one Parquet table per raw relation (``seed_indicators``,
``seed_tickers``, ``fred_indicators``, ``market_prices``,
``landed_observations``). Run parameters and the warehouse folder come from
the session (see ``regimekit.session``). Every job returns a lazy DataFrame;
jobs that store or publish do so before returning and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimekit.operators import clean as clean_ops
from regimekit.operators import config as config_ops
from regimekit.operators import decisions as decision_ops
from regimekit.operators import gold as gold_ops
from regimekit.operators import history as history_ops
from regimekit.operators import ingest as ingest_ops
from regimekit.operators import known as known_ops
from regimekit.operators import leading as leading_ops
from regimekit.operators import monitoring as monitoring_ops
from regimekit.operators import outlook as outlook_ops
from regimekit.operators import prices as price_ops
from regimekit.operators import quality as quality_ops
from regimekit.operators import scoring as scoring_ops
from regimekit.operators import seasonal as seasonal_ops
from regimekit.operators import signals as signal_ops
from regimekit.operators import unusual as unusual_ops
from regimekit.plans import loader, models, refresh, seed
from regimekit.rules import DEFAULT_RULES
from regimekit.session import run_parameters, warehouse_root
from regimekit.sinks.store import TableStore, new_token, publish_view
from regimekit.sources.raw import scan_raw, table_path


def store_for(spark: SparkSession, root: str, job: str) -> TableStore:
    """The warehouse of ``job`` over the inputs under ``root``."""
    return TableStore(spark, f"{warehouse_root(spark, root)}/{job}")


# ---------------------------------------------------------------- inputs


def _observations(spark, root):
    return scan_raw(spark, root, "fred_indicators")


def _config(spark, root):
    return scan_raw(spark, root, "seed_indicators")


def _tickers(spark, root):
    return scan_raw(spark, root, "seed_tickers")


def _prices(spark, root):
    return scan_raw(spark, root, "market_prices")


def _landed(spark, root):
    return scan_raw(spark, root, "landed_observations")


def _clean(spark, root):
    return clean_ops.clean_indicators(_observations(spark, root))


def _monthly(spark, root):
    return signal_ops.monthly_mean(_clean(spark, root))


def _signals(spark, root):
    as_of, _ = run_parameters(spark)
    return signal_ops.monthly_signals(_clean(spark, root), as_of)


def _scored(spark, root):
    return scoring_ops.scored_signals(_signals(spark, root), _config(spark, root))


def _gold(spark, root):
    _, run_ts = run_parameters(spark)
    return gold_ops.regime_inputs(_scored(spark, root), run_ts)


def _decisions(spark, root):
    as_of, run_ts = run_parameters(spark)
    return decision_ops.regime_decisions(_gold(spark, root), as_of, run_ts)


# ---------------------------------------------------------------- sources


def scan_raw_observations(spark: SparkSession, root: str) -> DataFrame:
    """The raw observation table with exactly its declared columns and types."""
    return _observations(spark, root)


def active_series(spark: SparkSession, root: str) -> DataFrame:
    """Indicator and provider ids of every active config row."""
    return ingest_ops.active_series(_config(spark, root))


def validate_indicator_config(spark: SparkSession, root: str) -> DataFrame:
    """Indicator config rows whose id exceeds the declared length."""
    return config_ops.validate_indicator_config(_config(spark, root))


def validate_ticker_config(spark: SparkSession, root: str) -> DataFrame:
    """Ticker config rows whose ticker exceeds the declared length."""
    return config_ops.validate_ticker_config(_tickers(spark, root))


def load_indicator_config(spark: SparkSession, root: str) -> DataFrame:
    """Seed job: store the indicator config as the raw config table.

    Fails, storing nothing, when any id exceeds the declared length.
    """
    store = store_for(spark, root, "load_seed_indicators")
    return seed.load_indicator_config(spark, store, table_path(root, "seed_indicators"))


def load_ticker_config(spark: SparkSession, root: str) -> DataFrame:
    """Seed job: store the ticker config as the raw ticker table.

    Fails, storing nothing, when any ticker exceeds the declared length.
    """
    store = store_for(spark, root, "load_seed_tickers")
    return seed.load_ticker_config(spark, store, table_path(root, "seed_tickers"))


# ---------------------------------------------------------------- bronze


def clean_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Bronze observations, published as the bronze view."""
    return publish_view(_clean(spark, root), "bronze", "stg_fred_indicators")


def quarantined_observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw observation rows that cleaning drops, with the reason."""
    return clean_ops.quarantined_observations(_observations(spark, root))


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Bronze prices, published as the bronze price view."""
    return publish_view(clean_ops.clean_prices(_prices(spark, root)), "bronze", "stg_market_prices")


def quarantined_prices(spark: SparkSession, root: str) -> DataFrame:
    """Raw price rows that price cleaning drops, with the reason."""
    return clean_ops.quarantined_prices(_prices(spark, root))


def publish_bronze_view(spark: SparkSession, root: str) -> DataFrame:
    """Define the bronze observations as view ``bronze.stg_fred_indicators`` and read it back."""
    _observations(spark, root)  # fails if a file has columns of other types
    raw = f"parquet.`{table_path(root, 'fred_indicators')}`"
    store = store_for(spark, root, "publish_view")
    return store.define_view("bronze", "stg_fred_indicators", clean_ops.CLEAN_INDICATORS_VIEW.format(raw=raw))


def approx_indicator_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month, an approximate count of distinct reporting series."""
    return gold_ops.approx_indicator_coverage(_clean(spark, root))


# ---------------------------------------------------------------- silver


def monthly_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each series' calendar-month mean over all its clean values."""
    return _monthly(spark, root)


def drop_null_months(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means without NULL months."""
    return signal_ops.drop_null_months(_monthly(spark, root))


def lagged_values(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means with the values 1, 3 and 12 rows earlier."""
    return signal_ops.lagged_values(_monthly(spark, root))


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means with their three-row trailing mean."""
    return signal_ops.rolling_mean(_monthly(spark, root))


def percent_changes(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month, three-row and yearly changes of the monthly means."""
    return signal_ops.percent_changes(signal_ops.lagged_values(_monthly(spark, root)))


def retain_signal_months(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means of the retained signal months."""
    as_of, _ = run_parameters(spark)
    return signal_ops.retain_signal_months(_monthly(spark, root), as_of)


def monthly_signals(spark: SparkSession, root: str) -> DataFrame:
    """The silver model, published as the silver view."""
    return publish_view(_signals(spark, root), "silver", "int_macro_signals")


def signals_ordered(spark: SparkSession, root: str) -> DataFrame:
    """The silver model sorted by series, then month."""
    return signal_ops.signals_ordered(_signals(spark, root))


# ---------------------------------------------------------------- scoring


def enrich_with_config(spark: SparkSession, root: str) -> DataFrame:
    """Signals with category and polarity of every matching active config row."""
    return scoring_ops.enrich_with_config(_signals(spark, root), _config(spark, root))


def risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched signal's risk score."""
    return scoring_ops.risk_scores(
        scoring_ops.enrich_with_config(_signals(spark, root), _config(spark, root))
    )


def scored_signals(spark: SparkSession, root: str) -> DataFrame:
    """The gold model's row-level input."""
    return _scored(spark, root)


def unscored_series(spark: SparkSession, root: str) -> DataFrame:
    """Series with signals that no active config row matches."""
    return scoring_ops.unscored_series(_signals(spark, root), _config(spark, root))


# ---------------------------------------------------------------- gold


def indicator_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the exact count of distinct scored series."""
    return gold_ops.indicator_coverage(_scored(spark, root))


def composite_score(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the mean risk score."""
    return gold_ops.composite_score(_scored(spark, root))


def category_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the mean risk score per pivoted category."""
    return gold_ops.category_scores(_scored(spark, root))


def headline_values(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the three headline readings."""
    return gold_ops.headline_values(_scored(spark, root))


def rounded_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the composite, category scores and readings rounded."""
    measures = gold_ops.monthly_measures(_scored(spark, root))
    columns = gold_ops.metric_columns()
    return gold_ops.rounded_metrics(measures, columns).select("month", *columns)


def regime_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The gold table, stored and read back."""
    store = store_for(spark, root, "regime_inputs")
    return store.publish(_gold(spark, root), *models.GOLD)


# ---------------------------------------------------------------- decisions


def retain_decision_months(spark: SparkSession, root: str) -> DataFrame:
    """Gold months inside the decision retention (month, score, count)."""
    as_of, _ = run_parameters(spark)
    return decision_ops.retain_decision_months(_gold(spark, root), as_of).select(
        "month", "avg_risk_score", "indicator_count"
    )


def classify_regime(spark: SparkSession, root: str) -> DataFrame:
    """Each gold month's regime label."""
    return decision_ops.classify_regime(_gold(spark, root))


def classify_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Each gold month's confidence label."""
    return decision_ops.classify_confidence(_gold(spark, root))


def decision_rationale(spark: SparkSession, root: str) -> DataFrame:
    """Each gold month's readable rationale."""
    return decision_ops.decision_rationale(_gold(spark, root))


def audit_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Each gold month stamped with the run timestamp."""
    _, run_ts = run_parameters(spark)
    return gold_ops.audit_stamps(
        _gold(spark, root).select("month"), "decision_timestamp", run_ts
    )


def decision_columns(spark: SparkSession, root: str) -> DataFrame:
    """The gold values the decision table keeps."""
    return decision_ops.decision_columns(_gold(spark, root))


def regime_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: stores gold, then the decision table, and returns the decisions."""
    as_of, run_ts = run_parameters(spark)
    store = store_for(spark, root, "regime_decisions")
    gold = store.publish(_gold(spark, root), *models.GOLD)
    decided = decision_ops.regime_decisions(gold, as_of, run_ts)
    return store.publish(decided, *models.DECISIONS)


def newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Decisions, newest month first."""
    return decision_ops.newest_first(_decisions(spark, root))


def latest_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Month, regime, confidence and rationale of the three newest months."""
    return decision_ops.latest_decisions(_decisions(spark, root), 3)


def publish_decision_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the decisions as ``decisions.decision_monthly_regime`` and read them back."""
    store = store_for(spark, root, "publish_table")
    return store.publish(_decisions(spark, root), *models.DECISIONS)


def regime_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Decided months whose regime changed from the previous month's."""
    return monitoring_ops.regime_transitions(_decisions(spark, root))


def series_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per active series: latest observation, latest load and days behind the run date."""
    as_of, _ = run_parameters(spark)
    return monitoring_ops.series_freshness(_clean(spark, root), _config(spark, root), as_of)


def price_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per active ticker and month: closing price and return on the month before."""
    return price_ops.price_returns(clean_ops.clean_prices(_prices(spark, root)), _tickers(spark, root))


def prices_with_known_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Every clean price beside the newest headline readings loaded before its day."""
    return known_ops.prices_with_known_indicators(clean_ops.clean_prices(_prices(spark, root)), _clean(spark, root))


def outlier_observations(spark: SparkSession, root: str) -> DataFrame:
    """Clean observations far outside the usual range of their series."""
    return unusual_ops.outlier_observations(_clean(spark, root))


def seasonally_adjusted(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means without the pattern that returns every calendar year."""
    return seasonal_ops.seasonally_adjusted(_monthly(spark, root))


def similar_periods(spark: SparkSession, root: str) -> DataFrame:
    """How far every earlier twelve-month period lies from the latest one."""
    as_of, _ = run_parameters(spark)
    return outlook_ops.similar_periods(_monthly(spark, root), _config(spark, root), as_of)


def late_month_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Last month's mean estimated for every series that has not reported it."""
    as_of, _ = run_parameters(spark)
    return outlook_ops.late_month_estimates(_clean(spark, root), as_of)


def observation_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Observations whose published value was changed later, and by how much."""
    return monitoring_ops.observation_revisions(_clean(spark, root))


def leading_series(spark: SparkSession, root: str) -> DataFrame:
    """For every series that another one leads, the strongest leader and how many months ahead it is."""
    store = store_for(spark, root, "leading_series")
    ranks = store.publish(leading_ops.movement_ranks(_monthly(spark, root)), "silver", "movement_ranks", register=False)
    return leading_ops.leading_series(ranks)


def common_factors(spark: SparkSession, root: str) -> DataFrame:
    """The three movements that most series share, month by month."""
    as_of, _ = run_parameters(spark)
    return outlook_ops.common_factors(_monthly(spark, root), as_of)


def point_in_time_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Every past monthly decision as its own run saw it, beside what today's data gives."""
    as_of, _ = run_parameters(spark)
    return history_ops.point_in_time_decisions(_clean(spark, root), _config(spark, root), as_of)


def regime_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per regime and asset class: returns in the month after each point-in-time decision."""
    return history_ops.regime_backtest(
        point_in_time_decisions(spark, root), price_returns(spark, root), _tickers(spark, root)
    )


def decision_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per decided month and scored series: its share in the score, loads and sources."""
    as_of, _ = run_parameters(spark)
    return history_ops.decision_lineage(_clean(spark, root), _config(spark, root), as_of)


# ---------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows whose indicator_id is NULL."""
    return quality_ops.check_not_null(_clean(spark, root), "indicator_id")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Indicator ids held by more than one config row."""
    return quality_ops.check_unique(_config(spark, root), "indicator_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Config polarities outside the two known labels."""
    return quality_ops.check_accepted_values(
        _config(spark, root),
        "interpretation",
        (DEFAULT_RULES.higher_is_riskier, DEFAULT_RULES.lower_is_riskier),
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the layers, run the twelve declared checks and store the report."""
    as_of, run_ts = run_parameters(spark)
    store = store_for(spark, root, "quality_report")
    layers = models.rebuild_models(
        store, _observations(spark, root), _config(spark, root), _prices(spark, root),
        as_of, run_ts, cache_monthly=True,
    )
    report = models.publish_quality_report(store, layers)
    models.release_layers(layers)
    return report


# ---------------------------------------------------------------- ingest


def parse_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed typed row by row with a status."""
    return ingest_ops.parse_landed_rows(_landed(spark, root))


def ingest_isolate_failures(spark: SparkSession, root: str) -> DataFrame:
    """Status of every active config row's series."""
    return ingest_ops.ingest_isolate_failures(_landed(spark, root), _config(spark, root))


def failed_series_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows of malformed series with a reason per row."""
    return ingest_ops.failed_series_rows(_landed(spark, root), _config(spark, root))


def ingest_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Parsed landed rows inside the lookback window."""
    as_of, _ = run_parameters(spark)
    landed = ingest_ops.landed_in_lookback(_landed(spark, root), as_of)
    return ingest_ops.ingest_lookback(ingest_ops.parse_landed_rows(landed), as_of)


def tag_observations(spark: SparkSession, root: str) -> DataFrame:
    """Lookback rows of ok series shaped as raw observations."""
    as_of, run_ts = run_parameters(spark)
    return ingest_ops.tag_observations(_landed(spark, root), _config(spark, root), as_of, run_ts)


def drop_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """The tagged rows with a usable value: the load batch."""
    as_of, run_ts = run_parameters(spark)
    return ingest_ops.ingest_batch(_landed(spark, root), _config(spark, root), as_of, run_ts)


def union_series(spark: SparkSession, root: str) -> DataFrame:
    """The load batch as the multiset union of two fetches: market series, then all others.

    Market series are those of the rates and credit categories; either group can
    be fetched on its own.
    """
    as_of, run_ts = run_parameters(spark)
    config = _config(spark, root)
    market = F.coalesce(F.col("category").isin("RATES", "CREDIT"), F.lit(False))
    frames = [
        ingest_ops.ingest_batch(_landed(spark, root), config.where(group), as_of, run_ts)
        for group in (market, ~market)
    ]
    return ingest_ops.union_series(frames)


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per active config row: status, rows fetched and rows kept; stored as a table."""
    as_of, _ = run_parameters(spark)
    store = store_for(spark, root, "ingest_report")
    report = ingest_ops.ingest_report(_landed(spark, root), _config(spark, root), as_of)
    return store.publish(report, loader.AUDIT_LAYER, loader.REPORT_TABLE)


def ingest_landed_series(spark: SparkSession, root: str) -> DataFrame:
    """Loader job: replace the raw table from the landed feed; return the raw table."""
    as_of, run_ts = run_parameters(spark)
    store = store_for(spark, root, "ingest_landed_series")
    result = loader.ingest_landed_series(
        store, _landed(spark, root), _config(spark, root), _observations(spark, root),
        as_of, run_ts,
    )
    return result.raw


def full_refresh_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw table with the load batch; one row (replaced, rows_after)."""
    as_of, run_ts = run_parameters(spark)
    store = store_for(spark, root, "full_refresh_load")
    result = loader.ingest_landed_series(
        store, _landed(spark, root), _config(spark, root), _observations(spark, root),
        as_of, run_ts,
    )
    rows_after = result.raw.count()
    return spark.createDataFrame(
        [(result.replaced, rows_after)], "replaced boolean, rows_after bigint"
    )


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed batch into the raw table; series and days outside it keep their rows."""
    as_of, run_ts = run_parameters(spark)
    store = store_for(spark, root, f"incremental_load-{new_token()}")  # the given raw table, not an earlier result
    return loader.ingest_landed_series(
        store, _landed(spark, root), _config(spark, root), _observations(spark, root),
        as_of, run_ts, merge=True,
    ).raw


# ---------------------------------------------------------------- steps on one warehouse


def _define_views(spark, root, store):
    """Catalog views of bronze and silver over the raw table as it is stored now."""
    as_of, _ = run_parameters(spark)
    raw = store.current_path(loader.RAW_LAYER, loader.RAW_TABLE) or table_path(root, "fred_indicators")
    models.define_layer_views(store, f"parquet.`{raw}`", f"parquet.`{table_path(root, 'market_prices')}`", as_of)


def _load_step(spark, root, store):
    as_of, run_ts = run_parameters(spark)
    return loader.ingest_landed_series(
        store, _landed(spark, root), _config(spark, root), _observations(spark, root), as_of, run_ts
    ).report


def _rebuild_step(spark, root, store):
    as_of, run_ts = run_parameters(spark)
    raw = loader.current_raw(store, _observations(spark, root))
    decided = models.rebuild_models(
        store, raw, _config(spark, root), _prices(spark, root), as_of, run_ts
    )["decisions"]
    _define_views(spark, root, store)
    return decided


def _read_step(store):
    decided = store.read(*models.DECISIONS)
    if decided is None:
        raise LookupError("no decisions are stored yet: rebuild the models first")
    return decision_ops.latest_decisions(decided, 3)


def load_feed(spark: SparkSession, root: str) -> DataFrame:
    """First step on the shared warehouse: load the feed; returns the ingest report."""
    return _load_step(spark, root, store_for(spark, root, "shared"))


def rebuild_from_store(spark: SparkSession, root: str) -> DataFrame:
    """Second step: rebuild all layers from the shared warehouse's raw table."""
    return _rebuild_step(spark, root, store_for(spark, root, "shared"))


def stored_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Third step: the three newest decisions stored in the shared warehouse."""
    return _read_step(store_for(spark, root, "shared"))


def refresh_in_steps(spark: SparkSession, root: str) -> DataFrame:
    """All three steps, one after another, on a new warehouse of their own."""
    store = store_for(spark, root, f"steps-{new_token()}")
    _load_step(spark, root, store)
    _rebuild_step(spark, root, store)
    return _read_step(store)


# ---------------------------------------------------------------- pipelines


def rebuild_models(spark: SparkSession, root: str) -> DataFrame:
    """Transform run over the raw tables; returns the stored decisions."""
    as_of, run_ts = run_parameters(spark)
    store = store_for(spark, root, "rebuild_models")
    layers = models.rebuild_models(
        store, _observations(spark, root), _config(spark, root), _prices(spark, root),
        as_of, run_ts,
    )
    _define_views(spark, root, store)
    return layers["decisions"]


def monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, rebuild, check; returns the decisions of this run.

    After a stop, the same call finishes the run and redoes only steps not yet completed.
    """
    as_of, run_ts = run_parameters(spark)
    store = store_for(spark, root, "monthly_refresh")
    decided = refresh.monthly_refresh(
        store, _landed(spark, root), _config(spark, root), _observations(spark, root),
        _prices(spark, root), as_of, run_ts,
    ).decisions
    _define_views(spark, root, store)
    return decided
