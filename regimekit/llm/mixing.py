"""Mix sources to target weights by Poisson replication.

A document of a source that should appear ``rate`` times on average is copied
as often as a Poisson variable with that mean says. The variable is read off
the inverse distribution at a number hashed from the seed and the document, so
a rerun, a retried task or another partitioning draws the same copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from regimekit.llm.storage import stored

BALANCE = 0.7


def source_rates(
    documents: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, balance: float = BALANCE
) -> DataFrame:
    """``source, rate``: mean copies per document that give each source its share of characters.

    ``weights`` are relative shares by source; a source that is not named gets
    none. Without weights, a source's share is its own size to the power of
    ``balance``: below 1 this raises small sources and lowers large ones. The
    mix holds ``epochs`` times the characters of the input. A null source is a
    source of its own, named ''.
    """
    sizes = documents.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        # One more than its characters, so that empty texts can be drawn too.
        F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + 1).cast("double").alias("size")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(balance)))
    else:
        if min(weights.values(), default=0) < 0:
            raise ValueError("weights must not be negative")
        given = documents.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "source string, weight double"
        )
        weighted = sizes.join(given, "source", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    weighted = stored(weighted, "weights")
    total = weighted.agg(
        F.sum("size").alias("all_sizes"),
        F.sum(F.when(F.col("weight") > 0, F.col("weight"))).alias("all_weights"),
    )
    return weighted.join(F.broadcast(total)).select(  # one row
        "source",
        F.coalesce(epochs * F.col("all_sizes") * F.col("weight") / F.col("all_weights") / F.col("size"), F.lit(0.0))
        .alias("rate"),
    )


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_steps(rates: pd.Series) -> pd.Series:
    """For each mean, the cumulative Poisson probabilities of 0, 1, 2, ... up to certainty."""

    def steps(rate: float) -> np.ndarray:
        if rate <= 0:
            return np.array([1.0])
        k = np.arange(int(rate + 12 * np.sqrt(rate) + 30))
        logs = k * np.log(rate) - rate - np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
        return np.minimum(np.cumsum(np.exp(logs)), 1.0)

    return rates.map(steps)


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    epochs: float = 1.0,
    balance: float = BALANCE,
    seed: int = 17,
) -> DataFrame:
    """The mixed, globally shuffled documents: all input columns, ``copy`` and ``mix_key``.

    ``copy`` counts a document's copies from 1. Rows come in random order: they
    are dealt to partitions by ``mix_key``, a hash of seed, doc_id and copy, and
    sorted by it within each. Rows that repeat a doc_id draw the same number; those
    without one draw by their text. A
    missing text, an empty table or a source without weight are no error; input
    columns named ``copy`` or ``mix_key`` are replaced.
    """
    documents = documents.drop("copy", "mix_key")
    rates = stored(
        source_rates(documents, weights, epochs, balance).select(
            F.col("source").alias("_source"), poisson_steps("rate").alias("_steps")
        ),
        "rates",
    )
    # Hashes pass over nulls, so the text counts only where there is no id.
    identity = ["doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))]
    # 53 hashed bits make an even number in [0, 1).
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(2**53))
    copies = F.size(F.filter("_steps", lambda step: step <= F.col("_drawn")))
    return (
        documents.withColumn("_source", F.coalesce("source", F.lit("")))
        .join(rates, "_source")
        .withColumn("_drawn", drawn)
        .withColumn("_copies", copies)
        .filter("_copies > 0")
        .select(*documents.columns, F.explode(F.expr("sequence(1, _copies)")).alias("copy"))
        .withColumn("mix_key", F.xxhash64(F.lit(seed + 1), *identity, "copy"))
        .repartition("mix_key")
        .sortWithinPartitions("mix_key")
    )
