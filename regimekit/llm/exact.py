"""Exact duplicates by deterministic block naming, in built-in Spark functions only.

Every text is cut into blocks of a fixed size. The distinct blocks are sorted
and named with integers, so equal blocks and only they share a name. Adjacent
names are then named as pairs, again and again, until each text has a single
name: its identity. Two texts have the same identity exactly if they are equal.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimekit.llm.storage import stored

BLOCK_BYTES = 8192


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _named(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Distinct rows with an integer ``name`` each, in sorted order within a partition."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """``doc_id, text_sha256, n, pos, name`` for every block of every text."""
    count = F.greatest(F.ceil(F.length("data") / block_bytes), F.lit(1)).cast("int")
    blocks = (
        texts.withColumn("n", count)
        .select("doc_id", "text_sha256", "n", "data", F.explode(F.expr("sequence(0, n - 1)")).alias("pos"))
        .withColumn("block", F.substring("data", F.expr(f"pos * {block_bytes} + 1"), F.lit(block_bytes)))
        .drop("data")
        # Fingerprints stand for the blocks in the join below, so that each
        # distinct block crosses the network once.
        .withColumns({"a": F.xxhash64("block"), "b": F.xxhash64(F.lit(1), "block")})
    )
    names = _named(blocks.select("a", "b", "block").distinct(), ["block"])
    short = stored(names.drop("block"), "names")
    if short.groupBy("a", "b").count().filter("count > 1").isEmpty():
        return stored(blocks.drop("block").join(short, ["a", "b"]).drop("a", "b"), "blocks")
    # Two different blocks have the same fingerprints: join on the blocks themselves.
    whole = stored(names, "names")
    return stored(blocks.join(whole, ["a", "b", "block"]).drop("a", "b", "block"), "blocks")


def _identities(texts: DataFrame, block_bytes: int) -> DataFrame:
    """``doc_id, text_sha256, level, name``: level and name together identify the text."""
    rows, level = _name_blocks(texts, block_bytes), 0
    done = None
    while True:
        ready = rows.filter("n = 1").select("doc_id", "text_sha256", F.lit(level).alias("level"), "name")
        done = ready if done is None else done.union(ready)
        rest = rows.filter("n > 1")
        if rest.isEmpty():
            return done.distinct()
        pairs = stored(
            rest.groupBy("doc_id", "text_sha256", F.expr("cast((n + 1) div 2 as int)").alias("n"),
                         F.expr("cast(pos div 2 as int)").alias("pos"))
            .agg(
                F.max(F.when(F.expr("pos % 2 = 0"), F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.expr("pos % 2 = 1"), F.col("name"))), F.lit(-1)).alias("right"),
            ),
            "pairs",
        )
        names = stored(_named(pairs.select("left", "right").distinct(), ["left", "right"]), "names")
        rows = stored(pairs.join(names, ["left", "right"]).drop("left", "right"), "blocks")
        level += 1


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. Of equal texts the one with the largest doc_id is kept; one
    without a doc_id only if no other has any. Rows that
    repeat both doc_id and text are one document and give one row; a doc_id
    with several texts gives one row for each. Other columns play no part.
    """
    texts = (
        documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", ascii_lower(F.col("text")).cast("binary").alias("data"))
        .select("doc_id", F.sha2("data", 256).alias("text_sha256"), "data")
    )
    found = stored(_identities(texts, block_bytes), "identities")
    groups = found.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return found.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
