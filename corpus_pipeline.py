"""From raw documents to mixed, tokenised training text, stage by stage.

Each stage takes (spark, docs, folder) and works on all documents that the one
before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimekit.llm import bpe, exact, language, mixing, near
from regimekit.llm.queries import tokenizer_file
from regimekit.llm.storage import stored
from regimekit.sources.raw import table_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents whose language can be told, and fills it in where ``lang`` is null.

    Texts without any letter go.
    """
    found = language.identify_languages(docs, learn=F.lit(True)).filter(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def _numbered(docs: DataFrame, order: Column) -> DataFrame:
    """``docs`` with a number ``_row`` that no two rows share, ascending in ``order`` of doc_id.

    That is the doc_id itself, unless one is null or repeated.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("id"))
    if ids.groupBy("id").count().filter("id is null or count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    # Stored, so that every later read sees the same numbers.
    placed = docs.withColumns({"_hash": F.xxhash64("text"), "_at": F.monotonically_increasing_id()})
    rows = placed.orderBy(order, "_hash", "_at").drop("_hash", "_at")
    return stored(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _without(rows: DataFrame, drop: DataFrame) -> DataFrame:
    """The numbered rows whose number is no doc_id in ``drop``, without the number.

    Far fewer rows go than stay, so their numbers can mostly be broadcast and no text is shuffled.
    """
    return rows.join(stored(drop.select(F.col("doc_id").alias("_row")), "dropped"), "_row", "left_anti").drop("_row")


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of each set of equal texts, whatever the doc_ids are."""
    rows = _numbered(docs, F.asc_nulls_first("doc_id"))
    found = exact.exact_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    return _without(rows, found.filter("not kept")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class that shares 80 % of its five-word shingles."""
    rows = _numbered(docs, F.asc_nulls_last("doc_id"))
    found = near.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), width=5, percent=80)
    return _without(rows, found.filter("component_id <> doc_id")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Copies documents so that small sources gain and large ones lose weight; shuffles all."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return bpe.encode_documents(docs, tokenizer_file())


STAGES = [
    ("language ID", known_language),
    ("exact dedup", exact_dedup),
    ("near-duplicate dedup", near_dedup),
    ("source mixing", mix),
    ("BPE encoding", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``, each stored before the next."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.split()[0].lower())
    return docs
