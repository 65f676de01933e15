"""The operators applied to the tables of a folder: ``(spark, folder) -> DataFrame``.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
Parquet. Every query covers all rows of its tables and all of their text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimekit.llm import bpe, exact, language, mixing, near, neighbours, pages, quality, urls, vectors, warc
from regimekit.sources.raw import table_path

TOKENIZER = "word_bpe_49k.json"
URL_RULES = [
    urls.Rule("org", "/", urls.ALLOW),
    urls.Rule("example.org", "/es/", urls.BLOCK),
    urls.Rule("example.org", "/en/1", urls.BLOCK),
    urls.Rule("com", "/fr/", urls.ALLOW),
    urls.Rule("com", "/de/", urls.BLOCK),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fold(folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % folds


def tokenizer_file() -> str:
    """The tokenizer definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, near=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = pages.main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed to balanced source weights, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one fold in five is held out from learning."""
    found = language.identify_languages(_table(spark, folder, "documents"), learn=fold(5) != 0)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; one fold in three is held out from learning."""
    found = quality.quality_scores(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), learn=fold(3) != 1
    )
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a WARC archive and read back."""
    return warc.read_archive(warc.write_archive(_table(spark, folder, "pages"), warc.archive_folder(spark)))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 90 % of their three-word shingles."""
    return near.near_duplicates(_table(spark, folder, "documents"), width=3, percent=90)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded text."""
    return bpe.encode_documents(_table(spark, folder, "documents"), tokenizer_file(), digests_only=True)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of vectors whose cosine is 0.9 or more."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.9)
