"""Raw sources read with their declared schemas.

A raw source is a Parquet table (a file or a folder of files) named after the
relation, under one root folder: ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regimekit.schemas import RAW_SOURCES

# DuckDB SQL stating the expected results (raw tables as views under their names).
SCAN_RAW_OBSERVATIONS_SQL = (
    "SELECT indicator_id, observation_date, value, loaded_at, source FROM fred_indicators"
)


class SchemaMismatch(ValueError):
    """A stored column is missing or has another type than declared."""


def table_path(root: str, name: str) -> str:
    """Path of raw table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_stored_schema(stored: StructType, schema: StructType, where: str) -> None:
    """Fail when ``stored`` lacks a declared column or holds it under another type.

    Spark would otherwise return NULLs for a missing column or coerce a
    mismatched one, which would hide a broken upstream load.
    """
    types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in schema.fields:
        if field.name not in types:
            problems.append(f"{field.name}: missing")
        elif types[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """One data file under ``path`` (or ``path`` itself when it is a file).

    Walks the folder lazily and stops at the first file with no hidden
    (``_`` or ``.``) path component below ``path``, as Spark's own file
    listing skips those; it costs a listing page, not every file's entry.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    base = fs.makeQualified(root).toUri().getPath().rstrip("/")
    files = fs.listFiles(root, True)
    while files.hasNext():
        found = files.next().getPath()
        below = found.toUri().getPath()[len(base):].strip("/")
        if not any(part.startswith(("_", ".")) for part in below.split("/") if part):
            return found.toString()
    return None


def scan_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files at ``path`` with the declared schema.

    The declared schema is applied, never an inferred one. The types stored in
    every data file are compared with it up front (Spark reads the footers in
    parallel tasks), so a file that holds a column under another type fails
    the read, whatever the order of the files, rather than being coerced.
    """
    if first_data_file(spark, path) is not None:
        try:
            merged = spark.read.option("mergeSchema", True).parquet(path).schema
        except (PySparkException, Py4JJavaError) as conflict:
            if "CANNOT_MERGE_SCHEMAS" not in str(conflict):
                raise
            raise SchemaMismatch(f"{path}: its files store a column under different types") from conflict
        check_stored_schema(merged, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def scan_raw(
    spark: SparkSession,
    root: str,
    source: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read raw source ``source`` under ``root`` with exactly its declared columns.

    Values are not altered or parsed; repeated rows and NULLs pass through.
    """
    if schema is None:
        if source not in RAW_SOURCES:
            raise KeyError(f"unknown raw source {source!r}; pass a schema")
        schema = RAW_SOURCES[source]
    return scan_path(spark, table_path(root, source), schema)


def read_config(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a hand-kept config table from CSV (with a header row) or Parquet.

    CSV is read with the declared schema in fail-fast mode, so a value that
    does not fit its column type fails the read instead of turning NULL;
    booleans may be spelled TRUE/FALSE.
    """
    if path.lower().endswith(".csv"):
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .csv(path)
        )
    return scan_path(spark, path, schema)
