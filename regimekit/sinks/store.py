"""Versioned table storage with whole-table replacement.

A stored table is a folder ``<root>/<layer>/<name>/`` holding one sub-folder
per published version, ``v=<token>``. Spark writes a version completely and
marks it with ``_SUCCESS`` when the job commits; readers take the newest
version that carries the marker. Replacing a table is therefore a single
step that is visible only once the new data is complete: a write that fails
half-way leaves an unmarked folder that no reader picks, and the previous
version stays current.

Versions written by earlier runs are never deleted here; retention of old
versions is an operations task. A long-running writer (a stream) may prune
the superseded versions it wrote itself, keeping the newest two.

Tokens sort by publication time and may carry a run key, which lets a
restarted run find the steps an earlier attempt already completed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v="


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def new_token(run_key: str | None = None) -> str:
    """A version token that sorts by publication time."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{stamp}-{run_key}" if run_key else stamp


class TableStore:
    """Tables of one warehouse, grouped in layers (raw, bronze, silver, ...)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions this store object wrote; only these may ever be pruned.
        self._written: dict[tuple[str, str], list[str]] = {}

    def table_dir(self, layer: str, name: str) -> str:
        """Folder holding every version of ``layer.name``."""
        return f"{self.root}/{layer}/{name}"

    def versions(self, layer: str, name: str) -> list[str]:
        """Tokens of complete versions, oldest first (one glob over the markers)."""
        fs, pattern = _jvm_path(
            self.spark, f"{self.table_dir(layer, name)}/{VERSION_PREFIX}*/{SUCCESS_MARKER}"
        )
        statuses = fs.globStatus(pattern) or []
        tokens = [status.getPath().getParent().getName() for status in statuses]
        return sorted(t[len(VERSION_PREFIX):] for t in tokens if t.startswith(VERSION_PREFIX))

    def version_path(self, layer: str, name: str, token: str) -> str:
        """Folder of one version."""
        return f"{self.table_dir(layer, name)}/{VERSION_PREFIX}{token}"

    def current_path(self, layer: str, name: str) -> str | None:
        """Folder of the newest complete version, if any."""
        tokens = self.versions(layer, name)
        return self.version_path(layer, name, tokens[-1]) if tokens else None

    def run_version_path(self, layer: str, name: str, run_key: str) -> str | None:
        """The newest complete version published under ``run_key``, if any."""
        tokens = [t for t in self.versions(layer, name) if t.endswith(f"-{run_key}")]
        return self.version_path(layer, name, tokens[-1]) if tokens else None

    def read(self, layer: str, name: str) -> DataFrame | None:
        """The current version's rows, or None before the first publication."""
        path = self.current_path(layer, name)
        return self.spark.read.parquet(path) if path else None

    def ensure_layer(self, layer: str) -> None:
        """Create the layer's catalog database if absent."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'"
        )

    def register(self, layer: str, name: str, path: str) -> None:
        """Point catalog table ``layer.name`` at a stored version."""
        self.ensure_layer(layer)
        qualified = f"`{layer}`.`{name}`"
        if self.spark.catalog.tableExists(f"{layer}.{name}"):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")

    def define_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Define catalog view ``layer.name`` as ``query``, in place of an earlier definition.

        Nothing is stored. Each read lists the files of the query's tables
        anew, so it sees rows that arrived since.
        """
        self.ensure_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {query}")
        return self.spark.table(f"`{layer}`.`{name}`")

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        run_key: str | None = None,
        register: bool = True,
    ) -> DataFrame:
        """Store ``df`` as the new current version of ``layer.name``.

        The data is written to a fresh version folder; it becomes current only
        when the write has committed. With ``register`` the session catalog's
        table ``layer.name`` then points at it. Returns the rows read back
        from storage.
        """
        token = new_token(run_key)
        path = self.version_path(layer, name, token)
        df.write.mode("errorifexists").parquet(path)
        self._written.setdefault((layer, name), []).append(token)
        if register:
            self.register(layer, name, path)
        return self.spark.read.parquet(path)

    def prune_own_versions(self, layer: str, name: str, keep: int = 2) -> None:
        """Delete superseded versions that this store object wrote itself.

        The newest ``keep`` of them stay, so a reader that started on the
        previous version can finish. Versions written by other runs are
        never touched.
        """
        own = self._written.get((layer, name), [])
        current = set(self.versions(layer, name)[-keep:])
        for token in list(own[:-keep]):
            if token in current:
                continue
            fs, jpath = _jvm_path(self.spark, self.version_path(layer, name, token))
            fs.delete(jpath, True)
            own.remove(token)


def publish_view(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Expose ``df`` as the unmaterialised session view ``<layer>_<name>``.

    Nothing is stored: every read of the view evaluates ``df``'s plan.
    Returns the rows read back through the view name.
    """
    view = f"{layer}_{name}"
    df.createOrReplaceTempView(view)
    return df.sparkSession.table(view)
