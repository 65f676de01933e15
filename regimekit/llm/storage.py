"""What executors share: intermediate tables, and their memory."""

from __future__ import annotations

import ctypes
import gc
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame

from regimekit.session import checkpoint_root


def shared_folder(spark, purpose: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/llm-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    This cuts the lineage, so a lost executor costs no recomputation of what
    came before, and tells the optimizer the true size of the rows, so it
    broadcasts only what it has measured to be small.
    """
    spark = df.sparkSession
    folder = shared_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def give_back_memory() -> None:
    """Return what this worker has freed to the system.

    Python workers live on between tasks and stages, and an executor's limit counts
    all they hold, so one that has worked on long texts should not keep their space.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim is not None:
        trim(0)
