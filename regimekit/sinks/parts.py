"""Tables kept in monthly parts, of which a refresh replaces only those that changed.

One small stored list says which folder holds each part of each table. A refresh
writes new parts beside the old ones and then stores a new list, so all tables
change in one step: a refresh that stops before it leaves every table as it was.
Parts whose rows come out as before keep their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regimekit.sinks.store import TableStore, _jvm_path, new_token

LIST = ("audit", "table_parts")
NO_MONTH = "none"


def part_name(month: dt.date | None) -> str:
    """The part that holds the rows of ``month``; those without a month share one."""
    return month.isoformat() if month else NO_MONTH


class PartedTables:
    """The monthly parts of several tables in one warehouse, with changes not yet committed."""

    def __init__(self, store: TableStore):
        self.store = store
        listed = store.read(*LIST)
        # Table and part to its folder and digest; as many entries as tables have months.
        self.parts = {(r.table, r.part): (r.path, r.digest) for r in listed.collect()} if listed else {}
        self._committed = dict(self.parts)

    def months(self, table: str) -> set[str]:
        """Names of the parts that ``table`` has."""
        return {part for name, part in self.parts if name == table}

    def read(self, table: str, schema: StructType, only: set[str] | None = None) -> DataFrame:
        """The rows of ``table``, or of its parts named in ``only``, with staged changes."""
        spark = self.store.spark
        paths = [path for (name, part), (path, _) in sorted(self.parts.items()) if name == table and (only is None or part in only)]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def stage(self, table: str, rows: DataFrame, month: Column, covers: set[str], ignoring: tuple[str, ...] = ()) -> set[str]:
        """Let ``rows`` take the place of the parts that ``covers`` names; returns those that changed.

        ``rows`` belong to these parts only. A part without rows goes. Rows that differ
        from the stored ones in nothing but the columns ``ignoring`` leave their part as it is.
        """
        spark = self.store.spark
        folder = f"{self.store.root}/parts/{table}/{new_token()}"
        named = rows.withColumn("part", F.coalesce(F.date_format(month, "yyyy-MM-dd"), F.lit(NO_MONTH)))
        # Small parts get one file each, large ones are spread over tasks.
        named.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        columns = [name for name in rows.columns if name not in ignoring]
        content = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
        written = spark.read.schema(named.schema).parquet(folder).groupBy("part").agg(
            F.concat_ws("/", F.count(F.lit(1)), content).alias("digest")
        )
        new = {r.part: r.digest for r in written.collect()}
        changed = set()
        for part in covers:
            path = f"{folder}/part={part}"
            before = self.parts.get((table, part))
            if part in new and before is not None and before[1] == new[part]:
                fs, unused = _jvm_path(spark, path)  # written above, and no list names it
                fs.delete(unused, True)
            elif part in new:
                self.parts[table, part] = (path, new[part])
                changed.add(part)
            elif before is not None:
                del self.parts[table, part]
                changed.add(part)
        return changed

    def drop_before(self, table: str, month: dt.date) -> None:
        """Leave out the parts of months before ``month``."""
        for name, part in list(self.parts):
            if name == table and part != NO_MONTH and part < month.isoformat():
                del self.parts[name, part]

    def commit(self) -> bool:
        """Make all staged changes current at once; False if there are none."""
        if self.parts == self._committed:
            return False
        rows = [(table, part, path, digest) for (table, part), (path, digest) in sorted(self.parts.items())]
        listed = self.store.spark.createDataFrame(rows, "table string, part string, path string, digest string")
        self.store.publish(listed.coalesce(1), *LIST, register=False)
        self._committed = dict(self.parts)
        return True
