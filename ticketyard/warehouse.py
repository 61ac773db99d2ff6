"""Where a job's tables lie, and Spark's own writes to them.

A job may start from a folder of read-only tables (``seed``). New rows go to a
folder of their own beside them (``<root>/<name>/added``), and the table is both
together. The first change of stored rows writes the table once to
``<root>/<name>/all``, partitioned by ranges of its id. From then on a change
reads and overwrites only the partitions that hold the changed ids, by Spark's
dynamic partition overwrite. Nothing outside ``root`` is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ticketyard.schemas import TABLES
from ticketyard.session import new_run_folder
from ticketyard.sources.tables import read_table

PART_ROWS = 1_000_000


def _with_part(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("part", LongType())])


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None

    @classmethod
    def for_run(cls, spark: SparkSession, seed: str, label: str = "warehouse") -> "Warehouse":
        """A new warehouse in a fresh folder under the shared folder, starting
        from the tables in ``seed``."""
        return cls(spark, new_run_folder(spark, label), seed)

    # -- folders -----------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def has_folder(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return bool(fs.exists(p))

    def _all(self, name: str) -> str:
        return f"{self.root}/{name}/all"

    def _added(self, name: str) -> str:
        return f"{self.root}/{name}/added"

    def scratch(self, label: str) -> str:
        """A folder inside the warehouse for side outputs of a job."""
        return f"{self.root}/_{label}"

    # -- reads -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """The table as it is now. Read it again after a change."""
        schema, read = TABLES.get(name), self.spark.read
        if self.has_folder(self._all(name)):
            if schema is None:
                return read.parquet(self._all(name)).drop("part")
            rows = read.schema(_with_part(schema)).parquet(self._all(name)).drop("part")
            # A partition that has lost all its rows holds one without an id.
            return rows.where(F.col(rows.columns[0]).isNotNull()) if self._has_ids(name) else rows
        parts = [read_table(self.spark, self.seed, name)] if self.seed else []
        if self.has_folder(self._added(name)):
            parts.append(read.schema(schema).parquet(self._added(name)))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    # -- writes ------------------------------------------------------------
    def _has_ids(self, name: str) -> bool:
        schema = TABLES.get(name)
        return schema is not None and isinstance(schema.fields[0].dataType, LongType)

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        schema = TABLES.get(name)
        return df if schema is None else df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _parted(self, name: str, df: DataFrame) -> DataFrame:
        rows = self._conform(name, df)
        part = F.floor(F.col(rows.columns[0]) / PART_ROWS) if self._has_ids(name) else F.lit(0)
        return rows.withColumn("part", part.cast("long"))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the table."""
        if self.has_folder(self._all(name)):
            self._parted(name, df).write.mode("append").partitionBy("part").parquet(self._all(name))
        else:
            self._conform(name, df).write.mode("append").parquet(self._added(name))

    def update(self, name: str, changed: DataFrame | None = None, removed: DataFrame | None = None) -> None:
        """Put the rows of ``changed`` in place of those with the same id, the
        table's first column, or add them, and remove the ids that ``removed`` has.

        Both must be stored, and not be read from this table while it changes."""
        key = self.table(name).columns[0]
        ids = reduce(DataFrame.unionAll, [rows.select(F.col(key).cast("long")) for rows in (changed, removed) if rows is not None])
        if not self.has_folder(self._all(name)):
            if not ids.isEmpty():
                self._write_first(name, ids, changed)
            return
        table = self._parted(name, self.table(name))
        new = None if changed is None else self._parted(name, changed)
        # As many values as the table has partitions, at most.
        touched = [r[0] for r in ids.select(F.floor(F.col(key) / PART_ROWS)).distinct().collect()]
        if not touched:
            return
        rest = self._in_parts(name, touched).join(ids, key, "left_anti").select(*table.columns)
        empty = self.spark.createDataFrame([(p,) for p in touched], "part long").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema.fields[:-1]], "part")
        rows = reduce(DataFrame.unionByName, [rest, empty] if new is None else [rest, empty, new])
        writer = rows.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("part").parquet(self._all(name))

    def _write_first(self, name: str, ids: DataFrame, changed: DataFrame | None) -> None:
        """Write the partitioned table, with the first change already in it."""
        key, copy = ids.columns[0], f"{self.root}/{name}/copy"
        rows = self._parted(name, self.table(name).join(ids, key, "left_anti"))
        rows = rows if changed is None else rows.unionByName(self._parted(name, changed))
        rows.repartition("part").write.mode("overwrite").partitionBy("part").parquet(copy)
        source, fs = self._fs_path(copy)
        fs.rename(source, self._fs_path(self._all(name))[0])

    def _in_parts(self, name: str, parts: list[int]) -> DataFrame:
        rows = self.spark.read.schema(_with_part(TABLES[name])).parquet(self._all(name))
        return rows.where(F.col("part").isin(parts) & F.col(rows.columns[0]).isNotNull())

    def replace(self, name: str, df: DataFrame) -> None:
        """Write the whole table anew, from rows that don't come from itself."""
        self._parted(name, df).write.mode("overwrite").partitionBy("part").parquet(self._all(name))

    def truncate(self, name: str) -> None:
        """Make the table empty."""
        self.replace(name, self.spark.createDataFrame([], TABLES[name]))

    def append_once(self, label: str, rows: DataFrame) -> None:
        """Add rows to a side output, without those that a stopped run of the
        same job has already written there."""
        path = self.scratch(label)
        if self.has_folder(path):
            rows = rows.exceptAll(self.spark.read.schema(rows.schema).parquet(path))
        rows.write.mode("append").parquet(path)
