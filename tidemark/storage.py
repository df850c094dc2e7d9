"""A folder of keyed Parquet tables.

``Warehouse`` stores each table below ``<root>/<schema>/<table>``.  Every write
goes to new folders (one ``version=...`` folder in each partition it touches)
and ends by naming the table's current folders in one small file.  Readers see
a write only then: one that fails part-way leaves the old rows as they were,
and rows computed from a table can replace it without a copy in between.  A
table has one writer at a time.

A merge reads only the partitions that its new rows touch and replaces exactly
those.  Re-running a merge with the same input gives the same rows, so jobs are
safe to retry after a lost executor.

Folders that a write made obsolete stay until the next write of the same run,
so that readers can finish.  Those of earlier runs are left to the owner of the
storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import BY_NAME, TableSpec

_NULL = "__HIVE_DEFAULT_PARTITION__"
#: Folders written by this process, and those of them that no table needs any more, by table.
_made: set[str] = set()
_obsolete: dict[str, list[str]] = {}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- locations -------------------------------------------------------
    def path(self, table: str | TableSpec) -> str:
        name = table.name if isinstance(table, TableSpec) else table
        return f"{self.root}/{name.replace('.', '/')}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def _current(self, table: str | TableSpec) -> tuple[int, list[str]]:
        """Number of the newest complete write (0: none) and the folders that hold the table since."""
        fs, lists = self._fs_path(f"{self.path(table)}/_current")
        numbers = [int(f.getPath().getName()) for f in fs.listStatus(lists) if f.getPath().getName().isdigit()] if fs.exists(lists) else []
        if not numbers:
            return 0, []
        stream = fs.open(self._fs_path(f"{self.path(table)}/_current/{max(numbers)}")[1])
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return max(numbers), text.splitlines()

    def _switch(self, table: str | TableSpec, number: int, folders: list[str], before: Iterable[str] = ()) -> None:
        """Make ``folders`` the table's content in place of ``before``, in one step."""
        target = f"{self.path(table)}/_current/{number}"
        fs, draft = self._fs_path(f"{target}.{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray("\n".join(folders).encode()))
        stream.close()
        if fs.exists(self._fs_path(target)[1]) or not fs.rename(draft, self._fs_path(target)[1]):
            raise RuntimeError(f"{self.path(table)} was written by another job at the same time")
        # Remove what the write before this one made obsolete, and note what this one did.
        for path in _obsolete.pop(self.path(table), []):
            fs.delete(self._fs_path(path)[1], True)
        gone = [f"_current/{number - 1}", *(set(before) - set(folders))]
        _obsolete[self.path(table)] = [p for f in gone if (p := f"{self.path(table)}/{f}") in _made]
        _made.add(target)

    def exists(self, table: str | TableSpec) -> bool:
        return self._current(table)[0] > 0

    # -- reads -----------------------------------------------------------
    def read(self, table: str | TableSpec) -> DataFrame:
        """Read a stored table; a table never written reads as empty."""
        spec = table if isinstance(table, TableSpec) else BY_NAME[table]
        return self._read_folders(spec, self._current(spec)[1])

    def _read_folders(self, spec: TableSpec, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], spec.stored_schema)
        reader = self.spark.read.schema(spec.stored_schema).option("basePath", self.path(spec))
        return reader.parquet(*(f"{self.path(spec)}/{f}" for f in folders)).select(*spec.stored_schema.names)

    def read_declared(self, table: TableSpec) -> DataFrame:
        """Only the declared columns of a stored table, provenance left out."""
        return self.read(table).select(*table.columns)

    # -- writes ----------------------------------------------------------
    def _conform(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        cols = []
        for f in spec.stored_schema.fields:
            cols.append((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    def _write(self, spec: TableSpec, df: DataFrame) -> list[str]:
        """Write rows to new folders, which no reader sees yet."""
        version = f"version=v{uuid.uuid4().hex}"
        rows = self._conform(spec, df).withColumn("version", F.lit(version.split("=")[1]))
        rows.write.mode("append").partitionBy(*spec.partition_by, "version").parquet(self.path(spec))
        fs, pattern = self._fs_path("/".join([self.path(spec), *("*" for _ in spec.partition_by), version]))
        depth = len(spec.partition_by) + 1
        folders = ["/".join(f.getPath().toString().split("/")[-depth:]) for f in fs.globStatus(pattern) or []]
        _made.update(f"{self.path(spec)}/{f}" for f in folders)
        return folders

    def overwrite(self, spec: TableSpec, df: DataFrame, partitions_only: bool = True, emptied: Iterable[tuple] = ()) -> DataFrame:
        """Replace the table's content by ``df``, which may be computed from the table itself.

        With ``partitions_only`` and a partitioned table, only the partitions present in ``df`` and those listed in
        ``emptied`` (values of the partition columns) are replaced; others stay as they are.  Returns the written rows.
        """
        folders = self._write(spec, df)
        number, before = self._current(spec)
        kept = []
        if partitions_only and spec.partition_by:
            replaced = {_partition(f) for f in folders} | {tuple(None if v is None else str(v) for v in values) for values in emptied}
            kept = [f for f in before if _partition(f) not in replaced]
        self._switch(spec, number + 1, kept + folders, before)
        return self._read_folders(spec, folders)

    def append(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Add rows and return them."""
        folders = self._write(spec, df)
        number, before = self._current(spec)
        self._switch(spec, number + 1, before + folders)
        return self._read_folders(spec, folders)

    def ensure(self, spec: TableSpec) -> None:
        """Create the table empty when it does not exist yet."""
        if not self.exists(spec):
            self._switch(spec, 1, [])

    def stored_in_partitions(self, spec: TableSpec, new_rows: DataFrame) -> DataFrame:
        """Stored rows in the partitions that ``new_rows`` touch.

        The semi join on the partition columns lets Spark prune partitions
        at run time, so untouched partitions are never read.
        """
        stored = self.read(spec)
        if not spec.partition_by:
            return stored
        touched = new_rows.select(*spec.partition_by).distinct()
        # rows of a NULL partition value are always merged: an equi join
        # would skip them, and a null-safe one would defeat the pruning
        no_value = F.lit(False)
        for c in spec.partition_by:
            no_value = no_value | F.col(c).isNull()
        return stored.join(touched, list(spec.partition_by), "left_semi").unionByName(stored.filter(no_value))

    def insert_missing(self, spec: TableSpec, new_rows: DataFrame, key: Iterable[str] | None = None) -> DataFrame:
        """First write wins: append rows whose key is not stored yet, and return them.

        Equal keys lie in equal partitions, so only those of the new rows are read.
        """
        fresh = new_rows.join(self.stored_in_partitions(spec, new_rows).select(*(key or spec.key)), list(key or spec.key), "left_anti")
        return self.append(spec, fresh)


def _partition(folder: str) -> tuple[str | None, ...]:
    """The partition values that a folder stands for."""
    values = (unquote(part.split("=", 1)[1]) for part in folder.split("/")[:-1])
    return tuple(None if v == _NULL else v for v in values)
