"""Tables replaced by publishing complete versions.

A table is a folder of versions ``v=000001``, ``v=000002``, ... A version holds
the batches it changed, and in ``_batches`` a list of all its batches with the
place where each one lies. Unchanged batches stay where an earlier version, or
the table that the first version took over, has them. The list is written last,
and readers always take the newest version whose list is complete, so an
interrupted write leaves them on the old version, and a job may derive a new
version from the current one without ever overwriting the files it reads. A
single writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.session import partitioned_writer

_PREFIX = "v="
_LIST = "_batches"
_LIST_SCHEMA = "batch string, path string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class VersionedTable:
    """A parquet table published as immutable, complete versions."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, batch_column: str = "batch_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.batch_column = batch_column

    def _version_dirs(self) -> list[int]:
        out = []
        for name in list_names(self.spark, self.root):
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def path_of(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:06d}"

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        return [v for v in self._version_dirs() if exists(self.spark, f"{self.path_of(v)}/{_LIST}/_SUCCESS")]

    def current(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

    def places(self, version: int | None = None) -> list[tuple[str | None, str]]:
        """Batches of a version (default: the newest) and the folders they lie
        in, one row per batch and folder."""
        version = version if version is not None else self.current()
        if version is None:
            return []
        rows = self.spark.read.schema(_LIST_SCHEMA).parquet(f"{self.path_of(version)}/{_LIST}").collect()
        return [(r["batch"], r["path"]) for r in rows]

    def batches(self) -> set[str | None]:
        """Batches of the newest version."""
        return {batch for batch, _ in self.places()}

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a version (default: the newest complete one); an empty frame
        with the declared schema when it holds no batch."""
        held: dict[str, list[str | None]] = {}
        for batch, path in self.places(version):
            held.setdefault(path, []).append(batch)
        parts = [self._rows(path).filter(self._is_one_of(batches)) for path, batches in sorted(held.items())]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema)

    def _rows(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)

    def _is_one_of(self, batches: list[str | None]) -> Column:
        column = F.col(self.batch_column)
        known = column.isin([b for b in batches if b is not None])
        return known | column.isNull() if None in batches else known

    def _batches_at(self, path: str) -> list[tuple[str | None, str]]:
        """One row per batch; the scan reads no other column."""
        return [(r[0], path) for r in self._rows(path).select(self.batch_column).distinct().collect()]

    def _new_version(self) -> int:
        return max(self._version_dirs(), default=0) + 1

    def _list(self, version: int, places: list[tuple[str | None, str]]) -> int:
        frame = self.spark.createDataFrame(places, _LIST_SCHEMA).coalesce(1)
        frame.write.mode("errorifexists").parquet(f"{self.path_of(version)}/{_LIST}")
        return version

    def take_over(self, path: str) -> int:
        """Publish a version made of the parquet table at ``path``, which is not
        copied and has to stay as it is."""
        return self._list(self._new_version(), self._batches_at(path))

    def publish(self, df: DataFrame | None, without: Iterable[str | None] | None = None) -> int:
        """Publish the rows of ``df`` and return the version's number.

        By default they are the whole table. With ``without``, the current
        version's other batches stay, unread and uncopied, and ``df`` adds to
        them; it may then be None."""
        version = self._new_version()
        gone = None if without is None else set(without)
        places = [] if gone is None else [(b, p) for b, p in self.places() if b not in gone]
        if df is not None:
            path = f"{self.path_of(version)}/rows"
            partitioned_writer(df.select(*self.schema.names), self.batch_column).mode("errorifexists").parquet(path)
            places += self._batches_at(path)
        return self._list(version, places)
