"""A versioned stored star on plain Parquet files.

Each load writes a complete new version into ``<root>/v<NNNNNN>/``: one
folder per stored table, a small ``_marks`` table with each table's key
high-water mark, optional side outputs, and last an empty ``_COMPLETE``
marker.  Readers take the newest version that has the marker, so a load that
dies part-way leaves the previous version in place.  One writer per root is
assumed.  File operations go through the Hadoop FileSystem of the session, so
the same code runs on local disks, HDFS or object stores.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import SCHEMAS, STORE_KEYS, STORE_TABLES
from tillroll.sources.tables import Star

MARKER = "_COMPLETE"
_VERSION = re.compile(r"^v(\d{6,})$")


class Files:
    """File operations of the session's Hadoop file system that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def touch(self, p: str) -> None:
        self.fs.create(self.path(p), False).close()


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return Files(spark, path).exists(path)


class VersionedStore:
    """The versions of one stored star under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = Files(spark, self.root)

    def versions(self, complete_only: bool = True) -> list[int]:
        out = []
        for name in self._fs.children(self.root):
            m = _VERSION.match(name)
            if m and (not complete_only or self._fs.exists(f"{self.root}/{name}/{MARKER}")):
                out.append(int(m.group(1)))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def path_of(self, *names: str) -> str:
        """Where a table that belongs to the store, but to none of its versions, is kept."""
        return "/".join([self.root, *names])

    def latest(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

    def read(self, version: int | None = None) -> Star:
        """The star of a completed version (default: the newest)."""
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no completed store version under {self.root}")
        base = self.version_path(version)
        read = lambda t: self.spark.read.schema(SCHEMAS[t]).parquet(f"{base}/{t}")
        return Star(read("store_products"), read("store_users"), read("store_orders"))

    def marks(self, version: int | None = None) -> dict[str, int]:
        version = self.latest() if version is None else version
        if version is None:
            return {}
        rows = self.spark.read.parquet(f"{self.version_path(version)}/_marks").collect()
        return {r.table_name: int(r.mark) for r in rows}

    def has_side_output(self, name: str, version: int) -> bool:
        return self._fs.exists(f"{self.version_path(version)}/{name}")

    def side_output(self, name: str, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        return self.spark.read.parquet(f"{self.version_path(version)}/{name}")

    def write(self, star: Star, marks: dict[str, int],
              side_outputs: dict[str, DataFrame] | None = None) -> int:
        """Write a new version; the marker goes last.  Returns the version number.

        A folder left behind by an attempt that never got its marker is
        skipped, never overwritten or read.
        """
        taken = self.versions(complete_only=False)
        version = (taken[-1] + 1) if taken else 1
        base = self.version_path(version)
        for table in STORE_TABLES:
            df = star.table(table).select(*SCHEMAS[table].fieldNames())
            df.write.mode("errorifexists").parquet(f"{base}/{table}")
        full_marks = {t: int(marks.get(t, 0)) for t in STORE_TABLES}
        written_max = {}
        for table in STORE_TABLES:
            surrogate = STORE_KEYS[table][0]
            value = self.spark.read.parquet(f"{base}/{table}").agg({surrogate: "max"}).first()[0]
            written_max[table] = int(value or 0)
        rows = [(t, max(full_marks[t], written_max[t])) for t in STORE_TABLES]
        self.spark.createDataFrame(rows, "table_name string, mark bigint").coalesce(1) \
            .write.mode("errorifexists").parquet(f"{base}/_marks")
        for name, df in (side_outputs or {}).items():
            df.write.mode("errorifexists").parquet(f"{base}/{name}")
        self._fs.touch(f"{base}/{MARKER}")
        return version


def store_marks(star: Star) -> dict[str, int]:
    """Key high-water marks of a star without recorded marks: its largest keys."""
    out = {}
    for table in STORE_TABLES:
        surrogate = STORE_KEYS[table][0]
        value = star.table(table).agg({surrogate: "max"}).first()[0]
        out[table] = int(value or 0)
    return out
