"""A stored star whose versions write only the rows that they alter, by order month.

The parts of a store are its users, its products, and its orders of each
calendar month; orders without a date form one more part.  A version writes, to
each part that it alters, the rows added or changed there and the last state of
those that left (``gone``).  So all versions together take the space of the
first one and of the changes since, however many there are.

Versions published together share the folders ``<root>/<table>/version=<first of
them>/part=<part>``, where ``since`` names the version of each row.  The lists in
``<root>/parts`` say which version last altered each part of each version, and
how many rows the part has.  An empty file ``<root>/complete/<first>-<last>`` is
written last; what a stopped writer left without one is never read, and its
number is not used again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.schemas import SCHEMAS, STORE_KEYS, STORE_TABLES
from tillroll.sources.store import Files
from tillroll.sources.tables import Star

WHOLE, UNDATED = "whole", "undated"
PARTS_SCHEMA = "version bigint, table_name string, part string, held_by bigint, part_rows bigint, batch_id bigint"
MARKS_SCHEMA = "version bigint, table_name string, mark bigint"
ENTRY_FIELDS = [T.StructField("since", T.LongType()), T.StructField("gone", T.BooleanType()), T.StructField("version", T.LongType()), T.StructField("part", T.StringType())]


def part_of(table: str, row: Column | None = None) -> Column:
    """The part that a stored row belongs to; ``row`` is a struct of its values (default: the columns themselves)."""
    if table != "store_orders":
        return F.lit(WHOLE)
    date = F.col("order_date") if row is None else row["order_date"]
    return F.coalesce(F.trunc(date.cast("date"), "month").cast("string"), F.lit(UNDATED))


@dataclass(frozen=True)
class NewVersion:
    """What a version alters: by how many rows each altered (table, part) grows, the key high-water marks after it, and the batch behind it."""

    altered: dict[tuple[str, str], int]
    marks: dict[str, int]
    batch_id: int | None = None


class MonthlyStore:
    """The versions of one stored star under ``root``; one writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark, self.root)

    def _published(self) -> list[tuple[int, int]]:
        """The first and last version of everything published, in order; the last is below the first if there was none."""
        return sorted(tuple(map(int, name.split("-"))) for name in self._files.children(f"{self.root}/complete") if name[0].isdigit())

    def versions(self) -> list[int]:
        """The completed versions in order."""
        return [version for first, last in self._published() for version in range(first, last + 1)]

    def next_version(self) -> int:
        """The first number that no version has, not even one that was never completed."""
        folders = [name for table in self._files.children(self.root) if table != "complete" for name in self._files.children(f"{self.root}/{table}")]
        taken = [int(name.removeprefix("version=")) for name in folders if name.startswith("version=")]
        return max([*taken, *self.versions()], default=-1) + 1

    def folders(self, name: str) -> list[str]:
        """Where the published rows of a table lie, oldest first."""
        found = set(self._files.children(f"{self.root}/{name}"))
        return [f"{self.root}/{name}/version={first}" for first, _ in self._published() if f"version={first}" in found]

    def _of_version(self, name: str, schema: str, version: int | None) -> list[Row]:
        version = self.versions()[-1] if version is None else version
        folder = next(first for first, last in self._published() if first <= version <= last)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/version={folder}").where(F.col("version") == version).collect()

    def parts(self, version: int | None = None) -> list[Row]:
        """One row for each part of a version's store: the version that last altered it, how many rows it has, and the batch behind them."""
        return self._of_version("parts", PARTS_SCHEMA, version)

    def all_parts(self) -> DataFrame:
        """The parts of every version."""
        return self.spark.read.schema(PARTS_SCHEMA).parquet(*self.folders("parts"))

    def marks(self, version: int | None = None) -> dict[str, int]:
        """The highest key that each table ever gave out, up to a version."""
        return {r.table_name: r.mark for r in self._of_version("marks", MARKS_SCHEMA, version)}

    def read(self, version: int | None = None, since: dt.date | None = None, until: dt.date | None = None) -> Star:
        """The whole store as a version left it (default: the newest).

        With ``since`` or ``until``, files of months entirely before or after
        that day are not read, and orders without a date are left out.
        """
        versions = self.versions()
        version = versions[-1] if version is None else version
        wanted = F.lit(True)
        if since is not None or until is not None:
            dated = F.col("part") != UNDATED
            wanted = (F.col("part") == WHOLE) | reduce(Column.__and__, [
                dated, *([F.col("part") >= since.replace(day=1).isoformat()] if since else []), *([F.col("part") <= until.isoformat()] if until else [])])

        def table(name: str) -> DataFrame:
            key = STORE_KEYS[name][0]
            schema = T.StructType([*SCHEMAS[name].fields, *ENTRY_FIELDS])
            folders = [folder for folder in self.folders(name) if int(folder.rpartition("=")[2]) <= version]
            rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*folders).where(wanted & (F.col("since") <= version))
            if len(folders) == 1:
                return rows.select(*SCHEMAS[name].fieldNames())
            # A row counts unless a later version altered it in the same part.
            newest = rows.where(F.col("version") > versions[0]).groupBy(key, "part").agg(F.max("since").alias("newest"))
            return (rows.join(newest, [key, "part"], "left").where((F.col("newest").isNull() | (F.col("newest") == F.col("since"))) & ~F.col("gone"))
                    .select(*SCHEMAS[name].fieldNames()))

        return Star(table("store_products"), table("store_users"), table("store_orders"))

    def begin(self, star: Star, marks: dict[str, int]) -> None:
        """Write ``star`` whole, as the first version."""
        version = self.next_version()
        contents = {name: star.table(name).withColumns({"since": F.lit(version).cast("bigint"), "part": part_of(name), "gone": F.lit(False)})
                    for name in STORE_TABLES}
        sizes = {(name, r.part): r["count"] for name in STORE_TABLES for r in contents[name].groupBy("part").count().collect()}
        self.publish(contents, {version: NewVersion({("store_users", WHOLE): 0, ("store_products", WHOLE): 0} | sizes, marks)})

    def publish(self, contents: dict[str, DataFrame], new: dict[int, NewVersion], outputs: dict[str, DataFrame] | None = None) -> None:
        """Write one or more ``new`` versions, each building on the one before, or none with ``outputs`` only.

        ``contents`` has, per table, the rows that are added to or changed in
        altered parts, and those that left them, with ``since``, ``part`` and
        ``gone``.  ``outputs`` are further tables to keep with these versions.
        """
        first = min(new, default=self.next_version())
        for name, rows in contents.items():
            # Small parts get one file; the rows of a large month spread over several tasks.
            (rows.select(*SCHEMAS[name].fieldNames(), "since", "gone", "part").hint("rebalance", F.col("part"))
             .write.partitionBy("part").parquet(f"{self.root}/{name}/version={first}"))
        for name, rows in (outputs or {}).items():
            rows.write.parquet(f"{self.root}/{name}/version={first}")
        if new:
            held = {(p.table_name, p.part): (p.held_by, p.part_rows, p.batch_id) for p in self.parts()} if self.versions() else {}
            parts = []
            for version, made in sorted(new.items()):
                held |= {place: (version, held.get(place, (0, 0))[1] + growth, made.batch_id) for place, growth in made.altered.items()}
                parts += [(version, *place, *state) for place, state in held.items()]
            self._list("parts", first, parts, PARTS_SCHEMA)
            self._list("marks", first, [(version, *mark) for version, made in new.items() for mark in made.marks.items()], MARKS_SCHEMA)
        self._files.touch(f"{self.root}/complete/{first}-{max(new, default=first - 1)}")

    def _list(self, name: str, first: int, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{self.root}/{name}/version={first}")
