"""Loading batches continuously from streaming feeds.

The three feeds are read with Structured Streaming and unioned into one
stream of (kind, batch_id, _seq, record) rows.  Each micro-batch is staged
into ``<root>/staging/epoch=<n>`` (overwritten on retry, so a replayed epoch
is harmless).  Each feed must number its records without gaps in ``_seq``,
from 0 on and in batch order.  A batch is complete once every feed has a record
of a later batch and no number below it is missing, or when the caller says that
the feeds have ended; complete batches are decided in batch_id order.  A late
second copy of a record that has arrived already cannot be told from none.
Batches that are complete together are loaded in one pass over the newest store
version, exactly as the batch loaders do.  Each applied batch makes a store version
of its own, kept with its result row, its quality report and the sales
figures after it; refused batches leave a result row and a report.  On restart
the decided batches are read back from the store, so no batch is applied twice or skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.quality import quality_report
from tillroll.operators.running import figures_by_month, monthly_trend_over_time, sales_kpis_over_time
from tillroll.plans.load import GATED_SCHEMA, load_batches
from tillroll.plans.monthly import publish_batches, written_states
from tillroll.session import written
from tillroll.sources.monthly_store import MonthlyStore
from tillroll.sources.schemas import BATCH_ORDERS, BATCH_PRODUCTS, BATCH_USERS
from tillroll.sources.store import Files, store_marks
from tillroll.sources.tables import Feeds, Star

_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}  # the default keeps milliseconds only
_KINDS = {"products": BATCH_PRODUCTS, "users": BATCH_USERS, "orders": BATCH_ORDERS}


def feed_path(spark: SparkSession, folder: str, name: str) -> str:
    """Streaming source path of a feed: its directory, or a one-file glob for a single file."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    fs = Files(spark, path)
    if fs.exists(path) and fs.fs.getFileStatus(fs.path(path)).isDirectory():
        return path
    return path[:-1] + "[t]"


def feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The three feeds as one stream of (kind, batch_id, _seq, record as JSON)."""
    parts = []
    for kind, schema in _KINDS.items():
        s = spark.readStream.schema(schema).parquet(feed_path(spark, folder, f"batch_{kind}"))
        parts.append(s.select(F.lit(kind).alias("kind"), "batch_id", "_seq",
                              F.to_json(F.struct(*schema.fieldNames()), _JSON).alias("record")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class StreamLoader:
    """Applies completed batches from staged stream records to a versioned store."""

    spark: SparkSession
    root: str
    initial: Star
    gated: bool

    def __post_init__(self):
        self.store = MonthlyStore(self.spark, f"{self.root}/store")
        self.staging = f"{self.root}/staging"
        self._fs = Files(self.spark, self.root)

    # -- staging ---------------------------------------------------------
    def stage(self, epoch: DataFrame, epoch_id: int) -> None:
        epoch.write.mode("overwrite").parquet(f"{self.staging}/epoch={epoch_id}")

    def _staged(self) -> DataFrame | None:
        if not self._fs.exists(self.staging) or not self._fs.children(self.staging):
            return None
        return self.spark.read.parquet(self.staging)

    def _feeds(self, staged: DataFrame, batches: list[int]) -> Feeds:
        """The staged records of some batches, parsed once."""
        some = staged.where(F.col("batch_id").isin(batches))
        return Feeds(*(written(some.where(F.col("kind") == kind).select(F.from_json("record", schema, _JSON).alias("r")).select("r.*"), f"arrived-{kind}")
                       for kind, schema in _KINDS.items()))

    # -- decisions -------------------------------------------------------
    def decided(self) -> dict[int, tuple]:
        folders = self.store.folders("batch_results")
        return {r.batch_id: tuple(r) for r in self.spark.read.schema(GATED_SCHEMA).parquet(*folders).collect()} if folders else {}

    def current(self) -> tuple[Star, dict[str, int]]:
        """The newest version, written once since loads read it several times, and its key marks."""
        if not self.store.versions():
            self.store.begin(self.initial, store_marks(self.initial))
            return self.store.read(), self.store.marks()
        star = self.store.read()
        return Star(*(written(rows, "newest") for rows in (star.products, star.users, star.orders))), self.store.marks()

    def advance(self, final: bool = False) -> None:
        """Decide every complete, undecided batch in batch_id order."""
        staged = self._staged()
        if staged is None:
            return
        arrived = staged.groupBy("kind", "batch_id").agg(
            F.min("_seq").alias("first"), F.count_distinct("_seq").alias("n")).orderBy("batch_id").collect()
        ids = sorted({r.batch_id for r in arrived})
        done = self.decided()
        horizon = min(self._complete_below([r for r in arrived if r.kind == k]) for k in _KINDS)
        if ready := [b for b in ids if b not in done and (final or b < horizon)]:
            self._decide(self._feeds(staged, ready))

    @staticmethod
    def _complete_below(batches: list) -> float:
        """The first batch of a feed up to which no record is missing; the batches before it are complete."""
        seen, horizon = 0, -1
        for batch in batches:
            if batch.first != seen:
                break
            horizon, seen = batch.batch_id, seen + batch.n
        return horizon

    def _decide(self, feeds: Feeds) -> None:
        star, marks = self.current()
        outcome = load_batches(self.spark, star, feeds, gated=self.gated, marks=marks)
        outputs = {"batch_results": outcome.batches, "quality_report": quality_report(feeds)}
        states = {}
        if outcome.applied:
            states = written_states(star, feeds, outcome)
            applied = self.spark.createDataFrame([(b,) for b in outcome.applied], "batch_id bigint")
            figures = written(figures_by_month(star, states, applied), "figures")
            outputs |= {"sales_kpis": sales_kpis_over_time(figures), "monthly_trend": monthly_trend_over_time(figures)}
        publish_batches(self.store, marks, states, outcome.applied, outputs)

    # -- results ---------------------------------------------------------
    def results(self) -> DataFrame:
        rows = sorted(self.decided().values())
        return self.spark.createDataFrame(rows, GATED_SCHEMA)

    def latest_figures(self, name: str, empty_from: DataFrame) -> DataFrame:
        """``sales_kpis`` or ``monthly_trend`` after the newest applied batch, or ``empty_from`` if there is none."""
        folders = self.store.folders(name)
        if not folders:
            return empty_from
        # The sales figures have one row for each applied batch; a trend may have none.
        newest = self.spark.read.parquet(self.store.folders("sales_kpis")[-1]).agg(F.max("batch_id")).first()[0]
        return self.spark.read.parquet(folders[-1]).where(F.col("batch_id") == newest).drop("batch_id")


def run_stream_load(spark: SparkSession, folder: str, root: str, initial: Star,
                    gated: bool, ended: bool = True) -> StreamLoader:
    """Read the feeds under ``folder`` as streams until exhausted, loading as batches complete.

    Batches that a trigger completes are decided with the next one, or at the end after
    the last: a backlog read in one trigger is then loaded once, with its last batch.

    ``ended`` says that nothing will follow; otherwise incomplete batches wait for the next run.

    ``root`` holds the store versions, staged records and the streaming
    checkpoint; running again with the same ``root`` resumes where it stopped.
    """
    loader = StreamLoader(spark, root, initial, gated)

    def on_epoch(epoch: DataFrame, epoch_id: int) -> None:
        loader.advance(final=False)
        loader.stage(epoch, epoch_id)

    query = (feed_stream(spark, folder).writeStream
             .foreachBatch(on_epoch)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    loader.advance(final=ended)
    return loader
