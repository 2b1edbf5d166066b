"""Landed search pages as a stream, and the jobs that keep tables current from it.

Two shapes:

* Hourly page counts are a native streaming aggregate: copies are dropped with
  streaming deduplication on fetch_id, counts are kept in the state store, and every
  micro-batch upserts the hours it changed, so late landings update hours already emitted.
* Listing tables depend on which pages a category accepts, and a late page can change
  that. Each micro-batch therefore lands its new landings (classified, and their nodes
  flattened) in stores keyed by batch id, then rebuilds the derived tables from them.
  A replayed batch rewrites its own folder with the same content, and the checkpoint
  tracks which input files were consumed, so a restart neither loses nor double counts.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from resalelens.functions.timeparts import utc_hour
from resalelens.operators import reports
from resalelens.operators.dedup import dedup_listings
from resalelens.operators.flatten import BUILT_COLUMNS, FLAT_COLUMNS, flatten_nodes, page_nodes
from resalelens.operators.pages import MAX_PAGES, OK, STRICT, classify_landings, counting_landings, page_fails
from resalelens.plans.stores import current_version, next_version
from resalelens.schemas import SEARCH_PAGES
from resalelens.session import work_dir

DEAL_ALERT_SCORE = 40


def stream_source(path: str) -> str:
    """A folder streams every file landing in it; a single file streams through a glob
    that matches only that file."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SEARCH_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path))


def _run(stream: DataFrame, checkpoint: str, batch_fn, output_mode: str = "append") -> None:
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(batch_fn).trigger(availableNow=True).start())
    q.awaitTermination()


# Hourly counts: a native streaming aggregate.

def hourly_page_counts(stream: DataFrame) -> DataFrame:
    lands = classify_landings(stream.dropDuplicates(["fetch_id"])
                              .select("fetch_id", "category", "status", "body", "fetched_at"))
    ok = F.col("outcome") == F.lit(OK)
    return lands.groupBy("category", utc_hour("fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.count_if(ok).alias("n_ok"),
        F.coalesce(F.sum(F.when(ok, F.col("n_edges"))), F.lit(0)).cast("bigint").alias("n_edges"))


def run_hourly_page_counts(spark: SparkSession, source: str, store: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream pages into the stored hourly counts; returns the stored table."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        cur = current_version(spark, store)
        rows = batch
        if cur is not None:
            old = spark.read.schema(batch.schema).parquet(cur)
            rows = old.join(batch.select("category", "hour"), ["category", "hour"], "left_anti").unionByName(batch)
        rows.write.parquet(next_version(store))

    _run(hourly_page_counts(read_page_stream(spark, source, max_files_per_trigger)), checkpoint, upsert, "update")
    cur = current_version(spark, store)
    schema = "category string, hour timestamp, n_landings bigint, n_ok bigint, n_edges bigint"
    return spark.read.schema(schema).parquet(cur) if cur else spark.createDataFrame([], schema)


# Listing tables: landings are stored per batch, derived tables rebuilt from them.

class PageStore:
    """Folders of one page ingest: classified landings and flattened nodes per batch,
    and the derived tables rebuilt after each batch."""

    def __init__(self, spark: SparkSession, root: str, max_pages: int = MAX_PAGES):
        self.spark, self.root, self.max_pages = spark, root.rstrip("/"), max_pages

    @property
    def landings_path(self):
        return f"{self.root}/landings"

    @property
    def nodes_path(self):
        return f"{self.root}/nodes"

    def _read(self, path: str, like: DataFrame) -> DataFrame | None:
        """The table stored at `path` by batch, with the columns of `like`; None before its first batch.

        A batch without rows leaves no file to infer columns from.
        """
        fs_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = fs_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(fs_path):
            return None
        return self.spark.read.schema(StructType([*like.schema.fields, StructField("batch_id", IntegerType())])).parquet(path)

    def _no_pages(self) -> DataFrame:
        return self.spark.createDataFrame([], SEARCH_PAGES)

    def flattened(self, pages: DataFrame) -> DataFrame:
        return flatten_nodes(page_nodes(pages.where(F.col("page") < self.max_pages)
                                        .select("fetch_id", "run_id", "category", "category_ord", "page", "body")))

    def landings(self, before_batch: int | None = None) -> DataFrame | None:
        df = self._read(self.landings_path, classify_landings(self._no_pages()))
        if df is not None and before_batch is not None:
            df = df.where(F.col("batch_id") < before_batch)
        return df

    def nodes(self) -> DataFrame | None:
        return self._read(self.nodes_path, self.flattened(self._no_pages()))

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's new landings and their flattened nodes under its batch id."""
        fresh = batch.dropDuplicates(["fetch_id"])
        known = self.landings(before_batch=batch_id)
        if known is not None:
            fresh = fresh.join(known.select("fetch_id"), "fetch_id", "left_anti")
        info = classify_landings(fresh).withColumn("batch_id", F.lit(batch_id))
        nodes = self.flattened(fresh).withColumn("batch_id", F.lit(batch_id))
        for df, path in ((nodes, self.nodes_path), (info, self.landings_path)):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(path))

    def accepted(self, policy: str = STRICT) -> DataFrame:
        """Accepted pages over every stored landing (run, category, page, fetch id, fetched_at)."""
        lands = self.landings().where(F.col("page") < self.max_pages).drop("batch_id")
        counting = counting_landings(lands).withColumn("_fails", page_fails(policy))
        stop = F.min(F.when(F.col("_fails"), F.col("page"))).over(Window.partitionBy("run_id", "category"))
        return (counting.withColumn("_stop", stop)
                .where(F.col("_stop").isNull() | (F.col("page") < F.col("_stop")))
                .select("fetch_id", "fetched_at"))

    def flat_rows(self, policy: str = STRICT) -> DataFrame:
        """Flattened rows of accepted pages, each with fetched_at of its page's landing."""
        nodes = self.nodes().drop("batch_id")
        return nodes.join(self.accepted(policy), "fetch_id", "inner").select(*FLAT_COLUMNS, "fetched_at")

    def deal_alerts(self) -> DataFrame | None:
        """Every alert raised so far with the batch that raised it."""
        no_listings = dedup_listings(self.flattened(self._no_pages()).select(*BUILT_COLUMNS))
        return self._read(f"{self.root}/deal_alerts", deal_alert_rows(no_listings))

    def publish(self, name: str, df: DataFrame) -> None:
        df.write.parquet(next_version(f"{self.root}/{name}"))

    def table(self, name: str) -> DataFrame | None:
        cur = current_version(self.spark, f"{self.root}/{name}")
        return self.spark.read.parquet(cur) if cur else None


def first_seen(flat: DataFrame) -> DataFrame:
    """Per listing id: first collection time and place, sightings and runs."""
    rows = flat.where(F.col("listing_id").isNotNull())
    return rows.groupBy("listing_id").agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.min(F.struct("fetched_at", "run_id", "category_ord", "page", "pos", "category")).alias("_first"),
        F.count(F.lit(1)).alias("n_sightings"),
        F.count_distinct("run_id").alias("n_runs"),
    ).select("listing_id", "first_seen_at", F.col("_first.run_id").alias("first_run_id"),
             F.col("_first.category").alias("first_category"), "n_sightings", "n_runs")


def deal_alert_rows(listings: DataFrame, threshold: int = DEAL_ALERT_SCORE) -> DataFrame:
    return (reports.scored_deals(listings).where(F.col("deal_score") >= threshold)
            .select("listing_id", "run_id", "category", "title", "brand", "price", "discount_pct", "deal_score"))


def run_page_ingest(spark: SparkSession, source: str, root: str, checkpoint: str,
                    outputs: tuple[str, ...] = ("listings",), max_files_per_trigger: int | None = None) -> PageStore:
    """Stream landed pages into a PageStore and rebuild the requested tables after each batch.

    outputs may name: listings (the deduplicated listing table), first_seen,
    market_overview and deal_alerts (appended, one alert per listing ever).
    """
    store = PageStore(spark, root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.add_batch(batch, batch_id)
        flat = store.flat_rows()
        listings = None
        if {"listings", "market_overview", "deal_alerts"} & set(outputs):
            store.publish("listings", dedup_listings(flat.select(*BUILT_COLUMNS)))
            listings = store.table("listings")
        if "first_seen" in outputs:
            store.publish("first_seen", first_seen(flat))
        if "market_overview" in outputs:
            store.publish("market_overview", reports.market_overview(listings))
        if "deal_alerts" in outputs:
            alerts = deal_alert_rows(listings)
            known = store.deal_alerts()
            if known is not None:
                alerts = alerts.join(known.where(F.col("batch_id") < batch_id).select("listing_id"),
                                     "listing_id", "left_anti")
            (alerts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/deal_alerts"))

    _run(read_page_stream(spark, source, max_files_per_trigger), checkpoint, on_batch)
    return store


def fresh_stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new store folder and checkpoint folder for one run of a streaming job."""
    run = uuid.uuid4().hex
    return work_dir(spark, "streams", name, run, "store"), work_dir(spark, "streams", name, run, "checkpoint")
