"""Stored tables that SQL reads by name, in this session and in later ones.

`publish` replaces a table; `merge` and `merge_buckets` fold new rows into it. A later session calls `open_tables`
once for the source and then queries the names with SQL.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from resalelens.sinks.names import Overtaken, current, folder_of, names_in, replace, switch

_BUCKET = "_bucket"


def _write(df: DataFrame, folder: str, partition_by: Sequence[str], schema: StructType) -> dict:
    """Partition columns are text and stored behind a mark, as a folder name can't tell '' from NULL."""
    marked = df.withColumns({c: F.concat(F.lit("="), F.col(c)) for c in partition_by}) if partition_by else df
    writer = marked.write.partitionBy(*partition_by) if partition_by else marked.write
    writer.parquet(folder)
    return {"schema": schema.jsonValue(), "partition_by": list(partition_by)}


def _read(spark: SparkSession, schema: StructType, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _open(spark: SparkSession, base: str, name: str, entry: dict) -> DataFrame:
    schema, marked = StructType.fromJson(entry["schema"]), entry["partition_by"]
    folders = entry["buckets"].values() if "buckets" in entry else [entry["folder"]]
    rows = _read(spark, schema, [f"{base}/{f}" for f in folders])
    rows.select(*[F.substring(c, 2, 2**31 - 1).alias(c) if c in marked else F.col(c) for c in schema.fieldNames()]).createOrReplaceTempView(name)
    return spark.table(name)


def publish(df: DataFrame, name: str, partition_by: Sequence[str] = (), schema: StructType | None = None, source: str = "") -> DataFrame:
    """Stores df under `name`, replacing the previous version; returns the stored table.

    Filters on a partition column of the stored table prune to that column's folders. Tables of
    different sources (folders of landed data) are kept apart.
    """
    base = folder_of(df.sparkSession, "tables", name, source)
    replace(df.sparkSession, base, lambda folder: _write(df, folder, partition_by, schema or df.schema))
    return stored_table(df.sparkSession, name, source)


def merge(new: DataFrame, name: str, fold: Callable[[DataFrame], DataFrame], source: str = "") -> DataFrame:
    """Folds rows into the table `name`: it becomes `fold` of its rows and the new ones together.

    If another writer is faster, the fold runs again on that writer's table, so no update is lost.
    """
    spark, base = new.sparkSession, folder_of(new.sparkSession, "tables", name, source)
    while True:
        number, entry = current(spark, base)
        rows = new if entry is None else _open(spark, base, name, entry).select(*new.columns).unionByName(new)
        folder = uuid.uuid4().hex
        entry = _write(fold(rows), f"{base}/{folder}", (), new.schema) | {"folder": folder}
        try:
            switch(spark, base, entry, number)
            return stored_table(spark, name, source)
        except Overtaken:
            continue


def merge_buckets(new: DataFrame, name: str, key: str, fold: Callable[[DataFrame], DataFrame], source: str = "", buckets: int = 16) -> DataFrame:
    """As `merge`, for large tables and small batches: only what shares a bucket with the new rows is read and written.

    Rows go to buckets by the hash of `key`, and `fold` must treat every key by itself. The number of
    buckets is set when the table is first written: more of them spare small batches more work, and each
    costs a file. A large bucket is written by several tasks.
    """
    spark, base = new.sparkSession, folder_of(new.sparkSession, "tables", name, source)
    while True:
        number, entry = current(spark, base)
        held, count = ({}, buckets) if entry is None else (entry["buckets"], entry["bucket_count"])
        bucket = F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
        rows, touched = new, set()
        if held:
            touched = {str(r[0]) for r in new.select(bucket).distinct().collect()}
            old = _read(spark, StructType.fromJson(entry["schema"]), [f"{base}/{held[b]}" for b in sorted(touched & held.keys())])
            rows = old.select(*new.columns).unionByName(new)
        folder, folded = uuid.uuid4().hex, fold(rows)
        folded.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(f"{base}/{folder}")
        written = {f.split("=")[1]: f"{folder}/{f}" for f in names_in(spark, f"{base}/{folder}") if f.startswith(_BUCKET)}
        entry = {"schema": folded.schema.jsonValue(), "partition_by": [], "bucket_count": count,
                 "buckets": {b: f for b, f in held.items() if b not in touched} | written}
        try:
            switch(spark, base, entry, number)
            return stored_table(spark, name, source)
        except Overtaken:
            continue


def stored_table(spark: SparkSession, name: str, source: str = "") -> DataFrame:
    """The current version of a stored table, also registered for SQL under its name."""
    base = folder_of(spark, "tables", name, source)
    _, entry = current(spark, base)
    if entry is None:
        raise LookupError(f"no table {name!r} is stored for {source!r}")
    return _open(spark, base, name, entry)


def open_tables(spark: SparkSession, source: str = "") -> list[str]:
    """Registers all stored tables of a source for SQL; returns their names."""
    names = sorted(names_in(spark, folder_of(spark, "tables", source=source)))
    return [n for n in names if current(spark, folder_of(spark, "tables", n, source))[1] is not None and stored_table(spark, n, source)]
