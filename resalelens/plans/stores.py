"""Tables kept up to date by merging runs into them.

The folds are associative and idempotent, so merging runs one at a time, in parts, or twice yields
the same table. A merge rewrites only the buckets of the listings that it brings.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from resalelens.operators import history
from resalelens.sinks.tables import merge_buckets

_VERSION_PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest completely written version folder under base, or None."""
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return None
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith(_VERSION_PREFIX) and fs.exists(st.getPath().suffix("/_SUCCESS")):
            done.append((name, st.getPath().toString()))
    return max(done)[1] if done else None


def next_version(base: str) -> str:
    return f"{base.rstrip('/')}/{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def merge_runs_into_latest(listings: DataFrame, runs: DataFrame, source: str = "", buckets: int = 16) -> DataFrame:
    """Upsert the sightings of listing rows into the table `latest_listings` by listing id."""
    state = history.latest_state(listings, runs)
    return merge_buckets(state, "latest_listings", "listing_id", history.merge_latest, source, buckets).select(*history.LATEST_COLUMNS)


def merge_runs_into_history(listings: DataFrame, runs: DataFrame, source: str = "", buckets: int = 16) -> DataFrame:
    """Merge runs into the stored sightings (`listing_sightings`) and return the versions they imply.

    Each sighting is stored with its version, so a version is closed in the merge that brings its
    successor. Sightings are keyed by listing and run: merging a run twice, or late, changes nothing else.
    """
    def fold(sights: DataFrame) -> DataFrame:
        return history.mark_versions(history.first_by_key(sights))

    return history.opened_versions(merge_buckets(history.sightings(listings, runs), "listing_sightings", "listing_id", fold, source, buckets))
