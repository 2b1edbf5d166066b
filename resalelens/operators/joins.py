"""Where rows are worked on: joins that leave a large table in place, and small files spread over all cores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalelens.session import checkpoint_dir

MOST_BROADCAST = 1_000_000


def known_size(small: DataFrame, most_rows: int = MOST_BROADCAST) -> DataFrame:
    """`small`, computed once and counted: sent to every task up to `most_rows` rows, so that the large side of a
    join stays where it is. Above that the join shuffles both sides."""
    checkpoint_dir(small.sparkSession)
    stored = small.checkpoint()
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def spread(table: DataFrame, scanned: DataFrame) -> DataFrame:
    """`table` over all cores if the file scan `scanned` has fewer tasks than that, as with one small file.

    Worth it before costly work per row. Large tables have more tasks than cores and stay where they are.
    """
    cores = scanned.sparkSession.sparkContext.defaultParallelism
    return table.repartition(cores) if scanned.rdd.getNumPartitions() < cores else table
