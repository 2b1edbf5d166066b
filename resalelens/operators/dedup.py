"""First-arrival deduplication.

Keeping "the first row" needs an explicit order: rows come in no particular order, so the
kept row is the one with the smallest arrival tuple. Written as a min over a struct, the
work is an aggregate with a map-side partial step: a listing id repeated on a third of all
rows collapses inside each input partition before anything is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalelens.schemas import ARRIVAL


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest `order` tuple, columns unchanged.

    NULL keys form one group. `order` should identify a row within its key (ties between
    rows equal in `order` are broken by the remaining columns, so the result is stable).
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_row")
    out = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return out.select(*[F.col(c) for c in keys], *[F.col("_row")[c].alias(c) for c in order + rest]) \
        .select(*df.columns)


def dedup_listings(df: DataFrame, key: str = "listing_id", order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Keep the first arrival of each listing id; all NULL ids give one row."""
    return first_by(df, [key], list(order))
