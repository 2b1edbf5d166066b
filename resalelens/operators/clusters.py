"""Relisted items: listing ids one store has put up more than once under the same title.

Ids and (store, normalised title) groups form a bipartite graph; clusters are its
connected components. Every id links to the smallest id of its group, so a group is never
expanded into all pairs of its ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalelens.operators.components import connected_components
from resalelens.session import checkpoint_dir


def relist_links(listings: DataFrame) -> DataFrame:
    """Distinct (listing_id, group) memberships; a group is a store and a non-empty title."""
    title = F.lower(F.regexp_replace(F.col("title"), r"^\s+|\s+$", ""))
    return (listings.where(F.col("listing_id").isNotNull() & F.col("store_path").isNotNull())
            .select("listing_id", F.struct(F.col("store_path"), title.alias("t")).alias("grp"))
            .where(F.col("grp.t").isNotNull() & (F.col("grp.t") != F.lit("")))
            .distinct())


def relisted_item_clusters(listings: DataFrame) -> DataFrame:
    """Ids in components of two or more ids, with the component's smallest id and size."""
    checkpoint_dir(listings.sparkSession)
    links = relist_links(listings)
    lowest = links.groupBy("grp").agg(F.min("listing_id").alias("lowest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    comp = connected_components(links.join(lowest, "grp"), "listing_id", "lowest")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("listing_id"), F.col("component").alias("cluster_id"), "cluster_size")
