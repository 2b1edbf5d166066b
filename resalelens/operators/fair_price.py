"""A fair current price learned from brand, subcategory, size and condition.

The model is additive in log price: a global level plus one effect per brand,
subcategory, size and condition, each a shrunken mean of what the other effects leave
unexplained (backfitting). Listings are read once, into counts and sums per combination of
the four values; every sweep then works on these. A rare brand's effect is pulled toward
zero instead of trusting a few rows. A listing is flagged when its price is far below its
fair price.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalelens.operators.dedup import dedup_listings
from resalelens.operators.joins import known_size
from resalelens.session import checkpoint_dir

FACTORS = ("brand", "subcategory", "size", "condition")
# Prior weight, in rows, that pulls each group's effect toward zero.
SHRINKAGE = 5.0
SWEEPS = 4
# A listing priced under this share of its fair price is flagged.
FAR_BELOW_RATIO = 0.6


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("condition", F.when(F.col("is_used"), F.lit("used")).otherwise(F.lit("new")))


def training_rows(listings: DataFrame) -> DataFrame:
    """First arrivals with a positive price, as log price and the factor columns."""
    return priced_rows(dedup_listings(listings))


def priced_rows(firsts: DataFrame) -> DataFrame:
    return _features(firsts).where(F.col("price") > 0).select("listing_id", *FACTORS, F.log(F.col("price").cast("double")).alias("y"))


def with_effects(rows: DataFrame, effects: dict[str, DataFrame]) -> tuple[DataFrame, Column]:
    """`rows` with a column of effects per factor, and the sum of these columns (0 for values never seen)."""
    for f, effect in effects.items():
        rows = rows.join(effect, rows[f].eqNullSafe(effect[f]), "left").drop(effect[f])
    return rows, sum((F.coalesce(F.col(f"e_{f}"), F.lit(0.0)) for f in effects), F.lit(0.0))


def fit_fair_price(train: DataFrame, sweeps: int = SWEEPS, shrinkage: float = SHRINKAGE) -> dict:
    """Fit the additive model; returns the global level and one effect table per factor."""
    checkpoint_dir(train.sparkSession)
    groups = train.groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("total")).checkpoint()
    level = groups.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    effects: dict[str, DataFrame] = {}
    for _ in range(sweeps):
        for f in FACTORS:
            scored, others = with_effects(groups, {g: e for g, e in effects.items() if g != f})
            unexplained = F.col("total") - F.col("n") * (F.lit(level) + others)
            effects[f] = known_size(scored.groupBy(f).agg((F.sum(unexplained) / (F.sum("n") + F.lit(shrinkage))).alias(f"e_{f}")))
    return {"level": level, "effects": effects}


def predict_fair_price(model: dict, listings: DataFrame) -> DataFrame:
    """Attach fair_price (exp of the fitted log price) to listing rows."""
    out, effect = with_effects(_features(listings), model["effects"])
    return (out.withColumn("fair_price", F.round(F.exp(F.lit(model["level"]) + effect), 2).cast("decimal(18,2)"))
            .drop(*[f"e_{f}" for f in FACTORS]))


def fair_price_flags(listings: DataFrame, model: dict | None = None,
                     far_below: float = FAR_BELOW_RATIO) -> DataFrame:
    """Each first-arrival listing with its fair price, price ratio and a far-below flag."""
    checkpoint_dir(listings.sparkSession)
    firsts = dedup_listings(listings).checkpoint()
    model = model or fit_fair_price(priced_rows(firsts))
    scored = predict_fair_price(model, firsts)
    ratio = F.when(F.col("fair_price") > 0, F.col("price") / F.col("fair_price"))
    return scored.select(
        "listing_id", "title", "brand", "subcategory", "size", "is_used", "price", "fair_price",
        F.round(ratio, 3).cast("double").alias("price_ratio"),
        F.coalesce(ratio < F.lit(far_below), F.lit(False)).alias("is_far_below"))
