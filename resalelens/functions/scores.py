"""Scores and bands that rank listings against their peers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deal score: discount weight, price tiers as (upper bound, points), points below every
# tier, and the bonus for a new item.
DISCOUNT_WEIGHT = 0.6
DEAL_TIERS = ((100, 30), (200, 20), (500, 10))
DEAL_FALLBACK = 0
NEW_ITEM_BONUS = 10
# The short report's simpler tiers: 30 points under 100, otherwise 10.
SIMPLE_DEAL_TIERS = ((100, 30),)
SIMPLE_DEAL_FALLBACK = 10

# Price tiers of the market summary, as (upper bound, label), then the label above them.
PRICE_TIERS = ((200, "popular"), (500, "mid"))
TOP_TIER = "premium"

# Bands against a group mean: under 0.7 x mean, under the mean, under 1.3 x mean, above.
BAND_LOW, BAND_HIGH = 0.7, 1.3
BANDS = ("far_below", "below", "average", "above")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def deal_score(discount_pct="discount_pct", price="price", is_used="is_used",
               weight: float = DISCOUNT_WEIGHT, tiers=DEAL_TIERS,
               fallback: int = DEAL_FALLBACK, new_bonus: int = NEW_ITEM_BONUS) -> Column:
    """Discount times weight, plus the first tier the price is under, plus the new-item bonus.

    Exact decimal arithmetic rounded half away from zero to one decimal; NULL when the
    discount is NULL. A NULL price earns the fallback points; a NULL condition no bonus.
    """
    p = _c(price)
    points = None
    for bound, pts in tiers:
        points = (F.when(p < bound, F.lit(pts)) if points is None
                  else points.when(p < bound, F.lit(pts)))
    points = points.otherwise(F.lit(fallback))
    bonus = F.when(_c(is_used) == F.lit(False), F.lit(new_bonus)).otherwise(F.lit(0))
    raw = _c(discount_pct).cast("decimal(18,2)") * F.lit(weight).cast("decimal(2,1)") + points + bonus
    return F.round(raw, 1).cast("decimal(18,1)")


def simple_deal_score(discount_pct="discount_pct", price="price", is_used="is_used") -> Column:
    """The short report's score: 30 points under a price of 100, else 10, plus the bonus."""
    return deal_score(discount_pct, price, is_used, tiers=SIMPLE_DEAL_TIERS,
                      fallback=SIMPLE_DEAL_FALLBACK)


def price_band(price_times_count: Column, group_sum: Column) -> Column:
    """Band of a price against an exact group mean sum/count, with strict bounds.

    Passing price*count and the group sum (both in cents) keeps the comparison exact. A
    NULL price or mean is 'above', as the last branch.
    """
    pc, s = price_times_count, group_sum
    lo, hi = int(BAND_LOW * 10), int(BAND_HIGH * 10)
    return (F.when(pc * 10 < s * lo, F.lit(BANDS[0]))
            .when(pc < s, F.lit(BANDS[1]))
            .when(pc * 10 < s * hi, F.lit(BANDS[2]))
            .otherwise(F.lit(BANDS[3])))


def price_tier(price="price", tiers=PRICE_TIERS, top: str = TOP_TIER) -> Column:
    """Tier label of a price: the first tier whose bound it is under; NULL for a NULL price."""
    p = _c(price)
    out = None
    for bound, label in tiers:
        out = F.when(p < bound, F.lit(label)) if out is None else out.when(p < bound, F.lit(label))
    return F.when(p.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(F.lit(top)))
