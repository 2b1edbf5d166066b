"""Column expressions shared by the operators: exact rounding, text rules and scores."""

from resalelens.functions.numeric import (
    cents,
    exact_mean,
    exact_ratio,
    to_money,
)
from resalelens.functions.text import (
    is_branded,
    subcategory_label,
)
from resalelens.functions.scores import (
    deal_score,
    simple_deal_score,
    price_band,
    price_tier,
)

__all__ = [
    "cents", "exact_mean", "exact_ratio", "to_money",
    "is_branded", "subcategory_label",
    "deal_score", "simple_deal_score", "price_band", "price_tier",
]
