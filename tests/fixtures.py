"""Small listing tables built by the tests. All rows are made up for the tests."""

from decimal import Decimal

from resalelens.schemas import LISTING_ROWS

# Nine invented listings exercising the report rules: bands at exactly 0.7x, 1x and 1.3x a
# mean, price-tier bounds, a price tie, unbranded rows, a zero mean, a 6.25 discount and a
# price rise.
NINE = [
    # id, brand, list_price, price, discount_pct, has_discount, is_used, subcategory
    ("1", "alfa", "100", "70", "30.0", True, True, "mocas-roupas-vestidos"),
    ("2", "alfa", "100", "100", "0.0", False, False, "mocas-roupas-vestidos"),
    ("3", "beta", "160", "130", "18.8", True, True, "mocas-roupas-vestidos"),
    ("4", "gama", "625", "500", "20.0", True, False, "mocas-roupas-casacos-longos"),
    ("5", "sem marca", "500", "500", "0.0", False, True, "mocas-roupas-casacos-longos"),
    ("6", "beta", "250", "200", "20.0", True, True, "mocas-roupas-casacos-longos"),
    ("7", "delta", "0", "0", "0.0", False, True, "brindes"),
    ("8", "sem marca", "16", "15", "6.3", True, True, "camisetas"),
    ("9", "delta", "20", "25", "-25.0", False, False, "camisetas"),
]


def listing(listing_id, brand, list_price, price, discount_pct, has_discount, is_used, subcategory,
            pos=0, run_id=1, category="feminino-roupas", title=None, store_path="", seller=""):
    def money(v):
        return None if v is None else Decimal(v).quantize(Decimal("0.01"))
    return (listing_id, title if title is not None else f"item {listing_id}", brand, money(list_price), money(price),
            money(discount_pct), has_discount, "M", False, is_used, seller, store_path, subcategory, category, "",
            run_id, 0, 0, pos)


def nine_listings(spark):
    rows = [listing(*r, pos=i) for i, r in enumerate(NINE)]
    return spark.createDataFrame(rows, LISTING_ROWS)
