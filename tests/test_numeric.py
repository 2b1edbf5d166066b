"""Exact rounding: half away from zero on the exact quotient, fast and wide paths agree."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from resalelens.functions.numeric import exact_mean, exact_ratio


def _expected(n, d, scale):
    if d == 0:
        return None
    return (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 15, 10 ** 15), st.integers(-10 ** 6, 10 ** 6)),
                min_size=20, max_size=60),
       st.sampled_from([0, 1, 2]))
def test_exact_ratio_matches_decimal_rounding(spark, pairs, scale):
    df = spark.createDataFrame([(str(n), str(d)) for n, d in pairs], "n string, d string") \
        .select(F.col("n").cast("decimal(38,0)").alias("n"), F.col("d").cast("decimal(38,0)").alias("d"))
    out = df.select(exact_ratio(F.col("n"), F.col("d"), scale, out_scale=scale).alias("wide"),
                    exact_ratio(F.col("n"), F.col("d"), scale, out_scale=scale,
                                fast=(F.col("n"), F.col("d"))).alias("fast")).collect()
    for (n, d), row in zip(pairs, out):
        want = _expected(n, d, scale)
        assert row["wide"] == want
        assert row["fast"] == want


@pytest.mark.parametrize("values,want", [
    (["0.01", "0.00", "0.00", "0.00"], "0.00"),   # 0.0025 rounds down
    (["0.01", "0.01", "0.00", "0.00"], "0.01"),   # 0.005 rounds up, away from zero
    (["-0.01", "-0.01", "0.00", "0.00"], "-0.01"),
    (["6.25"], "6.25"),
])
def test_exact_mean_rounds_once(spark, values, want):
    df = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast("decimal(18,2)").alias("v"))
    assert df.agg(exact_mean("v").alias("m")).first()["m"] == Decimal(want)
