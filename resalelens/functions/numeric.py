"""Exact quotients rounded half away from zero.

Spark's avg over a decimal rounds once at six places and round() rounds again, so a mean
just under a half can come out one digit high. Every rounded figure here is computed as an
integer quotient instead: numerator and denominator are exact integers (money in cents,
counts), and the rounding happens once, on the exact value.

Per-row quotients have a 64-bit fast path: Spark computes wide decimals with
java.math.BigDecimal, several times slower than long arithmetic. The fast path runs in
long arithmetic where its operands are range-checked to be safe, and the exact decimal
form is evaluated only for a row whose fast result is NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"
# Below this magnitude a long converts to double and back without loss.
_EXACT_DOUBLE = 2 ** 52
# Amounts below this many units convert to cents through a double without loss.
_EXACT_CENTS = 10 ** 13


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents(col) -> Column:
    """A decimal(18,2) amount (or a sum of such amounts) as exact integer cents (decimal)."""
    return _c(col).cast("decimal(38,2)") * 100


def cents_long(col) -> Column:
    """A decimal(18,2) amount as integer cents in a long; NULL for NULL."""
    c = _c(col)
    # rint is exact here: an amount with two decimals times 100 lies within far less than
    # half a unit of its integer, and unlike round() on a double it needs no BigDecimal.
    return (F.when(F.abs(c) < _EXACT_CENTS, F.rint(c.cast("double") * 100).cast("bigint"))
            .otherwise((c * 100).cast("bigint")))


def _half_away_div(num: Column, den: Column) -> Column:
    """Integer num/den rounded half away from zero; NULL when den is 0 or either is NULL."""
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (magnitude * sign).cast(_WIDE))


def _exact(num: Column, den: Column, scale: int, out_scale: int) -> Column:
    q = _half_away_div(num.cast(_WIDE) * (10 ** scale), den)
    return (q / F.lit(10 ** scale)).cast(f"decimal(18,{out_scale})")


def _fast(num: Column, den: Column, scale: int, out_scale: int) -> Column:
    """The same quotient in long arithmetic, for |num * 10^scale| < 2^52 and
    0 < |den| < 2^61 (else NULL, and the exact form is used).

    Under those bounds no step overflows, and the rounded quotient converts to double and
    back exactly.
    """
    n_bound = _EXACT_DOUBLE // (10 ** scale)
    in_range = (num.try_cast("bigint").between(-n_bound, n_bound)
                & den.try_cast("bigint").between(-(2 ** 61), 2 ** 61) & (den != 0))
    n = num.cast("bigint") * (10 ** scale)
    d = den.cast("bigint")
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(in_range, ((magnitude * sign).cast("double") / (10 ** scale)).cast(f"decimal(18,{out_scale})"))


def exact_ratio(num: Column, den: Column, scale: int, out_scale: int | None = None,
                fast: tuple[Column, Column] | None = None) -> Column:
    """num / den rounded half away from zero to `scale` decimals, as decimal(18, out_scale).

    num and den must be integer-valued (use cents() for money); NULL when den is 0 or
    NULL. `fast` may give the same numerator and denominator as 64-bit expressions built
    with try_ operations; they are used wherever they did not overflow.
    """
    out_scale = scale if out_scale is None else out_scale
    exact = _exact(num, den, scale, out_scale)
    if fast is None:
        return exact
    return F.coalesce(_fast(fast[0], fast[1], scale, out_scale), exact)


def exact_mean(col, scale: int = 2) -> Column:
    """Aggregate: exact mean of the non-null values of a decimal(18,2) column, rounded."""
    c = _c(col)
    return exact_ratio(F.sum(cents(c)), F.count(c) * 100, scale)


def number_to_money(value) -> Column:
    """A JSON number (a VARIANT) as decimal(18,2); NULL for anything else, a number in quotes included."""
    v = _c(value)
    return F.when(F.schema_of_variant(v).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(v, "$", "decimal(18,2)"))


def to_money(col) -> Column:
    """Parse a text or number into decimal(18,2); NULL when it is not a number."""
    return _c(col).try_cast("decimal(18,2)")
