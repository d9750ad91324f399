"""Exact decimal arithmetic with half-away-from-zero rounding.

Stored rates are decimal(18,8). Every derived number (averages, variances, ratios,
percentages, converted amounts) is computed on integer "ticks" (the unscaled value of a
decimal) in decimal(38,0), divided exactly with integer division, and only then turned
back into a decimal. This makes results independent of floating-point noise and of the
tie rule of any particular engine: a tie always rounds away from zero.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INT = DecimalType(38, 0)


def as_int(col: Column) -> Column:
    """Cast an integral column to decimal(38,0), the type all tick arithmetic uses."""
    return col.cast(INT)


def ticks(col: Column, scale: int = 8) -> Column:
    """Unscaled integer of a decimal column at `scale` places, as decimal(38,0).

    `scale` must be at least the column's own scale, so the product is integral.
    """
    return (col * F.lit(10**scale)).cast(INT)


def idiv(num: Column, den: Column) -> Column:
    """Exact integer division truncated toward zero; the quotient must fit a bigint."""
    return F.call_function("div", as_int(num), as_int(den))


# Integer division returns a bigint; larger quotients are divided in two steps.
_BIGINT_QUOTIENT = 9.0e18


def _wide_div(num: Column, den: Column) -> Column:
    """Exact integer division of non-negative numbers whose quotient exceeds a bigint:
    first the part above 10^18, then the rest."""
    step = den * F.lit(10**18)
    return (as_int(idiv(num, step)) * F.lit(10**18) + as_int(idiv(num % step, den))).cast(INT)


def _rarely(f: Callable[..., Column], *args: Column) -> Column:
    """f(*args), for a path that few rows take.

    Spark compiles neither the function of an array nor the row loop around it into one
    large method. A method with every exact path in it is too large for the JVM to
    optimise, and slows down all rows.
    """
    given = F.struct(*(a.alias(f"a{i}") for i, a in enumerate(args)))
    return F.transform(F.array(given), lambda x: f(*(x[f"a{i}"] for i in range(len(args)))))[0]


def _clear_of_tie(q: Column) -> Column:
    """True when a double approximation `q` of a quotient is provably on the same side
    of every rounding tie as the exact value.

    A double quotient of two doubles converted from integers is within 4.4e-16 * |q|
    of the exact one; the margin below is more than twice that, so when q is that far
    from a half-integer, rounding q and rounding the exact value agree.
    """
    a = F.abs(q)
    margin = a * F.lit(1e-15) + F.lit(1e-9)
    return F.abs(a - F.floor(a) - F.lit(0.5)) > margin


def _exact_round_div(num: Column, den: Column) -> Column:
    """`round_div` in integers alone."""
    q = num.cast("double") / den.cast("double")
    twice, whole = as_int(F.abs(num) * 2 + den), as_int(den * 2)
    mag = F.when(F.abs(q) < F.lit(_BIGINT_QUOTIENT), as_int(idiv(twice, whole))).otherwise(_wide_div(twice, whole))
    return F.when(num < 0, -mag).otherwise(mag)


def round_div(num: Column, den: Column, near: Column | None = None) -> Column:
    """num / den rounded half away from zero to a whole number, as decimal(38,0).

    `den` must be positive; `num` may have any sign. Nulls propagate. Most rows are
    settled in double precision; rows whose quotient lies near a tie, or is too large for
    a double to tell, take the exact integer path. `near` is the quotient in doubles, if a
    column holds it already; it is read several times.
    """
    num = as_int(num)
    den = as_int(den)
    q = num.cast("double") / den.cast("double") if near is None else near
    fast = (F.signum(q) * F.floor(F.abs(q) + F.lit(0.5))).cast("long")
    exact = _rarely(_exact_round_div, num, den)
    # Beyond 10^15 a double does not hold halves.
    return F.when((F.abs(q) < F.lit(1e15)) & _clear_of_tie(q), as_int(fast)).otherwise(exact)


def sqrt_round(m: Column, n: Column, near: Column | None = None) -> Column:
    """sqrt(m) / n rounded half away from zero to a whole number (bigint), m >= 0, n > 0.

    A double square root gives a candidate, accepted when it is clear of a tie (see
    `_clear_of_tie`; the square root adds at most one more rounding); otherwise two
    integer comparisons correct it, so the result is exact even on ties. `near` is the
    double candidate, if a column holds it already.
    """
    m = as_int(m)
    n = as_int(n)
    x = F.sqrt(m.cast("double")) / n.cast("double") if near is None else near
    r = F.floor(x + F.lit(0.5)).cast("long")
    return (
        F.when(m.isNull() | n.isNull(), F.lit(None).cast("long"))
        .when(_clear_of_tie(x), r)
        .otherwise(_rarely(_nearest_root, m, n, r))
    )


def _nearest_root(m: Column, n: Column, r: Column) -> Column:
    """The whole number nearest to sqrt(m) / n, from a candidate that is off by 1 at most."""
    two_r = as_int(r) * 2
    four_m = m * 4
    n2 = n * n
    below = (two_r - 1) * (two_r - 1) * n2
    above = (two_r + 1) * (two_r + 1) * n2
    return F.when((r > 0) & (four_m < below), r - 1).when(four_m >= above, r + 1).otherwise(r)


def from_ticks(col: Column, scale: int, precision: int = 18) -> Column:
    """Turn an integer tick count back into decimal(precision, scale), exactly.

    Results of up to 18 digits come from bigint ticks; wider ones keep every digit that
    fits the type.
    """
    if precision > 20:
        if scale <= 6:
            return (col.cast(INT) / F.lit(Decimal(10**scale))).cast(DecimalType(precision, scale))
        return (col.cast(DecimalType(37 - scale, 0)) * F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale, scale))).cast(DecimalType(precision, scale))
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale, scale)) if scale else F.lit(1)
    return (col.cast(DecimalType(19, 0)) * unit).cast(DecimalType(precision, scale))


def printed_decimal(col: Column) -> Column:
    """A double read as the decimal it prints as (e.g. 9.74684), at 18 places.

    Spark converts a double to decimal through its shortest decimal string, so a rate
    fetched as JSON text keeps exactly the digits it was published with.
    """
    return col.cast(DecimalType(38, 18))


def divide_money(amount: Column, rate: Column) -> Column:
    """amount (decimal(18,2)) / rate (decimal(18,8)) rounded half away from zero to 2 places.

    Most rows are settled in doubles: four roundings leave an error below 4.5e-16 of the
    quotient, so cents that are clear of a tie are exact. The others, and amounts beyond
    10^13, take the exact integer path. Result: decimal(38,2).
    """
    cents = amount.cast("double") * F.lit(100.0) / F.nullif(rate.cast("double"), F.lit(0.0))
    whole = (F.signum(cents) * F.floor(F.abs(cents) + F.lit(0.5))).cast("long")
    fast = (whole.cast(DecimalType(15, 0)) * F.lit(Decimal("0.01")).cast(DecimalType(2, 2))).cast(DecimalType(38, 2))
    exact = _rarely(lambda a, r: from_ticks(_exact_round_div(as_int(ticks(a, 2) * F.lit(10**8)), ticks(r)), 2, 38), amount, rate)
    return F.when((F.abs(cents) < F.lit(1e15)) & _clear_of_tie(cents), fast).otherwise(exact)
