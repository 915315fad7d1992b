"""Column expressions shared by staging, marts, studies and serving queries.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from metroframe import spec


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: str | Column) -> Column:
    """True for null and for NaN: both count as an absent measurement."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero on the decimal value of a double.

    Spark's ``round`` on doubles works on the shortest decimal form of the
    value, so 1.005 rounds to 1.01 and 0.125 to 0.13.  NaN and infinities
    pass through unchanged.
    """
    return F.round(col_of(c), digits)


def exact_mean(c: str | Column, scale: int = 2) -> Column:
    """Mean of values that carry at most ``scale`` decimals, computed exactly.

    Percent columns are already rounded to two decimals; averaging them as
    decimals keeps ties such as (85.12 + 85.13) / 2 = 85.125 exact, so that the
    following half-up rounding does not depend on binary summation error.
    """
    return F.avg(col_of(c).cast(f"decimal(24,{scale})")).cast("double")


def pct(fraction: str | Column, digits: int = 2) -> Column:
    """A 0-1 fraction as a percent rounded half up."""
    return round_half_up(col_of(fraction) * 100, digits)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is null or zero (never raises under ANSI)."""
    return F.try_divide(col_of(num), col_of(den))


def day_type_label(day_type: str | Column) -> Column:
    """1 -> 'weekday'; anything else, null included, -> 'weekend'."""
    return F.when(col_of(day_type) == spec.WEEKDAY, "weekday").otherwise("weekend")


def reliability_tier(otp_pct: str | Column, reliable: float = spec.RELIABLE_FLOOR,
                     at_risk: float = spec.AT_RISK_FLOOR, unknown: str | None = None) -> Column:
    """Tier of an OTP percent; null OTP gives ``unknown`` (or 'poor' when None)."""
    c = col_of(otp_pct)
    tier = (F.when(c >= reliable, "reliable")
            .when(c >= at_risk, "at_risk")
            .otherwise("poor"))
    if unknown is not None:
        tier = F.when(c.isNull(), unknown).otherwise(tier)
    return tier


def recovery_tier(ratio: str | Column, floors: Sequence[float] = spec.RECOVERY_FLOORS) -> Column:
    c = col_of(ratio)
    full, nearly, lagging = floors
    return (F.when(c >= full, "fully_recovered")
            .when(c >= nearly, "nearly_recovered")
            .when(c >= lagging, "lagging")
            .otherwise("depressed"))


def month_label(period: str | Column) -> Column:
    """A date as its 'yyyy-MM' month label."""
    return F.date_format(col_of(period), "yyyy-MM")


def clamp(c: str | Column, low: float, high: float) -> Column:
    return F.least(F.greatest(col_of(c), F.lit(low)), F.lit(high))


def marker_size(ridership: str | Column) -> Column:
    """Map marker radius: 3 for no ridership, else sqrt(ridership) / 40 clamped to 4..20."""
    c = col_of(ridership)
    return (F.when(c.isNull() | (c <= 0), F.lit(3.0))
            .otherwise(clamp(F.sqrt(c) / 40.0, 4.0, 20.0)))


def first_token(text: str | Column) -> Column:
    """Text before the first single space; '' for a leading space; null stays null."""
    return F.get(F.split(col_of(text), " "), 0)


def int_or_null(text: str | Column) -> Column:
    """A text that is only digits as a bigint, anything else null ('n/a', '1.0')."""
    c = col_of(text)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def borough_name(code: str | Column) -> Column:
    """Decode the station feed's borough code, passing other values through."""
    c = col_of(code)
    out = F
    for short, name in spec.BOROUGHS.items():
        out = out.when(c == short, name)
    return out.otherwise(c)


def key_text(*parts: str | Column) -> Column:
    """Parts joined with '|'; null when any part is null (such keys are ignored)."""
    cols = [col_of(p) for p in parts]
    any_null = cols[0].isNull()
    for c in cols[1:]:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.concat_ws("|", *[c.cast("string") for c in cols]))
