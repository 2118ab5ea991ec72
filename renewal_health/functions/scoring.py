"""Column expressions of the business rules: coverage, bands, risk and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewal_health.config import (
    ACTIVE_HIGH, ACTIVE_LOW, ACTIVE_MEDIUM, ACTIVE_NONE, AT_RISK_LEVELS, EXPIRED_BAND,
    HIGH_VALUE_PRODUCTS, RENEWAL_DISTANT, RENEWAL_IMMINENT, RENEWAL_NEAR, RISK_HEALTHY,
    RISK_HIGH, RISK_MEDIUM, RISK_ONBOARD, RISK_UPSELL,
)
from renewal_health.functions.cleaning import is_blank


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coverage(type_cnt: Column | str, package: Column | str) -> Column:
    """type_cnt over the package size, clipped to [0, 1]; 0 for an empty package."""
    n = F.size(_col(package))
    ratio = F.when(n > 0, _col(type_cnt) / n)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(ratio, F.lit(0.0))))


def idle_high_value(package: Column | str, used: Column | str) -> Column:
    """Distinct high-value products bought but not used (0..3)."""
    def has(products: Column | str, product: str) -> Column:
        return F.coalesce(F.array_contains(_col(products), product), F.lit(False))

    idle = [(has(package, p) & ~has(used, p)).cast("int") for p in HIGH_VALUE_PRODUCTS]
    return sum(idle[1:], idle[0])


def two_week_trend(w5: Column, w6: Column, w7: Column, w8: Column) -> Column:
    """((w7 + w8) - (w5 + w6)) / (w5 + w6); 0 when the earlier fortnight is 0."""
    before = w5 + w6
    return F.when(before != 0, ((w7 + w8) - before) / before).otherwise(F.lit(0.0))


def renewal_band(supplied: Column | str, renewal_days: Column | str) -> Column:
    """A supplied non-blank label wins; otherwise a band from days to expiry."""
    d = _col(renewal_days)
    derived = (F.when(d <= -1, F.lit(EXPIRED_BAND))
               .when(d <= 30, F.lit(RENEWAL_IMMINENT))
               .when(d <= 90, F.lit(RENEWAL_NEAR))
               .otherwise(F.lit(RENEWAL_DISTANT)))
    s = _col(supplied)
    return F.when(is_blank(s), derived).otherwise(s)


def active_band(supplied: Column | str, use_times: Column | str, cov: Column | str) -> Column:
    """A supplied non-blank label wins; otherwise a band from uses and coverage."""
    u, c = _col(use_times), _col(cov)
    derived = (F.when(u <= 0, F.lit(ACTIVE_NONE))
               .when(c < 0.35, F.lit(ACTIVE_LOW))
               .when(c < 0.7, F.lit(ACTIVE_MEDIUM))
               .otherwise(F.lit(ACTIVE_HIGH)))
    s = _col(supplied)
    return F.when(is_blank(s), derived).otherwise(s)


def risk_level(d: Column | str, t: Column | str, i: Column | str, w: Column | str) -> Column:
    """Five risk classes; the first matching rule wins."""
    d, t, i, w = _col(d), _col(t), _col(i), _col(w)
    return (F.when((d < 30) & (t <= 2), F.lit(RISK_HIGH))
            .when((d <= 90) & ((t <= 2) | (i >= 2) | (w < -0.5)), F.lit(RISK_MEDIUM))
            .when((d > 90) & (t <= 2), F.lit(RISK_ONBOARD))
            .when((d <= 90) & (t >= 5), F.lit(RISK_UPSELL))
            .otherwise(F.lit(RISK_HEALTHY)))


def risk_score(d: Column | str, t: Column | str, i: Column | str) -> Column:
    """Expiry points + breadth points + idle-product points (capped at 20)."""
    d, t, i = _col(d), _col(t), _col(i)
    expiry = F.when(d < 30, 30).when(d <= 90, 18).otherwise(4)
    breadth = F.when(t <= 2, 25).when(t <= 4, 8).otherwise(0)
    idle = F.least(F.lit(20), i * 7)
    return F.least(F.lit(100), expiry + breadth + idle).cast("int")


def is_at_risk(level: Column | str) -> Column:
    return _col(level).isin(*AT_RISK_LEVELS)


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column that does not depend on the order of summation.

    Values are added as exact decimals; if any is too large for one, as doubles.
    """
    value = _col(c)
    exact = value.try_cast("decimal(38,18)")
    total = F.when(F.count(exact) == F.count(value), F.try_sum(exact)).cast("double")
    return F.coalesce(total, F.sum(value))


def exact_value(c: Column | str) -> Column:
    """exact_sum of a single value.

    From 0.1 on, a double has no more than 18 decimals, so only smaller ones are rounded.
    """
    value = _col(c)
    rounded = F.coalesce(value.try_cast("decimal(38,18)").cast("double"), value)
    return F.when(F.abs(value) >= 0.1, value).when(value == 0, F.lit(0.0)).otherwise(rounded)


def exact_parts(name: str, value: Column | None = None) -> list[Column]:
    """exact_sum in parts that can be stored and added to: exact, fits and sum.

    They are named after `name`, which is also the column to add up unless there is a value.
    """
    value = F.col(name) if value is None else value
    exact = value.try_cast("decimal(38,18)")
    total = F.try_sum(exact)
    return [total.alias(f"_{name}_exact"),
            F.when(total.isNotNull(), F.count(exact)).otherwise(0).alias(f"_{name}_fits"),
            F.sum(value).alias(f"_{name}_sum")]


def exact_total(exact: Column, fits: Column, total: Column, values: Column) -> Column:
    """The sum that exact_parts hold: exact if all values fit into a decimal."""
    return F.coalesce(F.when(fits == values, exact).cast("double"), total)


def whole_number(c: Column) -> Column:
    """The whole part of a number; beyond the range of long, the nearest long."""
    ends = F.when(c > 0, F.lit(2 ** 63 - 1)).when(c < 0, F.lit(-2 ** 63))
    return F.coalesce(c.try_cast("long"), ends)


def round_half_even(c: Column | str, places: int) -> Column:
    """Round half-even on the decimal value (not on binary float error)."""
    value = _col(c)  # too large for a decimal: no fraction to round
    return F.coalesce(F.bround(value.try_cast("decimal(38,9)"), places).cast("double"),
                      value.cast("double"))


def round_half_up(c: Column | str, places: int) -> Column:
    """SQL ROUND: ties away from zero, on the decimal value."""
    value = _col(c)
    return F.coalesce(F.round(value.try_cast("decimal(38,9)"), places).cast("double"),
                      value.cast("double"))
