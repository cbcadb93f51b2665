"""Column expressions of the score: casts, units, windows and bands.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from acuity import rules
from acuity.rules import Band

DEC2 = "decimal(18,2)"
LOWEST_FIRST = "decimal(37,25)"


def to_int(c: Column) -> Column:
    """Truncate toward zero to int; NULL when out of int range."""
    return c.try_cast("long").try_cast("int")


def to_dec2(c: Column) -> Column:
    """Round half-up to two decimals as decimal(18,2).

    Goes through an exact decimal first so 0.285 rounds to 0.29 and not to the
    binary neighbour below it.
    """
    return c.try_cast("decimal(38,10)").try_cast(DEC2)


def plausible(code: Column, value: Column) -> Column:
    """Whether a laboratory value is at most its cap, after truncation or rounding; NULL for a NULL value.

    Values beyond the range of these types are compared as they are.
    """
    platelets = F.coalesce(to_int(value) <= rules.PLATELET_CAP, value < rules.PLATELET_CAP)
    return F.when(code == rules.PLATELETS, platelets).otherwise(
        F.coalesce(to_dec2(value) <= rules.LAB_CAP, value < rules.LAB_CAP))


def hours_after(ts: Column, hours: float) -> Column:
    """``ts`` plus a number of hours; keeps timestamp_ntz."""
    seconds = float(hours) * 3600.0
    return ts + F.make_dt_interval(secs=F.lit(seconds).cast("decimal(18,6)"))


def in_window(time: Column, anchor: Column, lo: float | None, hi: float) -> Column:
    """``anchor + lo h < time <= anchor + hi h``; no lower bound when ``lo`` is None.

    A NULL anchor never qualifies.
    """
    cond = time <= hours_after(anchor, hi)
    if lo is not None:
        cond = cond & (time > hours_after(anchor, lo))
    return cond


def lowest_first(value: Column, time: Column) -> Column:
    """One number that sorts by ``value``, to seven decimals, and then by ``time``.

    Its minimum is a plain hash aggregate, while that of a struct needs a sort.
    The seconds since the year 1 follow the value's last decimal.
    """
    # These types keep every intermediate result within 38 digits, so nothing is rounded.
    bounded = F.greatest(F.least(value, F.lit(1e10)), F.lit(-1e10)).cast("decimal(18,7)")
    seconds = (time - _year_one()).cast("interval second").cast("decimal(18,6)")
    return (bounded + (seconds * F.expr("1e-19BD")).cast("decimal(26,25)")).cast(LOWEST_FIRST)


def value_and_time(number: Column) -> tuple[Column, Column]:
    """The value and the time that :func:`lowest_first` put into a number."""
    value = F.floor(number, F.lit(7)).cast("decimal(19,7)")
    seconds = ((number - value).cast("decimal(25,25)") * F.expr("1e19BD")).cast("decimal(18,6)")
    return value.cast("double"), _year_one() + F.make_dt_interval(secs=seconds)


def _year_one() -> Column:
    return F.lit("0001-01-01").cast("timestamp_ntz")


def flow_to_fraction(flow_ml: Column) -> Column:
    """Estimated inspired oxygen fraction from a flow in mL/min: (21 + 3 L/min) / 100."""
    litres = flow_ml.try_cast("decimal(38,10)") / F.lit(rules.FLOW_DIVISOR)
    return ((F.lit(21) + F.lit(3) * litres) / F.lit(100)).try_cast(DEC2)


def percent_to_fraction(pct: Column) -> Column:
    """Measured oxygen percent as a fraction, decimal(18,2)."""
    return (pct.try_cast("decimal(38,10)") / F.lit(rules.FRACTION_DIVISOR)).try_cast(DEC2)


def pa_to_mmhg(pa: Column) -> Column:
    return pa / F.lit(rules.PA_PER_MMHG)


def mean_pressure(systolic_pa: Column, diastolic_pa: Column) -> Column:
    """Mean arterial pressure in mmHg from Pa readings: (2*dia + sys) / 3."""
    return (pa_to_mmhg(diastolic_pa) * 2 + pa_to_mmhg(systolic_pa)) / 3


def year_diff(start: Column, end: Column) -> Column:
    """Count of year boundaries crossed (not completed years)."""
    return F.year(end) - F.year(start)


_OPS = {
    "<": lambda c, e: c < e,
    "<=": lambda c, e: c <= e,
    ">": lambda c, e: c > e,
    ">=": lambda c, e: c >= e,
}


def band(c: Column, arms: Sequence[Band]) -> Column:
    """First arm that holds gives its score; NULL input (or no arm) gives NULL."""
    out = None
    for arm in arms:
        cond = _OPS[arm.op](c, F.lit(arm.edge))
        out = F.when(cond, F.lit(arm.score)) if out is None else out.when(cond, F.lit(arm.score))
    return out.cast("int")


def cv_band(dopamine: Column, dobutamine: Column, epinephrine: Column,
            norepinephrine: Column, map_mmhg: Column) -> Column:
    """Cardiovascular sub-score; comparisons with NULL are unknown and fail.

    A recorded rate of 0 is a value, so epinephrine 0 scores 3.
    """
    edge = F.lit(rules.CATECHOLAMINE_EDGE)
    return (
        F.when((dopamine > rules.DOPAMINE_HIGH) | (epinephrine > edge) | (norepinephrine > edge), 4)
        .when((dopamine > rules.DOPAMINE_MID) | (epinephrine <= edge) | (norepinephrine <= edge), 3)
        .when((dopamine <= rules.DOPAMINE_MID) | dobutamine.isNotNull(), 2)
        .when(map_mmhg < rules.MAP_EDGE, 1)
        .when(map_mmhg >= rules.MAP_EDGE, 0)
        .cast("int")
    )


def oxygen_fraction(measured: Column, measured_time: Column,
                    estimated: Column, estimated_time: Column) -> Column:
    """Fraction in force: measured or estimated, the later one when both exist.

    A measured fraction of 0 gives NULL, and so do equal times.
    """
    return (
        F.when(measured == 0, F.lit(None))
        .when(measured.isNotNull() & estimated.isNull(), measured)
        .when(measured.isNull() & estimated.isNotNull(), estimated)
        .when(measured_time > estimated_time, measured)
        .when(measured_time < estimated_time, estimated)
    )


def oxygen_source(measured: Column, measured_time: Column,
                  estimated: Column, estimated_time: Column) -> Column:
    """Which arm of :func:`oxygen_fraction` decided the fraction, as a label.

    'measured_zero' (measured 0, no fraction), 'measured' or 'estimated' (only
    that one exists), 'measured_later' or 'estimated_later' (both exist),
    'same_time' (both at one instant, no fraction) or 'none'.
    """
    return (
        F.when(measured == 0, F.lit("measured_zero"))
        .when(measured.isNotNull() & estimated.isNull(), F.lit("measured"))
        .when(measured.isNull() & estimated.isNotNull(), F.lit("estimated"))
        .when(measured_time > estimated_time, F.lit("measured_later"))
        .when(measured_time < estimated_time, F.lit("estimated_later"))
        .when(measured.isNotNull() & estimated.isNotNull(), F.lit("same_time"))
        .otherwise(F.lit("none"))
    )


def resp_ratio(o2sat: Column, fraction: Column) -> Column:
    """Saturation over the oxygen fraction; NULL when either is missing or 0."""
    return o2sat.cast("decimal(10,0)") / F.when(fraction != 0, fraction)


def resp_band(o2sat: Column, fraction: Column) -> Column:
    """Band of saturation / fraction; NULL when either is missing or 0."""
    return band(resp_ratio(o2sat, fraction), rules.RESPIRATORY_BANDS)


def total_score(parts: Sequence[Column]) -> Column:
    """Plain sum of sub-scores; any NULL part makes the total NULL."""
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("int")
