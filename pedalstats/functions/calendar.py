"""Calendar parts, time bands and day types as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours of the commuting bands (start hour of the reading, both ends inclusive).
MORNING_HOURS = (7, 8, 9)
EVENING_HOURS = (17, 18, 19)
PEAK_HOURS = MORNING_HOURS + EVENING_HOURS
SUMMER_MONTHS = (7, 8)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(ts: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the month of ``ts`` as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_label(month: Column | str) -> Column:
    """'YYYY-MM' label of a month."""
    return F.date_format(_col(month), "yyyy-MM")


def is_workday_outside_summer(ts: Column | str) -> Column:
    """Monday to Friday (public holidays stay in), July and August excluded."""
    ts = _col(ts)
    return (weekday(ts) < 5) & ~F.month(ts).isin(*SUMMER_MONTHS)


def time_band(ts: Column | str) -> Column:
    """'morning' for hours 7-9, 'evening' for 17-19, otherwise 'other'."""
    hour = F.hour(_col(ts))
    return (
        F.when(hour.isin(*MORNING_HOURS), F.lit("morning"))
        .when(hour.isin(*EVENING_HOURS), F.lit("evening"))
        .otherwise(F.lit("other"))
    )


def day_type(ts: Column | str) -> Column:
    """For workdays: 'edge' on Monday and Friday, 'mid' from Tuesday to Thursday."""
    wd = weekday(_col(ts))
    return F.when(wd.isin(0, 4), F.lit("edge")).when(wd.isin(1, 2, 3), F.lit("mid"))


def weekend_flag(ts: Column | str) -> Column:
    """1.0 on Saturday and Sunday, else 0.0."""
    return (weekday(_col(ts)) >= 5).cast("double")


def days_in_year(year: Column | str) -> Column:
    """365 or 366."""
    return F.dayofyear(F.make_date(_col(year), F.lit(12), F.lit(31)))


def easter_sunday(year: Column | str) -> Column:
    """Easter Sunday of the Gregorian calendar, from the moon's cycle of 19 years and its corrections per century."""
    y = _col(year)
    century = F.floor(y / 100)
    # Days from 21 March to the full moon; two rare values move one day down.
    moon = F.pmod(19 * F.pmod(y, F.lit(19)) + century - F.floor(century / 4) - F.floor((8 * century + 13) / 25) + 15, F.lit(30))
    moon = moon - F.when((moon == 29) | ((moon == 28) & (F.pmod(y, F.lit(19)) > 10)), F.lit(1)).otherwise(F.lit(0))
    full_moon = F.date_add(F.make_date(y, F.lit(3), F.lit(21)), moon.cast("int"))
    return F.date_add(full_moon, 7 - F.pmod(F.weekday(full_moon) + 1, F.lit(7)))


# Public holidays on a fixed date, as month and day, and those counted in days from Easter Sunday.
FIXED_HOLIDAYS = ((1, 1), (5, 1), (5, 8), (7, 14), (8, 15), (11, 1), (11, 11), (12, 25))
EASTER_HOLIDAYS = (1, 39, 50)


def is_public_holiday(day: Column | str) -> Column:
    """True on French public holidays."""
    day = _col(day)
    fixed = (F.month(day) * 100 + F.dayofmonth(day)).isin(*[100 * m + d for m, d in FIXED_HOLIDAYS])
    return fixed | F.datediff(day, easter_sunday(F.year(day))).isin(*EASTER_HOLIDAYS)
