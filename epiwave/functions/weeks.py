"""MMWR epidemiological weeks and the other week conventions, as Column expressions.

An MMWR week runs Sunday to Saturday and belongs to the year of its Wednesday, so
week 1 is the week holding January 4. Labels are integers ``YYYYWW``. Labels are
sortable but never added to or subtracted from; week arithmetic goes through
dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_epiweek(day) -> Column:
    """MMWR week label ``YYYYWW`` of a date (or timestamp, using its date)."""
    d = F.to_date(_col(day))
    wednesday = F.date_add(d, F.lit(4) - F.dayofweek(d))
    return (F.year(wednesday) * 100 + F.floor((F.dayofyear(wednesday) - 1) / 7) + 1).cast("int")


def epiweek_year(epiweek) -> Column:
    """Epi-year of a label (``epiweek div 100``)."""
    return (_col(epiweek) / 100).cast("int")


def epiweek_number(epiweek) -> Column:
    """Week number within the epi-year (``epiweek mod 100``)."""
    return (_col(epiweek) % 100).cast("int")


def epiweek_start(epiweek) -> Column:
    """Sunday that starts an MMWR week label."""
    e = _col(epiweek)
    jan4 = F.make_date(epiweek_year(e), F.lit(1), F.lit(4))
    return F.date_add(jan4, F.lit(1) - F.dayofweek(jan4) + (epiweek_number(e) - 1) * 7)


def epiweek_end(epiweek) -> Column:
    """Saturday that ends an MMWR week label."""
    return F.date_add(epiweek_start(epiweek), 6)


def monday_week_start(epiweek) -> Column:
    """The Monday-based week-number reading of a label.

    First Monday of the year plus ``7 * (WW - 1)`` days, minus one day. It agrees
    with the MMWR start in most years but is seven days late in years whose
    January 1 falls on Tuesday to Thursday, where it also maps ``YYYY53`` onto the
    start of the next year's week 1.
    """
    e = _col(epiweek)
    jan1 = F.make_date(epiweek_year(e), F.lit(1), F.lit(1))
    first_monday = F.next_day(F.date_sub(jan1, 1), "MON")
    return F.date_add(first_monday, (epiweek_number(e) - 1) * 7 - 1)


def weeks_in_epiyear(year) -> Column:
    """Number of MMWR weeks (52 or 53) in an epi-year."""
    y = _col(year)
    start = epiweek_start(y * 100 + 1)
    nxt = epiweek_start((y + 1) * 100 + 1)
    return (F.datediff(nxt, start) / 7).cast("int")


def epiweeks_between(first_epiweek, last_epiweek) -> Column:
    """Array of every MMWR label from ``first`` to ``last`` inclusive (empty if reversed)."""
    s = epiweek_start(_col(first_epiweek))
    e = epiweek_start(_col(last_epiweek))
    days = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 7 DAYS")))
    return F.transform(F.coalesce(days, F.array().cast("array<date>")), lambda d: to_epiweek(d))


def days_between(first_day, last_day) -> Column:
    """Array of every date from ``first`` to ``last`` inclusive."""
    return F.sequence(F.to_date(_col(first_day)), F.to_date(_col(last_day)), F.expr("INTERVAL 1 DAYS"))


def week_end_sunday(day) -> Column:
    """Label of the Monday-to-Sunday week holding a date: its Sunday."""
    return F.next_day(F.date_sub(F.to_date(_col(day)), 1), "SUN")


def week_end_saturday(day) -> Column:
    """Label of the Sunday-to-Saturday week holding a date: its Saturday."""
    return F.next_day(F.date_sub(F.to_date(_col(day)), 1), "SAT")


def epoch_seconds_to_timestamp(seconds) -> Column:
    """UTC epoch seconds to a zone-less timestamp (independent of the session zone)."""
    return F.timestamp_add("SECOND", _col(seconds), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def epiweek_of(day: _dt.date) -> int:
    """Driver-side MMWR label of one date (for parameters, not for data)."""
    wednesday = day + _dt.timedelta(days=3 - (day.isoweekday() % 7))
    return wednesday.year * 100 + (wednesday.timetuple().tm_yday - 1) // 7 + 1


def epiweek_start_of(epiweek: int) -> _dt.date:
    """Driver-side Sunday that starts a label (for parameters, not for data)."""
    year, week = divmod(int(epiweek), 100)
    jan4 = _dt.date(year, 1, 4)
    return jan4 - _dt.timedelta(days=jan4.isoweekday() % 7) + _dt.timedelta(days=7 * (week - 1))
