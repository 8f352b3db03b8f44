"""Time conforming: ISO text, offset text, flag dates and epoch seconds to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_Z = "yyyy-MM-dd'T'HH:mm:ssX"
OFFSET_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
FLAG_DATE = "yyyyMMdd'T'HH:mm:ss"
WALL_CLOCK = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_utc(c) -> Column:
    """ISO-8601 text ending in Z (e.g. 2025-08-21T22:09:15Z) to a timestamp; bad text is NULL."""
    return F.try_to_timestamp(_col(c), F.lit(ISO_Z))


def offset_utc(c) -> Column:
    """Text with a numeric offset (2025-03-01T23:30:00.000-0800) to the UTC instant."""
    return F.try_to_timestamp(_col(c), F.lit(OFFSET_MILLIS))


def flag_time(c) -> Column:
    """Flag dates such as 20250917T09:39:02, read as UTC."""
    return F.try_to_timestamp(_col(c), F.lit(FLAG_DATE))


def wall_clock(c) -> Column:
    """The first 19 characters as local wall-clock time, dropping any offset."""
    return F.try_to_timestamp(F.substring(_col(c), 1, 19), F.lit(WALL_CLOCK))


def epoch_ts(c) -> Column:
    """Epoch seconds to a timestamp; NULL or negative gives NULL."""
    c = _col(c)
    return F.when(c >= 0, F.timestamp_seconds(c))


def epoch_date(c) -> Column:
    return F.to_date(epoch_ts(c))


def ts_lit(value: str) -> Column:
    """A UTC timestamp literal from 'YYYY-MM-DD' or 'YYYY-MM-DDTHH:MM[:SS][Z]' text."""
    text = value.rstrip("Z").replace("T", " ")
    return F.to_timestamp(F.lit(text))


def date_lit(value: str) -> Column:
    return F.to_date(F.lit(value[:10]))


def epoch_lit(value: str) -> Column:
    """The epoch second of a UTC time literal."""
    return F.unix_timestamp(ts_lit(value))


def week_start(c) -> Column:
    """The Monday (UTC) of the week holding the time or date."""
    return F.to_date(F.date_trunc("week", _col(c)))


def month_start(c) -> Column:
    return F.to_date(F.date_trunc("month", _col(c)))


def workdays_between(start, end) -> Column:
    """Monday-to-Friday dates d with start <= d < end, in closed form.

    With n the day number since 1900-01-01 (a Monday), w(d) = 5 * (n div 7)
    + least(n mod 7, 5) counts workdays before d, so the answer is
    w(end) - w(start).
    """

    def w(d):
        n = F.datediff(_col(d), F.lit("1900-01-01").cast("date"))
        return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))

    return (w(end) - w(start)).cast("long")


def date_epoch(c) -> Column:
    """A date (or date text) to epoch seconds at its UTC midnight."""
    return F.unix_timestamp(F.to_date(_col(c)).cast("timestamp"))


# Conformers by name, for normalize_times.
CONFORMERS = {
    "iso": iso_utc,
    "offset": offset_utc,
    "flag": flag_time,
    "wall": wall_clock,
    "epoch": epoch_ts,
    "epoch_date": epoch_date,
    "date_epoch": date_epoch,
}


def normalize_times(df, formats: dict[str, str]):
    """Conform time columns in place: ``formats`` maps a column to one of CONFORMERS' names."""
    out = df
    for name, kind in formats.items():
        out = out.withColumn(name, CONFORMERS[kind](name))
    return out


def window_bounds(start: str | None = None, end: str | None = None, num_days: int | None = 90,
                  as_of: str = "2026-01-01") -> tuple[Column, Column]:
    """UTC-midnight bounds ``[lo, hi)`` by precedence: an explicit start (end defaults to
    the as_of date), else the last ``num_days`` days, else the year to date. An end
    without a start is ignored."""
    as_of_date = date_lit(as_of)
    if start is not None:
        lo, hi = date_lit(start), (date_lit(end) if end is not None else as_of_date)
    elif num_days is not None:
        lo, hi = F.date_sub(as_of_date, num_days), as_of_date
    else:
        lo, hi = F.trunc(as_of_date, "year"), as_of_date
    return lo.cast("timestamp"), hi.cast("timestamp")


def in_date_window(df, col, start: str | None = None, end: str | None = None, num_days: int | None = 90,
                   as_of: str = "2026-01-01"):
    """Rows whose timestamp ``col`` lies in the window chosen by :func:`window_bounds`."""
    lo, hi = window_bounds(start, end, num_days, as_of)
    c = _col(col)
    return df.filter((c >= lo) & (c < hi))
