"""Column expressions for logged access times.

Dates are logged as ``yyyy-MM-dd HH:mm:ss`` text with no zone. Impossible
fields (February 30, month 13, hour 24, second 60) are not errors: they roll
over into the following unit, the way a lenient calendar reads them. The
result is a zone-free ``TIMESTAMP_NTZ``, identical on every machine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_SECONDS_PER_DAY = 86400


def _field(date: Column, start: int, length: int) -> Column:
    return F.substring(date, start, length).try_cast("int")


def date_fields(date: Column) -> tuple[Column, Column, Column, Column, Column, Column]:
    """Year, month, day, hour, minute and second of a ``yyyy-MM-dd HH:mm:ss`` text.

    Each is NULL when its characters are not digits.
    """
    return (
        _field(date, 1, 4),
        _field(date, 6, 2),
        _field(date, 9, 2),
        _field(date, 12, 2),
        _field(date, 15, 2),
        _field(date, 18, 2),
    )


def access_time_of(date: Column) -> Column:
    """The logged time with out-of-range fields rolled over, as ``TIMESTAMP_NTZ``.

    January 1 of the year, plus (month - 1) months, plus (day - 1) days and the
    clock fields: '2012-02-30 00:00:00' is 2012-03-01, '2012-00-00 00:00:00'
    is 2011-11-30 and '2012-08-01 24:00:00' is 2012-08-02 00:00:00.
    """
    y, mo, d, h, mi, s = date_fields(date)
    start = F.make_timestamp_ntz(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    offset = F.make_interval(F.lit(0), mo - 1, F.lit(0), d - 1, h, mi, s)
    return start + offset


def access_seconds_of(date: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to the rolled-over logged time, as BIGINT.

    Same instant as :func:`access_time_of`, as a number: negating it gives a
    newest-first key that sorts ascending together with text columns.
    """
    y, mo, d, h, mi, s = date_fields(date)
    months = mo - 1
    year = y + F.floor(months / 12).cast("int")
    month = F.pmod(months, F.lit(12)) + 1
    days = F.unix_date(F.make_date(year, month, F.lit(1))).cast("bigint") + (d - 1)
    return days * _SECONDS_PER_DAY + h * 3600 + mi * 60 + s


def is_calendar_time(date: Column) -> Column:
    """True when the text is shaped ``dddd-dd-dd dd:dd:dd`` and names a real time.

    Real means month 1-12, day within its month (leap years counted), hour 0-23
    and minute and second 0-59, so nothing would roll over.
    """
    y, mo, d, h, mi, s = date_fields(date)
    shaped = (F.length(date) == 19) & date.rlike(DATE_SHAPE)
    safe_month = F.least(F.greatest(mo, F.lit(1)), F.lit(12))
    month_days = F.dayofmonth(F.last_day(F.make_date(y, safe_month, F.lit(1))))
    return F.coalesce(
        shaped
        & mo.between(1, 12)
        & (d >= 1)
        & (d <= month_days)
        & (h <= 23)
        & (mi <= 59)
        & (s <= 59),
        F.lit(False),
    )
