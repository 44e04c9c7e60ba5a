"""Report-month arithmetic.

Every bound is derived on the driver from the report month ``M`` (a month's
first day) and passed to Spark as a date literal, so the comparisons fold into
constants and reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def month_start(value) -> dt.date:
    return as_date(value).replace(day=1)


def month_end(value) -> dt.date:
    d = as_date(value)
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def add_months(value, months: int) -> dt.date:
    """Shift by whole months, clamping the day to the target month's length."""
    d = as_date(value)
    index = d.year * 12 + (d.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(d.day, last))


def month_starts(first, last) -> list[dt.date]:
    """Month starts from ``first`` to ``last`` inclusive."""
    out, cur, stop = [], month_start(first), month_start(last)
    while cur <= stop:
        out.append(cur)
        cur = add_months(cur, 1)
    return out


@dataclass(frozen=True)
class ReportWindow:
    """All date bounds one monthly run needs.

    ``month``        first day of the report month M
    ``month_last``   last day of M
    ``prior_end``    last day of the month before M (termination cut-off)
    ``prior_month``  first day of the month before M (snapshot month)
    ``history_from`` M minus ``history_months`` months (trailing window start)
    """

    month: dt.date
    month_last: dt.date
    prior_end: dt.date
    prior_month: dt.date
    history_from: dt.date

    @classmethod
    def of(cls, month, history_months: int = 24) -> "ReportWindow":
        m = month_start(month)
        return cls(
            month=m,
            month_last=month_end(m),
            prior_end=month_end(add_months(m, -1)),
            prior_month=add_months(m, -1),
            history_from=add_months(m, -history_months),
        )
