"""The reporting calendar the standard jobs run on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ReportingCalendar:
    """Opening day of the balance history, the reporting month and the posting span."""

    opening_day: dt.date = dt.date(2017, 12, 31)
    month_first: dt.date = dt.date(2018, 1, 1)
    month_last: dt.date = dt.date(2018, 1, 31)
    span_first: dt.date = dt.date(2018, 1, 1)
    span_last: dt.date = dt.date(2018, 3, 31)

    @property
    def report_day(self) -> dt.date:
        """The day Form 101 for the reporting month is called with: the next month's first."""
        return self.month_last + dt.timedelta(days=1)

    def span_report_days(self) -> list[dt.date]:
        """Report days of every month of the span."""
        days, d = [], self.span_first
        while d <= self.span_last:
            nxt = dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)
            days.append(nxt)
            d = nxt
        return days


DEFAULT_CALENDAR = ReportingCalendar()


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every day of the closed range, in order."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
