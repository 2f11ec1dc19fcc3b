"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Three different time rules exist on purpose: follow-ups count whole
days rounded down, conversions use an exact interval, and the monthly insights
use calendar months. Each has its own helper.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def free_name(columns: Iterable[str], name: str) -> str:
    """``name``, lengthened until no column has it (case aside)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def contains_keyword(c: str | Column, keyword: str) -> Column:
    """Literal, case-insensitive substring test; a null name never matches.

    Both sides are lower-cased character by character; there is no trimming and
    no Unicode folding, and ``%`` or ``_`` in the keyword are ordinary
    characters.
    """
    return F.coalesce(F.lower(col_(c)).contains(F.lit(keyword.lower())), F.lit(False))


def month_index(ts: str | Column) -> Column:
    """Months since year 0: year * 12 + month - 1; null for a null time."""
    t = col_(ts)
    return F.year(t) * 12 + F.month(t) - 1


def month_start(index: str | Column) -> Column:
    """First day of the month with the given month index, as a date."""
    i = col_(index)
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


def whole_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole days elapsed from ``earlier`` to ``later``, rounded down."""
    return F.timestamp_diff("DAY", col_(earlier), col_(later)).cast("int")


def add_days(ts: str | Column, days: int) -> Column:
    """``ts`` plus an exact number of days (24-hour periods)."""
    return col_(ts) + F.make_dt_interval(F.lit(days))


def money(c: str | Column) -> Column:
    """A money amount with null read as zero, for sums where null parts count as 0."""
    return F.coalesce(col_(c), F.lit(0).cast("decimal(12,2)"))


def line_total(a: str | Column, b: str | Column, null_as_zero: bool = True) -> Column:
    """Sum of two money parts of a line.

    With ``null_as_zero`` a null part counts as 0; otherwise a null part makes
    the total null, as in the extract's total columns.
    """
    if null_as_zero:
        return money(a) + money(b)
    return col_(a) + col_(b)


def to_timestamp_bound(value) -> Column:
    """A range bound given as a date, datetime or 'yyyy-mm-dd[ hh:mm:ss]' text.

    Text is parsed on the driver so a malformed bound fails immediately.
    """
    if isinstance(value, dt.datetime):
        parsed = _without_zone(value)
    elif isinstance(value, dt.date):
        parsed = dt.datetime(value.year, value.month, value.day)
    elif isinstance(value, str):
        parsed = _parse(value)
    else:
        raise ValueError(f"unsupported date bound {value!r}")
    return F.lit(parsed).cast("timestamp_ntz")


def _without_zone(value: dt.datetime) -> dt.datetime:
    """The time in UTC when an offset is given; otherwise as it stands."""
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value


def _parse(text: str) -> dt.datetime:
    try:
        return _without_zone(dt.datetime.fromisoformat(text.strip()))
    except ValueError as exc:
        raise ValueError(f"malformed date {text!r}") from exc


def as_date(value) -> dt.date:
    """Driver-side parameter: a date from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return _parse(value).date()
    raise ValueError(f"unsupported date {value!r}")


def month_index_of(value: dt.date) -> int:
    return value.year * 12 + value.month - 1
