"""SAS day numbers to calendar dates.

SAS stores a date as a number of days since 1960-01-01.  The decode is a
pure JVM expression (``date_add`` over ``floor``), so it stays inside
whole-stage codegen instead of round-tripping rows through Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the SAS calendar.
SAS_EPOCH = _dt.date(1960, 1, 1)
# Day numbers of 0001-01-01 and of the day after 9999-12-31: the range of
# dates a DateType column can hold.  Inputs outside [low, high) decode to NULL.
SAS_DAY_LOW = -715509
SAS_DAY_HIGH = 2936550


def _as_column(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def sas_date(x: Column | str) -> Column:
    """Decode a SAS day number to a date.

    The fraction of a day rounds down (0.9 is 1960-01-01, -0.5 is
    1959-12-31).  NULL, NaN and numbers outside years 1 to 9999 give NULL
    instead of failing the task, so one corrupt record cannot stop a job.
    """
    x = _as_column(x)
    valid = x.isNotNull() & ~F.isnan(x) & (x >= SAS_DAY_LOW) & (x < SAS_DAY_HIGH)
    return F.when(valid, F.date_add(F.lit(SAS_EPOCH), F.floor(x).cast("int")))


def month_of_year(x: Column | str) -> Column:
    """Month 1-12 of a date or timestamp, NULL for NULL."""
    return F.month(_as_column(x))
