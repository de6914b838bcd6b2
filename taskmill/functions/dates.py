"""Date handling for the text date columns of tasks.

Task dates are stored as text, ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` mixed in
one column, with invalid text kept as written. Filters compare the raw text;
reports that group by day parse it with ``try_to_*`` so that invalid text (a day
that does not exist, ``not-a-date``) becomes NULL instead of failing under ANSI
mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskmill.functions.text import col_

_SHORT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_LONG = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime, whatever the session time zone.

    The value goes in as text, so no time zone conversion can shift it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def task_day(c: Column | str) -> Column:
    """The calendar day named by a task date text, or NULL if it is not a valid date."""
    c = col_(c)
    return (
        F.when(c.rlike(_SHORT), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(_LONG), F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))))
    )
