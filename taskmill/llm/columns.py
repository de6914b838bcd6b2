"""Column helpers that the operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row.

    A plain expression inside a lambda such as that of ``transform`` is computed
    anew for every element; a lambda's own argument is not.
    """
    return F.element_at(F.transform(F.array(value), use), 1)
