"""Prevent predicate pushdown from re-evaluating expensive columns in every filter that references them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap the named `columns` in a single-row generator, for use in `select`, to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the expressions it references, which would parse a
    line or message once per reference. Filters on a generator's output are not pushed down.
    """
    return inline(array(struct(*columns)))
