"""Map conditions to labels for status columns and lists of validation errors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if there is none."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as a sorted array."""
    return array_compact(
        array(*(when(conditions[label], label) for label in sorted(conditions)))
    )
