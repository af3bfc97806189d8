"""Ordered business rules as a single CASE WHEN expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when


def first_match(
    rules: Mapping[str, Column], default: Column | str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default``. A null condition does not match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
