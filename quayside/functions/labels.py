"""Map codes and numeric ranges to labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    cases: Iterable[tuple[Column, str]], default: Column | str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition, or ``default``."""
    (condition, label), *remaining_cases = cases
    case_expr = F.when(condition, label)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def label_or_default(
    code: Column, labels: Mapping[object, str], default: Column | str | None = None
) -> Column:
    """Map a code to its label, or to ``default`` if the code is null or unmapped."""
    return first_match(((code == key, label) for key, label in labels.items()), default)


def label_or_code(code: Column, labels: Mapping[object, str]) -> Column:
    """Map a code to its label. Unmapped codes pass through as strings, so new codes stay visible."""
    return label_or_default(code, labels, code.cast("string"))


def band(
    value: Column,
    labels_by_lower_edge: Mapping[float, str],
    *,
    right_closed: bool = False,
) -> Column:
    """Return the label of the bin containing ``value``, or null below the lowest bin. The highest bin is unbounded.

    A value on an edge falls in the upper bin, or in the lower bin if ``right_closed`` is set.
    """
    bins_desc = sorted(labels_by_lower_edge.items(), reverse=True)
    return first_match(
        (value > edge if right_closed else value >= edge, label)
        for edge, label in bins_desc
    )
