"""Rule-based labeling expressions.

Each function evaluates its input once per rule, so pass a precomputed column rather than an
expensive expression.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, when

from starmill.vocabulary import UNKNOWN_LABEL


def first_matching_label(
    cases: Iterable[tuple[Column, str]], default: str | None = UNKNOWN_LABEL
) -> Column:
    """Return the label of the first true condition, or `default` if none is true."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return the labels of all true conditions, in input order."""
    return array_remove(array(*(when(*case).otherwise("") for case in cases)), "")


def classify(text: Column, rules: Mapping[str, str]) -> Column:
    """Return the label of the first rule whose substring occurs in `text`."""
    return first_matching_label(
        (text.contains(substring), label) for substring, label in rules.items()
    )


def classify_multilabel(text: Column, rules: Mapping[str, str]) -> Column:
    """Return the labels of all rules whose substring occurs in `text`, in rule order."""
    return all_matching_labels(
        (text.contains(substring), label) for substring, label in rules.items()
    )


def label_by_membership(
    value: Column, values_by_label: Mapping[str, Sequence[str]]
) -> Column:
    """Return the first label whose values include an exact match for `value`."""
    return first_matching_label(
        (value.isin(*values), label) for label, values in values_by_label.items()
    )


def label_by_range(
    value: Column, ranges: Mapping[str, tuple[float | None, float | None]]
) -> Column:
    """Return the label of the first inclusive (low, high) range containing `value`. None means unbounded."""
    return first_matching_label(
        (
            value.between(
                value if low is None else low, value if high is None else high
            ),
            label,
        )
        for label, (low, high) in ranges.items()
    )
