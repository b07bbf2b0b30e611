"""Named row-level validation rules. Each rule is a condition that is true for violating rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def violates_any(rules: Rules) -> Column:
    """Return true if the row violates at least one rule. Never returns null."""
    return any_of(list(rules.values())).eqNullSafe(True)


def violated_rules(rules: Rules) -> Column:
    """Return the names of the rules the row violates, in rule order. Never returns null."""
    empty = F.array().cast("array<string>")
    names = [
        F.when(violated, F.lit([name])).otherwise(empty)
        for name, violated in rules.items()
    ]
    return F.concat(*names) if names else empty
