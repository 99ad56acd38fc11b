"""Spark SQL expression builders.

Builders take and return SQL strings for use in ``selectExpr``, ``where`` or :func:`named_columns`.
A formula unrolled over a model's factors has hundreds of terms, and passing it as a string takes
one JVM call instead of one per term.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for ``agg`` and ``select``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def evaluate_once(**expressions: str) -> str:
    """Build a select expression for the named columns that Catalyst cannot inline.

    Catalyst copies an expression into every filter that references it, so expensive expressions
    are evaluated repeatedly. A generator acts as an optimization barrier.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return f"inline(array(named_struct({fields})))"


def first_failure(pass_label: str, **failures: str) -> str:
    """Return the name of the first true failure condition, or ``pass_label`` if there is none."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in failures.items()
    )
    return f"CASE {branches} ELSE '{pass_label}' END"
