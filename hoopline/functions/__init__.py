"""Scalar SQL expression builders.

Every helper takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` and
``named_columns``. Strings are composed in Python and sent to the JVM in a single call, however
deeply nested the expression. Caller-supplied values are never interpolated into the SQL; they are
passed as column literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` pairs."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]
