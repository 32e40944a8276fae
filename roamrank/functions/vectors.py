"""Vector arithmetic on array columns.

Sums are unrolled so they benefit from whole-stage code generation, which Spark's higher-order
array functions do not support.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places used to compare similarities and scores, so floating-point noise does not break
# ties between mathematically equal values.
TIE_DECIMALS = 9


def element_exprs(vector_col: str, rank: int) -> list[str]:
    """Return a SQL expression for each element of an array column, cast to double."""
    return [f"double({vector_col}[{position}])" for position in range(rank)]


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two array columns, summed in index order."""
    terms = zip(element_exprs(left, rank), element_exprs(right, rank))
    return F.expr(" + ".join(f"{a} * {b}" for a, b in terms))


def norm(vector_col: str, rank: int) -> Column:
    """Return the Euclidean (L2) norm of an array column."""
    return F.sqrt(dot(vector_col, vector_col, rank))


def distance(left: str, right: str, rank: int) -> Column:
    """Return the Euclidean distance between two array columns."""
    terms = zip(element_exprs(left, rank), element_exprs(right, rank))
    return F.sqrt(F.expr(" + ".join(f"({a} - {b}) * ({a} - {b})" for a, b in terms)))


def divide_elements(vector_col: str, rank: int, by: str) -> Column:
    """Divide each element of an array column by the column named in ``by``."""
    return F.array(
        *[F.expr(value) / F.col(by) for value in element_exprs(vector_col, rank)]
    )


def rounded_sort_key(value: Column | str) -> Column:
    """Return a sort key that compares values rounded to ``TIE_DECIMALS`` decimal places."""
    return F.rint(
        (F.col(value) if isinstance(value, str) else value) * 10.0**TIE_DECIMALS
    )
