"""ICD code category and severity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlift.config import DEFAULT_SEVERITY, NULL_CATEGORY, SEVERITY_BY_CATEGORY


def icd_category(code: Column, null_category: str = NULL_CATEGORY) -> Column:
    """Upper-cased first character of the code as stored (no trimming); a null code gives ``null_category``."""
    return F.coalesce(F.upper(F.substring(code, 1, 1)), F.lit(null_category))


def severity(category: Column, table: dict[str, int] | None = None,
             default: int = DEFAULT_SEVERITY) -> Column:
    """Severity of a category letter, ``default`` for any category not in the table."""
    table = SEVERITY_BY_CATEGORY if table is None else table
    by_score: dict[int, list[str]] = {}
    for letter, score in table.items():
        by_score.setdefault(score, []).append(letter)
    expr = None
    for score, letters in sorted(by_score.items(), reverse=True):
        cond = category.isin(*letters)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
