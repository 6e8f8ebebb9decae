"""Searches over the flat search table.

Each search is a filter over the table and returns all of its columns, repeats
included, in no particular order.  Terms are literal by default; a NULL operand
never matches.  Filters are built as Column expressions, never as SQL text, so
user input cannot change the query.  On a stored Parquet flat table the
literal substring tests and numeric thresholds reach the scan as pushed
filters (``StringContains``, ``GreaterThan``...), because the text columns are
stored lower-cased.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.functions.text import like_anywhere

# Comparison operators accepted by the numeric filters.
COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    "<>": operator.ne,
    "!=": operator.ne,
}

LOWERED_COLUMNS = ("emails", "title", "display_name", "tech_names")


def text_contains(column: str, term: str) -> Column:
    """Case-insensitive literal substring predicate on a flat-table column."""
    col = F.col(column)
    if column not in LOWERED_COLUMNS:
        col = F.lower(col)
    return col.contains(F.lit(term.lower()))


# Predicates beyond the binary comparisons.
OTHER_PREDICATES = ("in", "is null", "is not null", "like")


def compare(column: str, op: str, value: object = None) -> Column:
    """``column <op> value`` from an allow-list of operators.

    ``value`` may be a number, text or another Column for the comparisons in
    :data:`COMPARISONS`; a list for ``in``; a wildcard pattern for ``like``
    (case-sensitive); nothing for ``is null`` / ``is not null``.
    """
    col = F.col(column)
    if op in COMPARISONS:
        rhs = value if isinstance(value, Column) else F.lit(value)
        return COMPARISONS[op](col, rhs)
    if op == "in":
        return col.isin(list(value))
    if op == "is null":
        return col.isNull()
    if op == "is not null":
        return col.isNotNull()
    if op == "like":
        return col.like(str(value))
    raise ValueError(
        f"unsupported comparison {op!r}; use one of {sorted(COMPARISONS) + list(OTHER_PREDICATES)}"
    )


def general_filter(flat: DataFrame, column: str, op: str, value: object = None) -> DataFrame:
    """Rows where ``column <op> value`` for any allow-listed operator."""
    if column not in flat.columns:
        raise ValueError(f"unknown column {column!r}")
    return flat.where(compare(column, op, value))


def field_contains(flat: DataFrame, column: str, term: str, *, pattern: bool = False) -> DataFrame:
    """Rows whose ``column`` contains ``term`` ignoring case.

    With ``pattern=True`` the term is a wildcard pattern: ``_`` is one
    character and ``%`` any run.
    """
    if column not in flat.columns:
        raise ValueError(f"unknown column {column!r}")
    cond = like_anywhere(column, term) if pattern else text_contains(column, term)
    return flat.where(cond)


def title_contains(flat: DataFrame, term: str) -> DataFrame:
    return field_contains(flat, "title", term)


def emails_contains(flat: DataFrame, term: str, *, pattern: bool = False) -> DataFrame:
    return field_contains(flat, "emails", term, pattern=pattern)


def display_name_contains(flat: DataFrame, term: str) -> DataFrame:
    return field_contains(flat, "display_name", term)


def tech_contains(flat: DataFrame, term: str) -> DataFrame:
    return field_contains(flat, "tech_names", term)


def numeric_filter(flat: DataFrame, column: str, op: str, value: float | int) -> DataFrame:
    """Rows where ``column <op> value``; NULL never matches."""
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise ValueError(f"numeric value expected, got {value!r}")
    if op not in COMPARISONS:
        raise ValueError(f"unsupported comparison {op!r}; use one of {sorted(COMPARISONS)}")
    return flat.where(compare(column, op, value))


def combined_filter(
    flat: DataFrame,
    email_term: str,
    tech_term: str,
    op: str,
    population: float | int,
) -> DataFrame:
    """Emails contain X, technologies contain Y, and population passes a threshold."""
    return flat.where(
        text_contains("emails", email_term)
        & text_contains("tech_names", tech_term)
        & compare("pop_estimate_2022", op, population)
    )


def crm_members(flat: DataFrame, crm: str) -> DataFrame:
    """``a``: has a Customer A id; ``b``: has a Customer B id; ``all``: either."""
    conds = {
        "a": F.col("sfdc_id").isNotNull(),
        "b": F.col("hubspot_id").isNotNull(),
        "all": F.col("sfdc_id").isNotNull() | F.col("hubspot_id").isNotNull(),
    }
    if crm not in conds:
        raise ValueError(f"crm must be one of {sorted(conds)}")
    return flat.where(conds[crm])


def crm_id_lookup(flat: DataFrame, sfdc_id: str) -> DataFrame:
    """Rows tied to one Customer A account id, by exact equality."""
    return flat.where(F.col("sfdc_id") == F.lit(sfdc_id))


def count_and_preview(
    matches: DataFrame,
    order: list[str],
    columns: list[str],
    *,
    n: int = 10,
) -> DataFrame:
    """Total match count with the first ``n`` rows in ``order`` (NULLs first).

    One row per preview row carrying ``total``; with no match, one row with
    total 0 and NULLs.  Only the count and ``n`` rows reach the driver when
    collected: the count is one aggregate and the preview a top-n.
    """
    total = matches.agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    preview = (
        matches.orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .limit(n)
        .select(*columns)
        .withColumn("_one", F.lit(1))
    )
    # The count side is one row; the preview side at most n rows.
    return (
        F.broadcast(total.withColumn("_one", F.lit(1)))
        .join(preview, "_one", "left")
        .select("total", *columns)
    )
