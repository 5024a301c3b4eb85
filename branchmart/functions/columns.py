"""Column-level building blocks: exact identifiers, deny-list projection, tags.

Everything here works on the DataFrame schema at plan-building time and emits
plain Catalyst projections and filters, so the column pruning and the
``IS NOT NULL`` test reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Loader bookkeeping columns and the sheet row number that staging removes.
LOADER_COLUMNS = (
    "No_",
    "_airbyte_raw_id",
    "_airbyte_extracted_at",
    "_airbyte_meta",
    "_airbyte_generation_id",
)

GENERATION = "_airbyte_generation_id"
EXTRACTED_AT = "_airbyte_extracted_at"
RAW_ID = "_airbyte_raw_id"
META = "_airbyte_meta"
TAG = "kantor_id"


class ColumnResolutionError(ValueError):
    """A required column is missing, ambiguous, or would be overwritten."""


def quote(name: str) -> str:
    """Backtick-quote an identifier so dots, blanks and case survive SQL."""
    return "`" + name.replace("`", "``") + "`"


def exact_col(df: DataFrame, name: str) -> Column:
    """Return the column whose name equals ``name`` exactly (case-sensitive).

    Spark resolves names case-insensitively by default, so ``F.col('K')``
    would silently bind a column ``k``. This looks the name up in the schema
    first and refuses near misses, or two columns that differ only by case
    (which Spark could not tell apart).
    """
    exact = [c for c in df.columns if c == name]
    if not exact:
        near = sorted(c for c in df.columns if c.strip().lower() == name.strip().lower())
        hint = f"; near misses: {near}" if near else ""
        raise ColumnResolutionError(f"column {name!r} not found{hint}")
    if len(exact) > 1:
        raise ColumnResolutionError(f"column {name!r} occurs {len(exact)} times")
    clash = [c for c in df.columns if c != name and c.lower() == name.lower()]
    if clash:
        raise ColumnResolutionError(
            f"column {name!r} is ambiguous with {clash} under case-insensitive resolution"
        )
    return df[quote(name)]


def kept_columns(columns: Sequence[str], deny: Iterable[str] = LOADER_COLUMNS) -> list[str]:
    """Columns in table order minus a deny-list matched ignoring case.

    Names are compared whole (no trimming, no prefix match); a denied name
    that is absent is not an error.
    """
    denied = {d.lower() for d in deny}
    return [c for c in columns if c.lower() not in denied]


def star_except(df: DataFrame, deny: Iterable[str] = LOADER_COLUMNS) -> DataFrame:
    """Project every column except the deny-list, keeping table order."""
    return df.select(*[df[quote(c)] for c in kept_columns(df.columns, deny)])


def require_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows whose named columns are not NULL; blanks and NaN stay."""
    cond = None
    for name in columns:
        c = exact_col(df, name).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def tag(df: DataFrame, value: str, column: str = TAG) -> DataFrame:
    """Append a constant string column as the last column.

    A payload column with the same name (ignoring case) is an error rather
    than being silently replaced.
    """
    clash = [c for c in df.columns if c.lower() == column.lower()]
    if clash:
        raise ColumnResolutionError(f"payload already has a column {clash[0]!r}")
    return df.select("*", F.lit(value).alias(column))
