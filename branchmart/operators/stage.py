"""Staging and consolidation: from raw loads to one current mart.

Staging one office means: its newest generation (taken before any key
filter), rows whose key is present, every column but the loader columns and
the sheet row number, then the office code as the last column. The mart is
the bag union of all staged offices.

Two layouts are supported:

* one raw table per office (:func:`stage_branch`, :func:`consolidate_branches`):
  the newest generation is a scalar subquery per table, pushed into its scan;
  the offices' column listing can be checked before any plan is built;
* one shared raw table with an ``office`` column (:func:`consolidate`): one
  grouped maximum over two narrow columns for all offices, then a payload
  scan limited by literal (office, generation) pairs to each office's newest
  load and a broadcast semi join, so payload rows never move between
  executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchmart.functions.columns import (
    EXTRACTED_AT,
    GENERATION,
    LOADER_COLUMNS,
    TAG,
    ColumnResolutionError,
    exact_col,
    kept_columns,
    quote,
    require_not_null,
    star_except,
    tag,
)
from branchmart.operators.snapshot import OFFICE, latest_snapshot, rows_at_newest
from branchmart.operators.union import union_all
from branchmart.plans.branch_schema import BranchSchemaError, require_valid_branches, validate_branch_schemas


def stage_branch(
    raw: DataFrame,
    code: str,
    key: str = "k",
    generation: str = GENERATION,
    deny: Iterable[str] = LOADER_COLUMNS,
    tag_column: str = TAG,
) -> DataFrame:
    """Stage one office's own raw table (no office column)."""
    exact_col(raw, key)
    current = latest_snapshot(raw, by=(), generation=generation)
    return tag(star_except(require_not_null(current, key), deny), code.upper(), tag_column)


def consolidate_branches(
    branches: Sequence[tuple[str, DataFrame]],
    key: str = "k",
    generation: str = GENERATION,
    deny: Iterable[str] = LOADER_COLUMNS,
    by_name: bool = False,
    listing: DataFrame | None = None,
    listing_key: str = "K",
) -> DataFrame:
    """Mart over one raw table per office, given as ``(code, DataFrame)`` in mart order.

    ``listing`` is the source catalog's column list of the offices' raw tables
    (``office, ordinal, column_name, data_type, ...``), where the key column is
    spelled ``listing_key``. When given, it is validated against the first
    office's list and any office with status ``error`` stops the whole run
    before a staging plan is built.
    """
    if listing is not None and branches:
        codes = [code.upper() for code, _ in branches]
        report = validate_branch_schemas(
            listing.where(F.upper(F.col("office")).isin(codes)), reference=codes[0], key=listing_key
        )
        require_valid_branches(report)
        listed = {r[0].upper() for r in listing.select("office").distinct().collect()}
        unlisted = [c for c in codes if c not in listed]
        if unlisted:
            raise BranchSchemaError(f"offices missing from the column listing: {unlisted}")
    staged = [(code, stage_branch(df, code, key, generation, deny)) for code, df in branches]
    return union_all(staged, by_name=by_name)


def mart_columns(raw: DataFrame, office: str = OFFICE, deny: Iterable[str] = LOADER_COLUMNS) -> list[str]:
    """Payload columns of the mart, in raw table order, for a shared raw table."""
    return kept_columns([c for c in raw.columns if c != office], deny)


def consolidate(
    raw: DataFrame,
    office: str = OFFICE,
    key: str = "k",
    generation: str = GENERATION,
    deny: Iterable[str] = LOADER_COLUMNS,
    tag_column: str = TAG,
    newest: DataFrame | None = None,
) -> DataFrame:
    """Every office's current valid rows from one shared raw table.

    Newest generation per office (before the key filter), key present, loader
    columns and the office column dropped, ``kantor_id`` = office appended.
    Copies are kept. ``newest`` (office and generation columns, one row per
    office) fixes the generations to take instead of computing them, so a
    caller can record exactly which loads a result holds.
    """
    exact_col(raw, office)
    payload = mart_columns(raw, office, deny)
    if any(c.lower() == tag_column.lower() for c in payload):
        raise ColumnResolutionError(f"payload already has a column named {tag_column!r}")
    if newest is None:
        snapshot = latest_snapshot(raw, by=(office,), generation=generation)
    else:
        snapshot = rows_at_newest(raw, newest, (office,), generation)
    current = require_not_null(snapshot, key)
    return current.select(*[current[quote(c)] for c in payload], current[quote(office)].alias(tag_column))


def consolidate_as_of(
    raw: DataFrame,
    cutoff: str,
    office: str = OFFICE,
    key: str = "k",
    generation: str = GENERATION,
    extracted_at: str = EXTRACTED_AT,
) -> DataFrame:
    """The mart as a reader saw it at ``cutoff``: only rows extracted before it count.

    The cutoff is a timestamp literal in the column's own type, so the filter
    reaches the Parquet scan.
    """
    col = exact_col(raw, extracted_at)
    literal = F.lit(cutoff).cast(raw.schema[extracted_at].dataType)
    return consolidate(raw.where(col < literal), office, key, generation)
