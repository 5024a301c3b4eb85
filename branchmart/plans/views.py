"""Publishing the staging and mart views in one catalog namespace.

Views store no data: every read re-plans against the current raw tables, so
a newly landed generation shows on the next read without a rebuild. Column
lists are expanded when a view is published, so a column added to a raw
table shows only after the views are published again.

Each staging view reads one office: its newest generation is a scalar
subquery, which Spark runs first and pushes into the scan as a literal
filter. When the raw table is partitioned by office and generation (as
:mod:`branchmart.sources.landing` writes it) a read touches only the files of
each office's newest load. The mart view is the bag union of the staging
views, in the order of the branch list.

For a shared raw table with many offices, :func:`publish_consolidated_view`
publishes the mart as one statement instead: one grouped maximum and one
semi join, which Spark also uses to prune partitions at run time. How the two
sides meet is decided at every read, by the number of offices at that time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.functions.columns import (
    GENERATION,
    LOADER_COLUMNS,
    TAG,
    ColumnResolutionError,
    exact_col,
    kept_columns,
    quote,
)
from branchmart.operators.joins import BROADCAST_ROW_LIMIT
from branchmart.operators.union import check_union
from branchmart.plans.branch_schema import require_valid_branches, validate_branch_schemas

_CODE = re.compile(r"^[A-Za-z0-9_]+$")
# Smallest bigint, written so Spark parses it as a bigint literal.
_LOWEST_BIGINT = "CAST(-9223372036854775808 AS BIGINT)"


@dataclass(frozen=True)
class Branch:
    """One office: its code and the catalog table holding its raw loads.

    ``office_column`` is set when the table is shared by several offices; the
    office's rows are then those whose column equals the code.
    """

    code: str
    table: str
    office_column: str | None = None

    def __post_init__(self) -> None:
        if not _CODE.match(self.code):
            raise ValueError(f"office code {self.code!r} must be letters, digits or _")

    @property
    def view_name(self) -> str:
        return f"stg_{self.code.lower()}"


def _table_ref(name: str) -> str:
    return ".".join(quote(p) for p in name.split("."))


def staging_select(
    spark: SparkSession,
    branch: Branch,
    key: str = "k",
    generation: str = GENERATION,
    deny: Iterable[str] = LOADER_COLUMNS,
    tag_column: str = TAG,
) -> str:
    """SQL of one staging view, with the column list expanded now."""
    raw = spark.table(branch.table)
    exact_col(raw, key)
    exact_col(raw, generation)
    columns = [c for c in raw.columns if c != branch.office_column]
    payload = kept_columns(columns, deny)
    if any(c.lower() == tag_column.lower() for c in payload):
        raise ColumnResolutionError(f"{branch.code}: payload already has a column named {tag_column!r}")
    table = _table_ref(branch.table)
    code = branch.code.upper()
    scope = f"{quote(branch.office_column)} = '{branch.code}'" if branch.office_column else "TRUE"
    select_list = ", ".join(quote(c) for c in payload)
    return (
        f"SELECT {select_list}, '{code}' AS {quote(tag_column)} FROM {table} "
        f"WHERE {scope} AND {quote(key)} IS NOT NULL "
        f"AND {quote(generation)} = (SELECT max({quote(generation)}) FROM {table} WHERE {scope})"
    )


def publish_staging_view(
    spark: SparkSession, branch: Branch, namespace: str = "analytics", **options
) -> str:
    """Publish one office's staging view; returns its qualified name."""
    sql = staging_select(spark, branch, **options)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}")
    spark.sql(f"CREATE OR REPLACE VIEW {quote(namespace)}.{quote(branch.view_name)} AS {sql}")
    return f"{namespace}.{branch.view_name}"


def publish_views(
    spark: SparkSession,
    branches: Sequence[Branch],
    namespace: str = "analytics",
    mart: str = "mart_capil",
    key: str = "k",
    generation: str = GENERATION,
    deny: Iterable[str] = LOADER_COLUMNS,
    by_name: bool = False,
    listing: DataFrame | None = None,
    listing_key: str = "K",
) -> str:
    """Publish one staging view per office and the mart view over them.

    All staging outputs are checked for a compatible union before any view is
    replaced, so a bad branch leaves the published views as they were. With
    ``listing`` (the source catalog's column list of the offices' raw tables,
    key spelled ``listing_key``), it is validated first against the first
    office and any office with status ``error`` stops the run.
    Returns the mart's qualified name.
    """
    codes = [b.code.upper() for b in branches]
    if len(set(codes)) != len(codes):
        raise ValueError(f"office codes repeat in the branch list: {codes}")
    if listing is not None and codes:
        scoped = listing.where(F.upper(F.col("office")).isin(codes))
        require_valid_branches(validate_branch_schemas(scoped, reference=codes[0], key=listing_key))
    selects = [(b, staging_select(spark, b, key, generation, deny)) for b in branches]
    check_union([(b.code, spark.sql(sql)) for b, sql in selects], by_name=by_name)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}")
    names = []
    for b, sql in selects:
        name = f"{quote(namespace)}.{quote(b.view_name)}"
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
        names.append(name)
    if by_name:
        first = spark.table(f"{namespace}.{branches[0].view_name}").columns
        cols = ", ".join(quote(c) for c in first)
        arms = [f"SELECT {cols} FROM {n}" for n in names]
    else:
        arms = [f"SELECT * FROM {n}" for n in names]
    spark.sql(f"CREATE OR REPLACE VIEW {quote(namespace)}.{quote(mart)} AS " + " UNION ALL ".join(arms))
    return f"{namespace}.{mart}"


def consolidated_select(
    spark: SparkSession,
    table: str,
    office: str = "office",
    key: str = "k",
    generation: str = GENERATION,
    deny: Iterable[str] = LOADER_COLUMNS,
    tag_column: str = TAG,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> str:
    """SQL of the mart over one shared raw table, as a single statement.

    One grouped maximum (partial aggregation, a one-row-per-office exchange)
    and one semi join. The statement has two arms, and every read uses one of
    them: up to ``broadcast_limit`` offices the per-office table is broadcast,
    beyond that the join is a shuffle, which adaptive execution splits where it is
    skewed. The other arm finds no office within its bound and reads no file.
    """
    raw = spark.table(table)
    exact_col(raw, key)
    exact_col(raw, office)
    exact_col(raw, generation)
    payload = kept_columns([c for c in raw.columns if c != office], deny)
    if any(c.lower() == tag_column.lower() for c in payload):
        raise ColumnResolutionError(f"payload already has a column named {tag_column!r}")
    ref, gen, code = _table_ref(table), quote(generation), quote(office)
    # The HAVING bound holds for every non-null generation, so it changes no
    # result; it marks the per-office table as a filter, which is what lets
    # Spark prune a raw table partitioned by office and generation at run time.
    newest = (
        f"SELECT {code}, max({gen}) AS last_gen FROM {ref} GROUP BY {code} "
        f"HAVING max({gen}) >= {_LOWEST_BIGINT}"
    )
    # Spark prunes by each join key for itself. Office and generation in one value
    # leave only the partition of each office's newest load.
    load = lambda relation, number: f"concat({relation}.{code}, '/', {relation}.{number})"
    select_list = ", ".join(f"r.{quote(c)}" for c in payload)

    def arm(hint: str, when: str) -> str:
        last = f"(SELECT CASE WHEN count(*) {when} {int(broadcast_limit)} THEN max({code}) ELSE '' END FROM ({newest}))"
        return (
            f"SELECT {hint}{select_list}, r.{code} AS {quote(tag_column)} "
            f"FROM {ref} r LEFT SEMI JOIN (SELECT * FROM ({newest}) WHERE {code} <= {last}) newest "
            f"ON r.{code} = newest.{code} AND r.{gen} = newest.last_gen AND {load('r', gen)} = {load('newest', 'last_gen')} "
            f"WHERE r.{quote(key)} IS NOT NULL AND r.{code} <= {last}"
        )

    return arm("/*+ BROADCAST(newest) */ ", "<=") + " UNION ALL " + arm("", ">")


def publish_consolidated_view(
    spark: SparkSession,
    table: str,
    namespace: str = "analytics",
    name: str = "mart_capil",
    **options,
) -> str:
    """Publish the single-statement mart view over a shared raw table."""
    sql = consolidated_select(spark, table, **options)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}")
    spark.sql(f"CREATE OR REPLACE VIEW {quote(namespace)}.{quote(name)} AS {sql}")
    return f"{namespace}.{name}"


def read_model(spark: SparkSession, name: str) -> DataFrame:
    """Read a published model (view or table) by its qualified name."""
    return spark.table(name)


def add_branch(
    spark: SparkSession,
    branches: Sequence[Branch],
    new: Branch,
    namespace: str = "analytics",
    mart: str = "mart_capil",
    **options,
) -> list[Branch]:
    """Append a new office to the branch list and publish the views again.

    The new office must not be in the list yet, and its staging output must
    pass the union check against the others before anything is replaced.
    Returns the extended branch list.
    """
    if new.code.upper() in {b.code.upper() for b in branches}:
        raise ValueError(f"office {new.code!r} is already in the branch list")
    extended = [*branches, new]
    publish_views(spark, extended, namespace, mart, **options)
    return extended
