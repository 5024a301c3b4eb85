"""Plan-time checks over each office's catalog listing of its raw table.

Input is a table with one row per column of each office's raw table:
``office, ordinal, column_name, data_type, is_nullable`` (type names as the
source database spells them). From it we derive each office's staging
output, check that all offices can join the positional union, and derive the
mart's schema, before any data job runs.

These tables have one row per column of each office, so windows partitioned
by office and the broadcast of the reference office's list are bounded by
table width, not by data volume.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchmart.functions.columns import LOADER_COLUMNS, TAG
from branchmart.functions.types import integer_width, source_family

REFERENCE_OFFICE = "A1"


class BranchSchemaError(ValueError):
    """At least one office cannot join the mart; raised before any data job."""


def staged_columns(columns: DataFrame, deny: Iterable[str] = LOADER_COLUMNS, tag: str = TAG) -> DataFrame:
    """Each office's staging output columns, numbered from 1, then the tag as ``text``.

    Denied names match ignoring case but otherwise exactly: no trimming, no
    prefix match; a denied name missing from an office is no error.
    """
    denied = [d.lower() for d in deny]
    kept = columns.where(~F.lower(F.col("column_name")).isin(denied))
    order = Window.partitionBy("office").orderBy("ordinal")
    staged = kept.select(
        "office",
        F.row_number().over(order).cast("int").alias("position"),
        "column_name",
        "data_type",
    )
    widths = staged.groupBy("office").agg(F.max("position").alias("_n"))
    tags = (
        columns.select("office").distinct()
        .join(widths, ["office"], "left")
        .select(
            "office",
            (F.coalesce(F.col("_n"), F.lit(0)) + 1).cast("int").alias("position"),
            F.lit(tag).alias("column_name"),
            F.lit("text").alias("data_type"),
        )
    )
    return staged.unionByName(tags)


def _first_message(cond, message) -> F.Column:
    """The message of the lowest position where ``cond`` holds (NULL if none)."""
    picked = F.collect_list(F.when(cond, F.struct(F.col("position").alias("p"), message.alias("m"))))
    return F.get(F.sort_array(picked), 0)["m"]


def _names(column: str) -> F.Column:
    """An office's column names in table order."""
    return F.transform(F.sort_array(F.collect_list(F.struct("position", column))), lambda c: c[column])


def validate_branch_schemas(
    columns: DataFrame,
    reference: str = REFERENCE_OFFICE,
    key: str = "K",
    deny: Iterable[str] = LOADER_COLUMNS,
    tag: str = TAG,
) -> DataFrame:
    """Status per office: ``error``, ``warning`` or ``ok``, with a reason naming a column.

    error: no column named exactly ``key``; a column named like the tag
    (ignoring case); a staged list whose length differs from the reference
    office's; or a position whose type family differs. warning: a position
    whose name differs from the reference's (exact comparison). Widening
    inside a family (integer to bigint) is allowed.
    """
    staged = staged_columns(columns, deny, tag).withColumn("family", source_family(F.col("data_type")))
    ref = staged.where(F.col("office") == reference).select(
        "position", F.col("column_name").alias("ref_name"), F.col("family").alias("ref_family")
    )
    ref_len = ref.agg(F.count(F.lit(1))).scalar()
    ref_names = ref.agg(_names("ref_name")).scalar()
    compared = staged.join(F.broadcast(ref), ["position"], "left")
    type_clash = F.col("ref_family").isNotNull() & (F.col("family") != F.col("ref_family"))
    name_clash = F.col("ref_name").isNotNull() & (F.col("column_name") != F.col("ref_name"))
    per_office = compared.groupBy("office").agg(
        F.count(F.lit(1)).alias("staged_len"),
        _names("column_name").alias("names"),
        _first_message(
            type_clash,
            F.format_string(
                "column '%s' at position %d is %s, %s has %s", F.col("column_name"), F.col("position"),
                F.col("data_type"), F.lit(reference), F.col("ref_family"),
            ),
        ).alias("type_reason"),
        _first_message(
            name_clash,
            F.format_string(
                "column '%s' at position %d, %s has '%s'", F.col("column_name"), F.col("position"),
                F.lit(reference), F.col("ref_name"),
            ),
        ).alias("name_reason"),
    )
    facts = columns.groupBy("office").agg(
        F.sum(F.when(F.col("column_name") == key, 1).otherwise(0)).alias("_keys"),
        F.first(F.when(F.lower("column_name") == tag.lower(), F.col("column_name")), ignorenulls=True).alias("_tag"),
    )
    report = per_office.join(facts, ["office"]).withColumns({"ref_len": ref_len, "ref_names": ref_names})
    extra = F.get(F.array_except("names", "ref_names"), 0)
    missing = F.get(F.array_except("ref_names", "names"), 0)
    error = (
        F.when(F.col("_keys") != 1, F.format_string("no single column named exactly '%s'", F.lit(key)))
        .when(F.col("_tag").isNotNull(), F.format_string("payload already has column '%s'", F.col("_tag")))
        .when(
            F.col("staged_len") != F.col("ref_len"),
            F.format_string(
                "column '%s' is %s; %d staged columns, %s has %d", F.coalesce(extra, missing, F.lit("?")),
                F.when(extra.isNotNull(), F.lit("extra")).otherwise(F.lit("missing")),
                F.col("staged_len"), F.lit(reference), F.col("ref_len"),
            ),
        )
        .when(F.col("type_reason").isNotNull(), F.col("type_reason"))
    )
    status = (
        F.when(error.isNotNull(), F.lit("error"))
        .when(F.col("name_reason").isNotNull(), F.lit("warning"))
        .otherwise(F.lit("ok"))
    )
    reason = F.coalesce(error, F.col("name_reason"), F.lit(""))
    return report.select("office", status.alias("status"), reason.alias("reason"))


def require_valid_branches(report: DataFrame) -> None:
    """Stop the run before any data job if some office has status ``error``.

    The report has one row per office, so its errors are collected whole.
    """
    bad = report.where(F.col("status") == "error").select("office", "reason").orderBy("office").collect()
    if bad:
        detail = "; ".join(f"{r['office']}: {r['reason']}" for r in bad)
        raise BranchSchemaError(f"offices cannot join the mart: {detail}")


def mart_schema(
    columns: DataFrame,
    reference: str = REFERENCE_OFFICE,
    deny: Iterable[str] = LOADER_COLUMNS,
    tag: str = TAG,
) -> DataFrame:
    """Mart columns: the reference office's names, integer types widened over passing offices.

    The passing offices (one row each) are resolved first and applied as a
    literal filter, which keeps the plan free of a join back onto its own input:
    a semi join there would be pushed into both arms of the union inside
    :func:`staged_columns`, and Spark 4.1 then keeps the tag row of only one
    office.
    """
    report = validate_branch_schemas(columns, reference, deny=deny, tag=tag)
    passing = [r["office"] for r in report.where(F.col("status") != "error").select("office").collect()]
    everything = staged_columns(columns, deny, tag)
    staged = everything.where(F.col("office").isin(passing))
    ref = everything.where(F.col("office") == reference).select(
        "position",
        F.col("column_name").alias("ref_name"),
        F.col("data_type").alias("ref_type"),
        source_family(F.col("data_type")).alias("ref_family"),
    )
    widest = staged.groupBy("position").agg(
        F.max_by("data_type", F.coalesce(integer_width(F.col("data_type")), F.lit(0))).alias("_widest")
    )
    data_type = F.when(F.col("ref_family") == "integer", F.col("_widest")).otherwise(F.col("ref_type"))
    return ref.join(widest, ["position"], "left").select(
        "position", F.col("ref_name").alias("column_name"), data_type.alias("data_type")
    )


def resolve_key_column(columns: DataFrame, key: str = "K") -> DataFrame:
    """Whether each office has exactly one column named ``key``, and near misses.

    Near misses equal ``key`` after ignoring case and surrounding white space
    but are not spelled exactly so (such as ``k``); sorted ascending.
    """
    name = F.col("column_name")
    folded = F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
    near = F.when((name != key) & (folded == key.lower()), name)
    return columns.groupBy("office").agg(
        (F.sum(F.when(name == key, 1).otherwise(0)) == 1).alias("key_found"),
        F.sort_array(F.collect_list(near)).alias("near_names"),
    )
