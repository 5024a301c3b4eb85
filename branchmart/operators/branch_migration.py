"""Move rows that offices keep as text cells into one raw table with typed columns.

A row moves whole or not at all: what cannot be aligned or read is set aside
with the reason, so moved and held rows always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchmart.functions.types import integer_width, source_family
from branchmart.operators.joins import pin_small
from branchmart.operators.listed_rows import matched_columns, refused_offices
from branchmart.operators.snapshot import OFFICE
from branchmart.sources.schemas import REGISTRY_RAW

#: The raw table's columns; whole numbers are as wide as the widest office's.
SHARED_RAW = T.StructType([T.StructField(f.name, T.LongType()) if f.dataType == T.IntegerType() else f for f in REGISTRY_RAW])
_FILLED = [f for f in SHARED_RAW if f.name != OFFICE]
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _fits(cell: Column, listed: Column) -> Column:
    """Whether a cell's text is a value of its listed type."""
    family = listed["family"]
    number = cell.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z")
    whole = F.length(F.regexp_extract(cell, r"\A[+-]?0*([0-9]*)", 1))
    decimals = F.length(F.regexp_extract(cell, r"\.([0-9]*?)0*\z", 1))
    in_width = F.when(listed["width"] == 1, cell.try_cast("smallint")).when(listed["width"] == 2, cell.try_cast("int"))
    moment = cell.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z")
    json = F.try_parse_json(cell)
    return (
        F.when(cell.isNull() | (family == "text"), True)
        .when(family == "integer", cell.rlike(r"\A[+-]?[0-9]+\z") & in_width.otherwise(cell.try_cast("bigint")).isNotNull())
        .when(family == "numeric", number & F.coalesce((whole <= listed["whole"]) & (decimals <= listed["decimals"]), F.lit(True)))
        .when(family == "timestamp", moment & cell.try_cast("timestamp").isNotNull())
        .when(family == "array", F.try_variant_get(json, "$", "array<string>").isNotNull())
        .when(family == "json", json.isNotNull())
        .when(family == "floating", cell.try_cast("double").isNotNull())
        .when(family == "date", cell.try_cast("date").isNotNull())
        .when(family == "boolean", cell.try_cast("boolean").isNotNull())
        .otherwise(True)
    )


def _value(cell: Column, zoned: Column, data_type: T.DataType) -> Column:
    """A cell as a value of the column it fills, null where it is none; zoned times become UTC."""
    if isinstance(data_type, (T.ArrayType, T.StructType)):
        return F.try_variant_get(F.try_parse_json(cell), "$", data_type.simpleString())
    if isinstance(data_type, T.TimestampNTZType):
        micros = F.unix_micros(cell.try_cast("timestamp"))
        return F.when(zoned, F.expr(_EPOCH) + F.make_dt_interval(secs=(micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))).otherwise(
            cell.try_cast(data_type)
        )
    return cell.try_cast(data_type)


def _listings(columns: DataFrame, key: str) -> DataFrame:
    """One row per office: its listed columns in order, what each fills, and why the office is refused, if it is."""
    size = lambda part: F.regexp_extract("data_type", r"\(\s*([0-9]+)\s*(?:,\s*([0-9]+)\s*)?\)", part)
    decimals = F.when(size(1) != "", F.coalesce(size(2).try_cast("int"), F.lit(0)))
    column = F.struct(
        "place", F.col("column_name").alias("name"), "data_type", F.coalesce("fills", F.lit("")).alias("fills"),
        source_family(F.col("data_type")).alias("family"), integer_width(F.col("data_type")).alias("width"),
        (size(1).try_cast("int") - decimals).alias("whole"), decimals.alias("decimals"),
        F.lower("data_type").rlike("with time zone|timestamptz").alias("zoned"),
    )
    listed = matched_columns(columns, key, _FILLED).groupBy(OFFICE).agg(F.sort_array(F.collect_list(column)).alias("listed"))
    return listed.join(refused_offices(columns, key).withColumnRenamed("reason", "refused"), OFFICE, "left")


def aligned_rows(rows: DataFrame, columns: DataFrame, key: str = "K") -> DataFrame:
    """Every row with ``office``, ``cells``, its ``values`` in the raw table's columns, and a ``reason`` if it must not move.

    Rows are held back if their office has no listing or one that cannot join
    the mart, if they have more or fewer cells than the listing has columns, and if a
    cell is no value of its listed type or of the column it fills. Null cells fit
    every type; null ``cells`` count as none.
    """
    known = rows.join(pin_small(_listings(columns, key)), OFFICE, "left")
    place = lambda name: F.array_position(F.col("listed.fills"), name).cast("int") - 1
    cell = lambda name: F.get("cells", place(name))
    values = {f.name: _value(cell(f.name), F.get("listed.zoned", place(f.name)), f.dataType) for f in _FILLED}
    pairs = F.arrays_zip(F.col("cells").alias("cell"), F.col("listed").alias("column"))
    misfit = F.get(F.filter(pairs, lambda p: ~_fits(p["cell"], p["column"])), 0)["column"]
    lost = F.coalesce(*[F.when(cell(n).isNotNull() & (cell(n) != "null") & v.isNull(), F.lit(n)) for n, v in values.items()])
    width = F.coalesce(F.size("cells"), F.lit(0))
    reason = (
        F.when(F.col("listed").isNull(), "no column listing")
        .when(F.col("refused").isNotNull(), F.col("refused"))
        .when(F.col("cells").isNull() | (width != F.size("listed")), F.format_string("%d cells for %d listed columns", F.greatest(width, F.lit(0)), F.size("listed")))
        .when(misfit.isNotNull(), F.format_string("column '%s' holds no %s", misfit["name"], misfit["data_type"]))
        .when(lost.isNotNull(), F.format_string("a cell does not fit column %s", lost))
    )
    return known.select(OFFICE, "cells", F.struct(*[v.alias(n) for n, v in values.items()]).alias("values"), reason.alias("reason"))


def movable_rows(aligned: DataFrame) -> DataFrame:
    """The rows of :func:`aligned_rows` that move, in the raw table's columns."""
    return aligned.where("reason IS NULL").select(OFFICE, "values.*")


def held_rows(aligned: DataFrame) -> DataFrame:
    """The rows of :func:`aligned_rows` that do not move, as delivered, with the reason."""
    return aligned.where("reason IS NOT NULL").select(OFFICE, "cells", "reason")
