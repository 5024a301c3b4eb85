"""Stage rows that offices deliver as text cells in the column order of their own listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchmart.functions.columns import GENERATION
from branchmart.functions.types import source_family
from branchmart.operators.joins import pin_small
from branchmart.operators.snapshot import OFFICE
from branchmart.operators.stage import consolidate
from branchmart.sources.schemas import PAYLOAD_FIELDS

#: Mart columns that the offices' listings spell in another way.
SPELLINGS = {"date of birth": "date_of_birth", "rt.rw": "rt_rw"}
#: Offices differ in the width of whole numbers; the widest holds them all.
FIELDS = [T.StructField(GENERATION, T.LongType())] + [
    T.StructField(f.name, T.LongType()) if f.dataType == T.IntegerType() else f for f in PAYLOAD_FIELDS
]


def _family(data_type: T.DataType) -> str:
    """The family of listed types that fit a mart column."""
    if isinstance(data_type, T.StructType):
        return "json"
    names = {T.StringType: "text", T.LongType: "integer", T.DecimalType: "numeric", T.TimestampNTZType: "timestamp", T.ArrayType: "array"}
    return names[type(data_type)]


def matched_columns(columns: DataFrame, key: str = "K", fields: list[T.StructField] = FIELDS) -> DataFrame:
    """Per listed column: the place of its cell, the mart column it fills, and whether its type fits.

    Names match ignoring case and blanks around them; the key column only as
    ``key``. Listings have one row per column, so each fits in one task.
    """
    listed = columns.dropDuplicates([OFFICE, "ordinal"])
    place = F.row_number().over(Window.partitionBy(OFFICE).orderBy("ordinal")) - 1
    name = F.lower(F.regexp_replace("column_name", r"(?U)^\s+|\s+$", ""))
    name = F.coalesce(*[F.when(name == k, F.lit(v)) for k, v in SPELLINGS.items()], name)
    name = F.when((name != key.lower()) | (F.col("column_name") == key), name)
    families = F.create_map(*[F.lit(x) for f in fields for x in (f.name, _family(f.dataType))])
    family = F.try_element_at(families, F.coalesce(name, F.lit("")))
    return listed.select(
        OFFICE, "column_name", "data_type", place.alias("place"), F.when(family.isNotNull(), name).alias("fills"),
        (family == source_family(F.col("data_type"))).alias("fits"),
    )


def refused_offices(columns: DataFrame, key: str = "K") -> DataFrame:
    """Offices whose rows cannot be staged, with the reason."""
    clash = F.when(~F.col("fits"), F.format_string("column '%s' has type %s", "column_name", "data_type"))
    facts = matched_columns(columns, key).groupBy(OFFICE).agg(
        F.count_if(F.col("column_name") == key).alias("keys"), F.min_by(clash, F.when(~F.col("fits"), F.col("place"))).alias("clash")
    )
    reason = F.when(F.col("keys") == 0, f"no column named exactly '{key}'").otherwise(F.col("clash"))
    return facts.select(OFFICE, reason.alias("reason")).where("reason IS NOT NULL")


def _value(cell: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.ArrayType, T.StructType)):
        return F.from_json(cell, data_type)
    return cell.cast(data_type)


def _placed_rows(rows: DataFrame, columns: DataFrame, key: str) -> DataFrame:
    """Rows of the offices that are not refused, with the places of the mart's columns and the listing's width."""
    known = matched_columns(columns, key).join(refused_offices(columns, key), OFFICE, "left_anti")
    first = known.groupBy(OFFICE, "fills").agg(F.min("place").alias("place"), F.count("*").alias("listed"))
    entry = F.when(F.col("fills").isNotNull(), F.struct("fills", "place"))
    places = first.groupBy(OFFICE).agg(F.map_from_entries(F.collect_list(entry)).alias("places"), F.sum("listed").alias("listed"))
    return rows.join(pin_small(places), OFFICE)


def misfit_rows(rows: DataFrame, columns: DataFrame, key: str = "K") -> DataFrame:
    """Rows with another number of cells than their office lists columns; they cannot be aligned."""
    return _placed_rows(rows, columns, key).where(F.size("cells") != F.col("listed")).select(*rows.columns)


def stage_listed_rows(rows: DataFrame, columns: DataFrame, key: str = "K") -> DataFrame:
    """The current valid rows of all offices that are not refused, in the mart's columns.

    ``rows`` has an office and its text cells. Mart columns that an office
    lacks are null; listed columns that the mart lacks are dropped. The newest load is
    found over all rows; those of it that do not fit the listing are left to
    :func:`misfit_rows`.
    """
    cell = lambda name: F.get("cells", F.try_element_at("places", F.lit(name)))
    placed = _placed_rows(rows, columns, key)
    loads = placed.groupBy(OFFICE).agg(F.max(cell(GENERATION).try_cast("bigint")).alias(GENERATION))
    fitting = placed.where(F.size("cells") == F.col("listed"))
    staged = fitting.select(OFFICE, *[_value(cell(f.name), f.dataType).alias(f.name) for f in FIELDS])
    return consolidate(staged, newest=loads.where(F.col(GENERATION).isNotNull()))
