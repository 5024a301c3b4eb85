"""Type families: which column types may meet in one positional union.

Two columns can share a union position when their types are in the same
family; inside a family the narrower type widens (integer to bigint). Text
against a number is rejected up front instead of being cast at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spark_family(dt: T.DataType) -> str:
    """Family of a Spark data type; complex types include their element families."""
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(dt, T.DecimalType):
        return "numeric"
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return "floating"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dt, T.DateType):
        return "date"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, T.BinaryType):
        return "binary"
    if isinstance(dt, T.ArrayType):
        return f"array<{spark_family(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{spark_family(dt.keyType)},{spark_family(dt.valueType)}>"
    if isinstance(dt, T.StructType):
        inner = ",".join(f"{f.name}:{spark_family(f.dataType)}" for f in dt.fields)
        return f"struct<{inner}>"
    return dt.simpleString()


def source_family(data_type: Column) -> Column:
    """Family of a source database type name (as a catalog lists it).

    Families: text (text, varchar, char), integer (smallint, integer,
    bigint), numeric, floating, timestamp, date, boolean, json, array.
    """
    t = F.lower(F.trim(data_type))
    return (
        F.when(t.endswith("[]") | t.startswith("array"), F.lit("array"))
        .when(t.rlike(r"^(text|varchar|character varying|char|character|bpchar|string)\b"), F.lit("text"))
        .when(t.rlike(r"^(smallint|integer|int|int2|int4|int8|bigint)$"), F.lit("integer"))
        .when(t.rlike(r"^(numeric|decimal)\b"), F.lit("numeric"))
        .when(t.rlike(r"^(real|float4|float8|float|double precision|double)\b"), F.lit("floating"))
        .when(t.startswith("timestamp"), F.lit("timestamp"))
        .when(t == "date", F.lit("date"))
        .when(t.isin("boolean", "bool"), F.lit("boolean"))
        .when(t.isin("json", "jsonb"), F.lit("json"))
        .otherwise(t)
    )


def integer_width(data_type: Column) -> Column:
    """Rank of an integer type name, for widening: smallint < integer < bigint."""
    t = F.lower(F.trim(data_type))
    return (
        F.when(t.isin("smallint", "int2"), F.lit(1))
        .when(t.isin("integer", "int", "int4"), F.lit(2))
        .when(t.isin("bigint", "int8"), F.lit(3))
    )
