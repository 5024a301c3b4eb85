"""Declared schemas of the registry tables.

Jobs read with these schemas instead of inferring them from the files, so a
partition column such as the generation keeps its bigint type and a file
with drifted types fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()

# Resident payload of one sheet row, in sheet order.
PAYLOAD_FIELDS = [
    T.StructField("k", _S),
    T.StructField("full_name", _S),
    T.StructField("sex", _S),
    T.StructField("date_of_birth", _S),
    T.StructField("rt_rw", _S),
    T.StructField("family_card", _S),
    T.StructField("address", _S),
    T.StructField("village", _S),
    T.StructField("religion", _S),
    T.StructField("marital_status", _S),
    T.StructField("occupation", _S),
    T.StructField("household_size", T.IntegerType()),
    T.StructField("monthly_income", T.DecimalType(14, 2)),
    T.StructField("verified_at", _TS),
    T.StructField("phones", T.ArrayType(_S)),
    T.StructField(
        "geo",
        T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]),
    ),
]

LOADER_FIELDS = [
    T.StructField("_airbyte_raw_id", _S),
    T.StructField("_airbyte_extracted_at", _TS),
    T.StructField("_airbyte_meta", _S),
    T.StructField("_airbyte_generation_id", T.LongType()),
]

REGISTRY_RAW = T.StructType(
    [T.StructField("office", _S)] + LOADER_FIELDS + [T.StructField("no_", T.LongType())] + PAYLOAD_FIELDS
)

REGISTRY_LANDING = T.StructType(
    [T.StructField("office", _S), T.StructField("no_", T.LongType())] + PAYLOAD_FIELDS
)

OFFICE_DIRECTORY = T.StructType(
    [
        T.StructField("office", _S),
        T.StructField("office_name", _S),
        T.StructField("city", _S),
        T.StructField("raw_table", _S),
        T.StructField("opened_on", T.DateType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("contact_email", _S),
    ]
)

LOAD_LOG = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("office", _S),
        T.StructField("generation_id", T.LongType()),
        T.StructField("started_at", _TS),
        T.StructField("ended_at", _TS),
        T.StructField("status", _S),
        T.StructField("records_failed", T.LongType()),
    ]
)

BRANCH_COLUMNS = T.StructType(
    [
        T.StructField("office", _S),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("column_name", _S),
        T.StructField("data_type", _S),
        T.StructField("is_nullable", T.BooleanType()),
    ]
)

BRANCH_ROWS = T.StructType([T.StructField("office", _S), T.StructField("cells", T.ArrayType(_S))])

DECLARED = {
    "registry_raw": REGISTRY_RAW,
    "registry_landing": REGISTRY_LANDING,
    "office_directory": OFFICE_DIRECTORY,
    "load_log": LOAD_LOG,
    "branch_columns": BRANCH_COLUMNS,
    "branch_rows": BRANCH_ROWS,
}
