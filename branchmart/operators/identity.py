"""Find lost identity numbers again in other rows about the same person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from branchmart.functions.columns import RAW_ID
from branchmart.functions.keys import is_blank
from branchmart.operators.residents import birth_date, identity_number
from branchmart.operators.snapshot import OFFICE, latest_snapshot


@F.pandas_udf(StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")


def folded_name(name: Column) -> Column:
    """A name in lower case, without white space and accents; only names beyond ASCII pass through Python."""
    lower = F.lower(name)
    beyond = lower.rlike(r"[^\x00-\x7F]")
    plain = F.coalesce(F.when(~beyond, lower), _decomposed(F.when(beyond, lower)))
    return F.regexp_replace(plain, r"(?U)[\s\p{M}]+", "")


def _person(day: str) -> Column:
    """One text for name, birth date and family card; null if any of them is missing or blank."""
    name, born = folded_name(F.col("full_name")), birth_date(F.col("date_of_birth"))
    known = (name != "") & (born <= F.lit(day).cast("date")) & ~is_blank(F.col("family_card"))
    return F.when(known, F.concat_ws("\n", name, born.cast("string"), "family_card"))


def recover_identity_numbers(raw: DataFrame, day: str) -> DataFrame:
    """Current rows without a valid identity number, with the one that other rows give the same person.

    Rows of every office and load bear witness. The number is null if they name
    none or several; ``numbers_found`` says which. Witnesses are reduced to one
    row per person before the join. Birth dates after ``day`` count as missing.
    """
    number = identity_number(F.col("k"))
    witnesses = raw.where(number.isNotNull()).select(_person(day).alias("person"), number.alias("number")).where("person IS NOT NULL")
    found = witnesses.distinct().groupBy("person").agg(F.count("*").alias("numbers_found"), F.min("number").alias("number"))
    lost = latest_snapshot(raw).where(number.isNull()).dropDuplicates([RAW_ID])
    # Rows about nobody known get a key of their own, so they don't meet in one task; no person starts with a line break.
    lost = lost.select(RAW_ID, OFFICE, "k", F.coalesce(_person(day), F.concat(F.lit("\n"), RAW_ID)).alias("person"))
    return lost.join(found, "person", "left").select(
        RAW_ID, OFFICE, "k", F.when(F.col("numbers_found") == 1, F.col("number")).alias("identity_number"),
        F.coalesce("numbers_found", F.lit(0)).alias("numbers_found"),
    )
