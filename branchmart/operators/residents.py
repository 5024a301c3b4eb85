"""What the consolidated mart says about residents: profile, map, households, history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchmart.functions.columns import GENERATION, LOADER_COLUMNS, TAG, kept_columns, quote
from branchmart.operators.components import connected_components
from branchmart.operators.joins import pin_small
from branchmart.operators.snapshot import OFFICE
from branchmart.session import saved

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
FIRST_ZOOM, LAST_ZOOM = 5, 14
FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def birth_date(text: Column) -> Column:
    """The date in free text, null if it is none.

    Read are 9-7-1981, 9/7/1981, 1981-07-09 and 9 Jul 1981.
    """
    day_first = text.rlike(r"\A[0-9]{1,2}(?:-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{4}\z")
    parts = F.split(F.when(day_first, text), "[-/]")
    named = F.split(F.when(text.rlike(r"\A[0-9]{1,2} [A-Za-z]{3} [0-9]{4}\z"), text), " ")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.initcap(F.get(named, 1)))
    join = lambda year, month, day: F.concat(year, F.lit("-"), month, F.lit("-"), day)
    iso = F.coalesce(
        F.when(text.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text),
        join(F.get(parts, 2), F.get(parts, 1), F.get(parts, 0)),
        join(F.get(named, 2), F.nullif(month, F.lit(0)).cast("string"), F.get(named, 0)),
    )
    return iso.try_cast("date")


def age_band(born: Column, day: Column) -> Column:
    """Age in completed years on ``day``, in bands; unknown for no date or a later one."""
    number = lambda d: F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    age = F.floor((number(day) - number(born)) / 10000)
    return F.when(born.isNull() | (born > day), "unknown").when(age < 15, "0-14").when(age < 65, "15-64").otherwise("65+")


def population_profile(mart: DataFrame, day: str) -> DataFrame:
    """Residents and mean income by office, village, sex and age band on ``day``."""
    sex = F.upper("sex")
    sex = F.when(sex.isin("L", "M"), "L").when(sex.isin("P", "F"), "P").otherwise("unknown")
    band = age_band(birth_date(F.col("date_of_birth")), F.lit(day).cast("date"))
    groups = mart.groupBy(TAG, "village", sex.alias("sex"), band.alias("age_band"))
    income = F.try_divide(F.sum("monthly_income").cast("double"), F.count("monthly_income"))
    return groups.agg(F.count("*").alias("residents"), income.alias("average_income"))


def map_tiles(mart: DataFrame, first: int = FIRST_ZOOM, last: int = LAST_ZOOM) -> DataFrame:
    """Residents and households per Web Mercator tile at every zoom from ``first`` to ``last``.

    Rows are counted per household and finest tile first. A coarser tile is a
    finer one with its last bits cut off, so only these counts are repeated per zoom.
    """
    lat, lon = F.radians("geo.lat"), F.col("geo.lon")
    tiles = float(1 << last)
    x = F.floor((lon + 180) / 360 * tiles).cast("int")
    y = F.floor((1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2 * tiles).cast("int")
    located = mart.where("geo.lat BETWEEN -85 AND 85 AND geo.lon IS NOT NULL")
    finest = located.groupBy(x.alias("x"), y.alias("y"), "family_card").agg(F.count("*").alias("rows"))
    zooms = finest.withColumn("zoom", F.explode(F.sequence(F.lit(first), F.lit(last))))
    cut = lambda c: F.expr(f"shiftright({c}, {last} - zoom)").alias(c)
    homes = zooms.groupBy("zoom", cut("x"), cut("y"), "family_card").agg(F.sum("rows").alias("rows"))
    return homes.groupBy("zoom", "x", "y").agg(F.sum("rows").alias("residents"), F.count("family_card").alias("households"))


def identity_number(k: Column) -> Column:
    """The sixteen digits of a key typed with blanks or full-width digits; null if it is no number."""
    digits = F.regexp_extract(F.translate(k, FULL_WIDTH_DIGITS, "0123456789"), r"(?U)\A\s*([0-9]{16})\s*\z", 1)
    return F.when((digits != "") & (digits != "0" * 16), digits)


def linked_households(mart: DataFrame) -> DataFrame:
    """The group of every family card: cards are linked by residents registered on several.

    Each resident's cards are linked to the smallest of them, so a resident on
    many cards gives one link per card.
    """
    seen = saved(mart.select("family_card", identity_number(F.col("k")).alias("resident")).where("family_card IS NOT NULL").distinct(), "households")
    known = seen.where("resident IS NOT NULL")
    leaders = known.groupBy("resident").agg(F.min("family_card").alias("a"), F.count("*").alias("cards"))
    links = known.join(leaders.where("cards > 1"), "resident").select("a", F.col("family_card").alias("b")).distinct()
    groups = connected_components(saved(links, "households"))
    cards = seen.select("family_card").distinct().join(groups, F.col("family_card") == F.col("node"), "left")
    cards = cards.select("family_card", F.coalesce("component", "family_card").alias("group_id"))
    per_card = leaders.groupBy(F.col("a").alias("family_card")).agg(F.count("*").alias("residents"))
    sizes = cards.join(per_card, "family_card", "left").groupBy("group_id").agg(
        F.count("*").alias("cards"), F.coalesce(F.sum("residents"), F.lit(0)).alias("residents")
    )
    return cards.join(sizes, "group_id").select("family_card", "group_id", "cards", "residents")


def resident_history(raw: DataFrame, key: str = "k") -> DataFrame:
    """Every version of every row, with the first and last load of each unbroken run that holds it.

    One shuffle brings the copies of a version together. Each office's loads are
    numbered and fixed first, so that rows meet them in a broadcast join. Left to
    Spark's size estimate, which follows the size of the history, that join would
    shuffle every row once more.

    The loads that hold a version are bits of a few numbers. Spark combines
    numbers in place; to collect a list, it would first sort each task's rows.
    """
    loads = raw.where(F.col(GENERATION).isNotNull()).select(F.col(OFFICE).alias(TAG), GENERATION).distinct()
    number = F.row_number().over(Window.partitionBy(TAG).orderBy(GENERATION))
    numbered = pin_small(loads.withColumn("load", number))
    most = numbered.agg(F.max("load")).first()[0] or 0
    payload = [quote(c) for c in kept_columns([c for c in raw.columns if c != OFFICE], LOADER_COLUMNS)]
    keyed = raw.where(F.col(key).isNotNull()).select(*payload, F.col(OFFICE).alias(TAG), GENERATION)
    word = lambda load: F.floor(load / 64).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("load") % 64)
    words = {f"loads_{i}": F.bit_or(F.when(word(F.col("load")) == i, bit)) for i in range(most // 64 + 1)}
    versions = keyed.join(numbered, [TAG, GENERATION]).groupBy(*payload, TAG).agg(
        F.min("load").alias("first"), F.max("load").alias("last"), *[bits.alias(name) for name, bits in words.items()]
    )
    held = lambda load: F.coalesce(F.getbit(F.get(F.array(*words), word(load)), load % 64) == 1, F.lit(False))
    span = F.sequence("first", "last")
    starts, ends = F.filter(span, lambda n: held(n) & ~held(n - 1)), F.filter(span, lambda n: held(n) & ~held(n + 1))
    runs = versions.select(*payload, TAG, F.inline(F.arrays_zip(starts.alias("start"), ends.alias("end"))))
    generations = numbered.groupBy(TAG).agg(F.sort_array(F.collect_list(GENERATION)).alias("generations"))
    return runs.join(generations, TAG).select(
        *payload, TAG, F.get("generations", F.col("start") - 1).alias("first_generation"),
        F.get("generations", F.col("end") - 1).alias("last_generation"),
        (F.col("end") == F.size("generations")).alias("is_current"),
    )
