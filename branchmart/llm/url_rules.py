"""Judge URLs by pattern rules that are looked up through their rarest token.

A rule is a regular expression with the literal tokens that every URL it fits
must contain. The rule is filed under the one of them that the fewest URLs have.
The tokens of a URL fetch the rules filed under them, and only those rules run
their expression, so the cost of a URL hardly grows with the number of rules.

Host rules (``example.net/en/``) fit a host and its subdomains where the path
starts with the rule's path; the longest that fits wins. Pattern rules decide
where no host rule fits, and everything else gets the default verdict.

Defined results for odd input: a null URL, or one without ``://``, has an empty
host and path and gets the default verdict; repeated rows are judged alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = "[A-Za-z0-9]+"
RULE_SCHEMA = "rule string, pattern string, tokens array<string>, verdict string, rank int"


@dataclass(frozen=True)
class UrlRule:
    """One rule; ``pattern`` is searched in host and path, and needs all ``tokens``, in lower case, there."""

    rule: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int = 0


def host_rule(rule: str, verdict: str) -> UrlRule:
    """A rule such as ``example.net/en/`` for a host, its subdomains and a path prefix."""
    whole = re.findall(TOKEN + r"(?=[^A-Za-z0-9])", rule)
    return UrlRule(rule, r"^(?:[^/]*\.)?" + re.escape(rule), tuple(map(str.lower, whole)), verdict, len(rule))


def word_rule(word: str, verdict: str) -> UrlRule:
    """A rule for URLs that have ``word`` as a whole token of the host or path, in any letter case."""
    return UrlRule(word, rf"(?i)(?:^|[^a-z0-9]){re.escape(word)}(?:[^a-z0-9]|$)", (word,), verdict)


#: Words in a host or path that mark unwanted pages wherever no host rule decides.
UNWANTED_WORDS = (
    # gambling
    "baccarat", "bet", "bets", "betting", "bingo", "blackjack", "bookmaker", "casino", "casinos", "gambling", "jackpot", "lottery", "lotto", "poker",
    "roulette", "slots", "sportsbook", "wagering",
    # adult
    "adult", "camgirls", "erotic", "escort", "escorts", "hentai", "hookup", "milf", "nude", "nudes", "onlyfans", "porn", "porno", "sex", "sexcam",
    "xxx",
    # advertising and tracking
    "ads", "adserver", "adservice", "adsystem", "advert", "adverts", "affiliate", "banner", "banners", "clicktrack", "doubleclick", "popunder", "popup",
    "sponsored", "syndication",
    # spam and fraud
    "cialis", "counterfeit", "cracked", "freebies", "giveaway", "keygen", "payday", "phishing", "pills", "replica", "scam", "serialz", "spam", "steroids",
    "viagra", "warez",
)


def url_host(url: Column | str) -> Column:
    """The host after the first ``://``, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column | str) -> Column:
    """The path after the host, up to a query or fragment; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _tokens(target: Column) -> Column:
    """Distinct tokens in lower case, and an empty one under which rules without tokens are filed."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(F.translate(target, UPPER, LOWER), F.lit(TOKEN), F.lit(0))))


def rule_index(targets: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """The rules with the ``token`` each is filed under: its rarest among ``targets``."""
    table = targets.sparkSession.createDataFrame([tuple(r.__dict__.values()) for r in rules], RULE_SCHEMA)
    listed = table.withColumn("token", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))))
    wanted = listed.select("token").distinct()
    seen = targets.select(F.explode(_tokens(F.col("target"))).alias("token")).join(wanted, "token", "left_semi")
    counts = seen.groupBy("token").agg(F.count("*").alias("urls"))
    counted = listed.join(counts, "token", "left").withColumn("urls", F.coalesce("urls", F.lit(0)))
    rarest = F.min_by("token", F.struct("urls", "token")).alias("token")
    return counted.groupBy("rule", "pattern", "verdict", "rank").agg(rarest)


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the host rule that fits best, or null) and ``verdict``.

    Each different URL is judged once, and the few that any rule fits are joined
    back; a URL that a third of all pages share is one row until then.
    """
    pages = pages.drop(*({"host", "path", "rule", "verdict"} - {url}))
    target = F.concat(url_host(url), url_path(url))
    targets = pages.select(target.alias("target")).where("target != ''").distinct()
    index = rule_index(targets, rules)
    fetched = targets.withColumn("token", F.explode(_tokens(F.col("target")))).join(index, "token")
    fits = fetched.where(F.regexp_like("target", F.col("pattern")))
    best = F.max_by(F.struct("rule", "verdict", "rank"), F.struct("rank", "rule", "verdict")).alias("best")
    decided = fits.groupBy("target").agg(best).withColumnRenamed("target", "_target")
    judged = pages.withColumn("_key", target).join(decided, F.col("_key") == F.col("_target"), "left")
    return judged.withColumns({
        "host": url_host(url),
        "path": url_path(url),
        "rule": F.when(F.col("best.rank") > 0, F.col("best.rule")),
        "verdict": F.coalesce("best.verdict", F.lit(default)),
    }).drop("_key", "_target", "best")
