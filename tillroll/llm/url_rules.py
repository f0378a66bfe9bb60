"""Allow and block rules for web addresses, with DataFrame functions only.

Each rule is a regular expression together with the literal words that every match must hold. A rule is indexed by
that of its words which the fewest addresses have. The words of an address fetch the rules to try, so an
address meets a handful of expressions, however many rules there are.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import saved
from tillroll.sources.tables import read_source

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = "[^a-z0-9]+"


class Rule(NamedTuple):
    """A pattern over host and path, words that each match holds, and what follows from a match.

    Of the rules that match, the one with the highest rank decides. Words are lower-case letters and digits
    with nothing of the kind beside them in any match; a rule without words is tried on every address.
    """

    name: str | None
    verdict: str
    pattern: str
    words: list[str]
    rank: int


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host and its subdomains, for paths that start with `path`; the longest such rule decides."""
    whole = re.sub("[a-z0-9]+$", "", path.lower())  # a path may go on after the rule's last letter
    words = [word for word in re.split(NOT_WORD, f"{host}/{whole}") if word]
    return Rule(host + path, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}", words, 1 + len(host + path))


def word_rule(word: str) -> Rule:
    """Block addresses with this word, unless a site rule decides."""
    return Rule(None, "block", rf"(?i)(^|[^a-z0-9]){word}([^a-z0-9]|$)", [word], 0)


SITE_RULES = [
    site_rule("allow", "com", "/"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
]
#: Words of gambling, adult, drug and spam sites.
UNWANTED = ["adult", "bet", "bets", "betting", "casino", "cialis", "escort", "jackpot", "lottery", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "xxx"]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = read_source(spark, f"{folder}/pages.parquet")
    rules = rule_table(spark, SITE_RULES + [word_rule(word) for word in UNWANTED])
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def rule_table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    """Rules as a table; later ones decide among those of equal rank."""
    columns = "id long, name string, verdict string, pattern string, words array<string>, rank int"
    return spark.createDataFrame([(k, *rule) for k, rule in enumerate(rules)], columns)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict to each page by its `url`.

    `rules` has an id and the columns of :class:`Rule`; a block list of any size can be read as such a table.

    The host is what follows the first `://`, with A-Z in lower case; the path goes up to `?` or `#`. Both are
    empty if the url is null or has no `://`. rule is the deciding rule's name; verdict is `allow` if no rule
    matches. Each distinct address is judged once. Columns of the input with one of these names are replaced.
    """
    addresses = pages.select(_part(1).alias("host"), _part(2).alias("path")).distinct()
    text = F.concat("host", "path")
    words = F.array_distinct(F.array_append(F.split(F.translate(text, UPPER, LOWER), NOT_WORD), F.lit("")))
    worded = saved(addresses, "addresses").select("host", "path", F.explode(words).alias("word"))

    keys = rules.select("id", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))).alias("word"))
    # Tasks count their own addresses first, so a word that most have is no burden.
    rarest = keys.join(worded.groupBy("word").count(), "word", "left").groupBy("id").agg(F.min_by("word", F.coalesce("count", F.lit(0))).alias("word"))
    # Spark knows the size of a saved index. A small one is broadcast, so the addresses of a common word stay where they are.
    index = saved(rules.join(rarest, "id"), "rule-index")
    found = (
        worded.join(index, "word")
        .where(F.regexp_like(text, F.col("pattern")))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("name", "verdict"), F.struct("rank", "id")).alias("deciding"))
    )
    kept = [name for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    judged = pages.withColumn("host", _part(1)).withColumn("path", _part(2)).select(*kept, "host", "path")
    return judged.join(found, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("deciding.name").alias("rule"), F.coalesce("deciding.verdict", F.lit("allow")).alias("verdict")
    )


def _part(group: int) -> Column:
    found = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(found, UPPER, LOWER) if group == 1 else found
