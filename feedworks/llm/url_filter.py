"""Allow and block lists for web addresses.

A rule is a regular expression over host and path together with the literal
tokens that any address it matches must contain. Rules are indexed by the
rarest of their tokens, counted over the addresses at hand, so an address
fetches only the few rules that can match it and runs no other expression.
Everything is DataFrame functions; with many rules the index is joined by
shuffling slim (token, address) rows.
"""

from __future__ import annotations

import csv
import re
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.llm.common import ascii_lower, read_table, stored

ALLOW, BLOCK = "allow", "block"
TOKEN_BREAK = "[^0-9A-Za-z]+"


@dataclass(frozen=True)
class Rule:
    """``name`` is reported for rules on a place, None for general patterns."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def place_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for ``host`` and its subdomains, where the path starts with ``path``."""
    host = host.lower()
    # The path may go on inside its last token, so that one is no whole token of the address.
    whole = re.split(TOKEN_BREAK, host) + re.split(TOKEN_BREAK, path)[:-1]
    return Rule(
        host + path,
        verdict,
        rf"(?s)^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}",
        tuple(sorted({t for t in whole if t})),
        len(host + path),
    )


def word_rule(word: str, verdict: str) -> Rule:
    """A general pattern: the host has ``word`` between two separators. What a path names may be a mere subject."""
    return Rule(
        None,
        verdict,
        rf"^(?:[^/]*[^0-9A-Za-z/])?{re.escape(word)}(?:$|[^0-9A-Za-z])",
        tuple(sorted({t for t in re.split(TOKEN_BREAK, word) if t})),
        0,
    )


PLACE_RULES = (
    place_rule("com", "/", ALLOW),
    place_rule("example.com", "/en/", BLOCK),
    place_rule("www.example.com", "/en/", ALLOW),
    place_rule("net", "/es/", BLOCK),
    place_rule("net", "/fr/", BLOCK),
)


def blocked_words() -> list[str]:
    """Words in addresses of unwanted sites, from the table of categories beside this module."""
    table = files("feedworks.llm").joinpath("blocked_words.csv").read_text("utf-8")
    return [row["word"] for row in csv.DictReader(table.splitlines())]


PRODUCTION_RULES = PLACE_RULES + tuple(word_rule(w, BLOCK) for w in blocked_words())


def host_and_path(pages: DataFrame, id_col: str, url_col: str) -> DataFrame:
    """``id_col, host, path``; both empty for a null address or one without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(F.col("_rest"), "(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.col("_rest"), "(?s)^[^/?#]*([^?#]*)", 1)
    return pages.select(F.col(id_col), rest.alias("_rest")).select(id_col, ascii_lower(host).alias("host"), path.alias("path"))


def _rule_rows(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    if any(not r.tokens for r in rules):
        raise ValueError("every rule needs a literal token")
    schema = T.StructType(
        [
            T.StructField("rule_no", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("rule_verdict", T.StringType()),
            T.StructField("pattern", T.StringType()),
            T.StructField("tokens", T.ArrayType(T.StringType())),
            T.StructField("rank", T.IntegerType()),
        ]
    )
    return spark.createDataFrame([(i, r.name, r.verdict, r.pattern, list(r.tokens), r.rank) for i, r in enumerate(rules)], schema)


def judge_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...] = PRODUCTION_RULES,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: ``id_col, host, path, rule, verdict``.

    Of the rules that match, the longest place rule decides; then any general
    pattern (block before allow); then ``default``. ``rule`` is null unless a place
    rule decided. Other columns of ``pages`` are not read. Null and malformed
    addresses have an empty host and path, match no rule and get ``default``.
    """
    places = host_and_path(pages, id_col, url_col)
    distinct = places.select("host", "path").distinct()
    tokens = distinct.select(
        "host", "path", F.explode(F.array_distinct(F.split(F.concat("host", "path"), TOKEN_BREAK))).alias("token")
    )
    spark = pages.sparkSession
    if not rules:
        return places.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    rule_tokens = _rule_rows(spark, rules).withColumn("token", F.explode("tokens")).drop("tokens")
    counts = (
        tokens.join(rule_tokens.select("token").distinct(), "token", "left_semi")
        .groupBy("token")
        .agg(F.count("*").alias("uses"))
    )
    rarest = F.min_by(F.struct("token", "name", "rule_verdict", "pattern", "rank"), F.struct("uses", "token"))
    # A token that no address has makes its rule impossible here: the inner join below finds nothing.
    index = stored(
        rule_tokens.join(counts, "token", "left")
        .withColumn("uses", F.coalesce("uses", F.lit(0)))
        .groupBy("rule_no")
        .agg(rarest.alias("r"))
        .select("r.*"),
        "url-rules",
    )
    matched = tokens.join(index, "token").where(F.expr("concat(host, path) rlike pattern"))
    # 'block' sorts after 'allow', so it wins a tie of equal rank.
    best = F.max(F.struct("rank", F.col("rule_verdict").alias("verdict"), F.col("name").alias("rule")))
    judged = stored(matched.groupBy("host", "path").agg(best.alias("best")), "url-verdicts")
    return places.join(judged, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every crawled page by the production rules."""
    return judge_urls(read_table(spark, folder, "pages"))
