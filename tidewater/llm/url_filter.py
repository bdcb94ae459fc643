"""URL verdicts from explicit rules and from association rules mined on labelled URLs.

A URL is a small set of tokens: the labels of its host, the words of its path
and the names of its query parameters. FP-growth finds combinations of tokens
that occur often among labelled URLs, and keeps those that nearly always come
with a bad label. An inverted index from token to rule finds the rules whose
tokens all occur in a URL.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.joins import broadcast_if_small
from tidewater.session import checkpoint_root

BLOCK, ALLOW = "block", "allow"
_BAD = "label bad"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path; both empty for a null URL or one without ``://``."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    pattern = r"(?s)://([^/?#]*)([^?#]*)"
    upper = "".join(map(chr, range(65, 91)))
    return F.translate(F.regexp_extract(text, pattern, 1), upper, upper.lower()), F.regexp_extract(text, pattern, 2)


def url_tokens(url: str = "url") -> Column:
    """Sorted distinct tokens: ``host X`` for the labels of the host, ``path X`` for words of the path, ``query X`` for parameters. Digits count as 0."""
    host, path = host_and_path(url)
    query = F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"\?([^#]*)", 1)

    def tagged(tag: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(tag + " "), x))

    words = F.split(F.regexp_replace(F.lower(path), "[0-9]+", "0"), r"[^\p{L}0-9]+")
    names = F.transform(F.split(F.lower(query), "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_sort(F.array_distinct(F.concat(tagged("host", F.split(host, r"\.")), tagged("path", words), tagged("query", names))))


def _merged(rows: DataFrame, least: int) -> DataFrame:
    """``lead`` and ``members`` for each set of tokens that occur in the same ``rows`` (``mark``, ``tokens``), at least ``least`` of them.

    Tokens are in the same rows if their number and the XOR of the rows' 64-bit
    marks agree. The members of a set all occur in one URL.
    """
    return (rows.select("mark", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"), F.bit_xor("mark").alias("rows"))
            .where(F.col("n") >= least).groupBy("n", "rows").agg(F.array_sort(F.collect_list("token")).alias("members"))
            .select(F.col("members")[0].alias("lead"), "members"))


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_count: int = 10,
               min_confidence: float = 0.8, max_good: float = 0.5) -> DataFrame:
    """Token combinations that tell bad URLs: ``rule_id``, ``tokens``, ``confidence``, ``support``.

    ``labelled`` has ``url`` and ``is_bad``; rows with a null in either don't
    count. ``min_support`` is the share of labelled URLs that have the tokens and
    are bad and ``min_count`` their least number, ``min_confidence`` the share of
    those with the tokens that are bad. Good URLs must be less than ``max_good``
    times as frequent among those with the tokens as among all, so a rule has to
    tell something also where most labels are bad. Tokens that always occur
    together are mined as one and stand together in a rule, since each would
    otherwise double the number of combinations. A rule is pruned if a part of
    its tokens is a rule already. Without labelled rows there are no rules.
    """
    spark = labelled.sparkSession
    checkpoint_root(spark)
    rows = (labelled.where("url is not null and is_bad is not null")
            .select(F.xxhash64(F.monotonically_increasing_id()).alias("mark"), url_tokens().alias("tokens"), "is_bad").checkpoint())
    empty = spark.createDataFrame([], "rule_id bigint, tokens array<string>, confidence double, support double")
    n = rows.count()
    if n < min_count:
        return empty
    share = max(min_support, min_count / n)
    merged = broadcast_if_small(_merged(rows, math.floor(share * n)))  # few: each is in a fixed share of all URLs
    items = (rows.select("mark", "is_bad", F.explode_outer("tokens").alias("lead")).join(merged.select("lead", F.lit(True).alias("leads")), "lead", "left")
             .groupBy("mark", "is_bad").agg(F.collect_list(F.when(F.col("leads"), F.col("lead"))).alias("items"))
             .select(F.when(F.col("is_bad"), F.array_append("items", F.lit(_BAD))).otherwise(F.col("items")).alias("items")).checkpoint())
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=min_confidence).fit(items)
    good, all_good = 1 - F.col("confidence"), 1 - F.col("confidence") / F.col("lift")
    found = (model.associationRules.where((F.col("consequent") == F.array(F.lit(_BAD))) & (good < max_good * all_good))
             .select("antecedent", "confidence", "support", F.explode("antecedent").alias("lead")))
    rules = (found.join(merged, "lead").groupBy("antecedent", "confidence", "support").agg(F.array_sort(F.flatten(F.collect_list("members"))).alias("tokens"))
             .withColumn("rule_id", F.xxhash64("tokens")).checkpoint())
    items = rules.select("rule_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    wider = (items.alias("a").join(items.alias("b"), "token").where("a.n < b.n")
             .groupBy("a.rule_id", F.col("b.rule_id").alias("wide"), "a.n").count().where("count = n").select(F.col("wide").alias("rule_id")).distinct())
    return rules.join(wider, "rule_id", "left_anti").select(empty.columns)


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens`` (as ``url_tokens`` makes them) of those URLs that have all tokens of a rule, with the rule of the highest confidence."""
    index = rules.select(F.explode("tokens").alias("token"), "rule_id", F.size("tokens").alias("n"), "confidence")
    sets = urls.select(url_tokens().alias("tokens")).distinct()
    return (sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
            .groupBy("tokens", "rule_id").agg(F.count("*").alias("found"), F.first("n").alias("n"), F.first("confidence").alias("confidence"))
            .where("found = n").groupBy("tokens").agg(F.max(F.struct("confidence", "rule_id")).alias("best"))
            .select("tokens", F.col("best.rule_id").alias("rule_id")))


def explicit_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) whose host is the URL's or a parent of it, and with whose path the URL's path starts; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, explicit: dict[str, str], mined: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` of every row of ``pages`` (``page_id``, ``url``).

    ``explicit`` maps a few configured rules to ``block`` or ``allow``; the
    longest that fits decides. Else a URL is blocked if a mined rule matches it.
    Null URLs, and those without a host, have no tokens and are allowed. Repeated
    rows are judged alike; other columns are ignored.
    """
    host, path = host_and_path()
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), url_tokens().alias("tokens"))
    rows = rows.join(broadcast_if_small(matching_rules(pages, mined)), "tokens", "left").withColumn("rule", explicit_rule(F.col("host"), F.col("path"), explicit))
    named = F.lit(None).cast("string")
    for rule, verdict in explicit.items():
        named = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(named)
    return rows.select("page_id", "host", "path", "rule", F.coalesce(named, F.when(F.col("rule_id").isNotNull(), F.lit(BLOCK)).otherwise(F.lit(ALLOW))).alias("verdict"),
                       F.col("rule_id").alias("mined_rule"))
