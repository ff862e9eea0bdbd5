"""Allow or block web addresses by host-and-path rules and by rules mined from what those decide.

Addresses that a given rule judges are the labelled examples. FP-growth mines
combinations of address tokens (host labels and path segments) that go with a
verdict; combinations below the support or confidence limit are pruned. A mined
rule is filed in an inverted index under its rarest token, so an address is
compared only with rules that share that token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tarmac.llm.common import ascii_lower, scratch_table
from tarmac.session import read_table

#: After the first "://": the host up to "/", "?" or "#", then the path up to "?" or "#".
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
HOST_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/"))


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, rule) that fits; a rule fits its host, all subdomains, and paths that start with its own."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def address_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of an address: host labels and path segments, digits written as 0."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(F.regexp_replace(path, r"[0-9]+", "0"), "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.isin("host:", "path:")))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that imply a verdict: antecedent, verdict, confidence, support, index_token.

    `labelled` has columns tokens and verdict.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    single = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    verdict = F.col("consequent")[0]
    rules = scratch_table(
        model.associationRules
        .filter(verdict.startswith("verdict:") & ~F.exists("antecedent", lambda x: x.startswith("verdict:")))
        .select("antecedent", F.substring_index(verdict, ":", -1).alias("verdict"), "confidence", "support"), "url-rules")
    rarest = (rules.select("antecedent", F.explode("antecedent").alias("token")).join(single, "token")
              .groupBy("antecedent").agg(F.min(F.struct("freq", "token"))["token"].alias("index_token")))
    return scratch_table(rules.join(rarest, "antecedent"), "url-index")


def judge(pages: DataFrame, url_col: str = "url", rules: Sequence[tuple[str, str]] = HOST_RULES,
          min_support: float = 0.002, min_confidence: float = 0.9, default: str = "allow") -> DataFrame:
    """`pages` with columns host, path, rule and verdict (replacing columns of these names).

    The verdict is that of the longest host-and-path rule; else that of the mined
    rule with the highest confidence (then more tokens, then more support, then the
    verdict that sorts last); else `default`. A NULL address, or one without "://",
    has an empty host and path and gets `default`.
    """
    parts = pages.select(F.col(url_col).cast("string").alias("url")).filter("url IS NOT NULL").distinct()
    parts = (parts.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
             .withColumn("given", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("tokens", address_tokens(F.col("host"), F.col("path"))))
    parts = scratch_table(parts, "url-parts")
    labelled = parts.filter("given IS NOT NULL").select("tokens", F.col("given.verdict").alias("verdict"))
    index = mine_rules(labelled, min_support, min_confidence)
    mined = (parts.filter("given IS NULL").select("url", "tokens", F.explode("tokens").alias("index_token"))
             .join(index, "index_token").filter(F.size(F.array_except("antecedent", "tokens")) == 0)
             .groupBy("url").agg(F.max(F.struct("confidence", F.size("antecedent").alias("n"), "support", "verdict"))["verdict"]
                                 .alias("mined")))
    host, path = host_of(pages[url_col]), path_of(pages[url_col])
    out = pages.join(mined, pages[url_col].cast("string") == mined["url"], "left")
    given = matching_rule(host, path, rules)
    values = {"host": host, "path": path, "rule": given["rule"],
              "verdict": F.coalesce(given["verdict"], mined["mined"], F.lit(default))}
    return out.select(*[pages[c] for c in pages.columns if c not in values], *[v.alias(k) for k, v in values.items()])


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address: page_id, host, path, rule (NULL when a mined rule or the default decided), verdict."""
    return judge(read_table(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
