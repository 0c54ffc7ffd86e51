"""URL filtering by a hand-kept host list and by mined token rules.

The host list decides where it has a matching entry.  Every other URL is
judged by association rules: FP-growth finds combinations of URL tokens that
stand in enough unwanted pages, and the combinations that few other labelled
pages have become blocking rules.  Rules are counted and matched through an inverted index on the rarest token of each rule, so a URL
only meets rules it shares that token with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import materialize, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host and path prefix); an entry covers the host and its subdomains
HOST_LIST = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the
    end, A-Z in lower case; empty for null or a URL without ``://``."""
    return F.translate(_after_scheme(url, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text from the end of the host to ``?``, ``#`` or the end; empty for
    null or a URL without ``://``."""
    return _after_scheme(url, 2)


def _after_scheme(url: Column, group: int) -> Column:
    start = F.instr(url, "://")
    rest = url.substr(start + 3, F.length(url))
    return F.when(start > 0, F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group)).otherwise(F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting entry of a short hand-kept list as a struct of
    rule and verdict; null if none fits.  Of equally long entries the first
    in alphabetical order counts."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), [-ord(c) for c in r[1]])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of host and path, marked by where they stand; digits
    are folded to ``0`` so that page numbers don't make every URL unlike."""
    def parts(text: Column, mark: str) -> Column:
        folded = F.regexp_replace(F.lower(text), "[0-9]+", "0")
        return F.transform(F.filter(F.split(folded, "[^\\p{L}0-9]+"), lambda t: t != ""),
                           lambda t: F.concat(F.lit(mark), t))
    return F.array_sort(F.array_distinct(F.concat(parts(host, "host:"), parts(path, "path:"))))


def mine_rules(labelled: DataFrame, min_confidence: float = 0.5, min_lift: float = 1.5, min_pages: int = 20) -> DataFrame:
    """Blocking rules from labelled token sets.

    ``labelled``: tokens array<string>, unwanted boolean (rows with a null in
    either are ignored).  Returns antecedent array<string>, confidence,
    support; empty when nothing is labelled.  A rule stays if its tokens stand
    in at least ``min_pages`` unwanted rows, however many rows there are, if
    at least ``min_confidence`` of the rows with its tokens are unwanted, and
    if that share is ``min_lift`` times the share among all rows.
    """
    rows = materialize(labelled.filter(F.col("tokens").isNotNull() & F.col("unwanted").isNotNull())
                       .select("tokens", "unwanted"), "url-transactions")
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("unwanted").alias("bad")).first()
    enough = total["bad"] >= min_pages
    # half a page less, so that rounding can't ask for one more
    support = (min_pages - 0.5) / total["bad"] if enough else 1.0
    found = FPGrowth(itemsCol="tokens", minSupport=support).fit(rows.filter(F.col("unwanted") & F.lit(enough))).freqItemsets
    found = materialize(found.select(F.array_sort("items").alias("antecedent"), F.col("freq").alias("both")), "url-itemsets")
    wanted = rows.filter(~F.col("unwanted")).groupBy("tokens").agg(F.count(F.lit(1)).alias("pages"))
    others = fitting_rules(wanted, found).groupBy("antecedent").agg(F.sum("pages").alias("others"))
    confidence = F.col("both") / (F.col("both") + F.coalesce("others", F.lit(0)))
    base_rate = total["bad"] / total["n"] if total["n"] else 0.0
    return (found.join(others, "antecedent", "left")
            .select("antecedent", confidence.alias("confidence"), (F.col("both") / F.lit(max(total["n"], 1))).alias("support"))
            .filter((F.col("confidence") >= min_confidence) & (F.col("confidence") >= min_lift * base_rate)))


def rule_index(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Each rule under that of its tokens which the fewest of the URLs that
    the rules know hold: index_token and the columns of ``rules``."""
    single = rules.withColumn("token", F.explode("antecedent"))
    known = single.select("token").distinct()
    counts = urls.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    counts = known.join(counts, "token", "left").select("token", F.coalesce("n", F.lit(0)).alias("n"))
    return single.join(counts, "token").groupBy(*rules.columns).agg(F.min_by("token", F.struct("n", "token")).alias("index_token"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of ``urls`` (tokens and other columns) with each of ``rules``
    (antecedent and other columns) whose tokens it all has."""
    return (urls.withColumn("index_token", F.explode("tokens")).join(rule_index(rules, urls), "index_token")
            .filter(F.size(F.array_except("antecedent", "tokens")) == 0))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The most confident rule whose tokens all stand in a URL.

    ``urls``: url, tokens.  Returns url, matched (rule tokens), confidence for
    each distinct url that a rule fits; ties go to the alphabetically last
    token list.
    """
    return (fitting_rules(urls.select("url", "tokens"), rules.select("antecedent", "confidence"))
            .groupBy("url").agg(F.max(F.struct("confidence", "antecedent")).alias("best"))
            .select("url", F.col("best.antecedent").alias("matched"), F.col("best.confidence").alias("confidence")))


def filter_urls(pages: DataFrame, labels: DataFrame, host_list: Sequence[tuple[str, str]] = HOST_LIST,
                **mining) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url; other columns are ignored).

    ``labels``: doc_id (a page's id), quality and toxic as 0/1; a page of low
    quality or a toxic one is unwanted.  Returns one row per row of ``pages``:
    page_id, host, path, rule, verdict, matched, confidence.  ``rule`` is the
    entry of the host list that decided, or null; then ``verdict`` is block if
    a mined rule fits (``matched``, ``confidence``), else allow.  A null or
    malformed URL has an empty host and path, fits nothing and is allowed.
    """
    parsed = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parsed = parsed.withColumn("listed", listed_rule(F.col("host"), F.col("path"), host_list))
    tokens = url_tokens(F.col("host"), F.col("path"))
    unwanted = (F.col("quality") == 0) | (F.col("toxic") == 1)
    judged = labels.select(F.col("doc_id").alias("page_id"), unwanted.alias("unwanted"))
    rules = materialize(mine_rules(parsed.withColumn("tokens", tokens).join(judged, "page_id")
                                   .select("tokens", "unwanted"), **mining), "url-rules")
    open_urls = parsed.filter(F.col("listed").isNull() & (F.col("host") != "")).select(
        "url", tokens.alias("tokens")).distinct()
    matches = match_rules(open_urls, rules)
    return parsed.join(matches, "url", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce(F.col("listed.verdict"), F.when(F.col("matched").isNotNull(), "block").otherwise("allow"))
        .alias("verdict"),
        "matched", "confidence")


def judge_pages(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return filter_urls(read_table(spark, base, "pages"), read_table(spark, base, "labels"))
