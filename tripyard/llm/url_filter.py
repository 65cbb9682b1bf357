"""URL filtering by host and path rules, and by token combinations mined from labels.

A fixed list of rules decides first.  Every other URL is judged by association rules: FP
growth finds combinations of URL tokens that labelled pages share, and those that mostly
lead to unwanted pages block a URL that has all of their tokens.  Rules are matched by an
inverted index from token to rule.  All of it is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table, stored

SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
MIN_PAGES = 50
MIN_CONFIDENCE = 0.6
_UNWANTED = "!unwanted"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), _CAPITALS, _CAPITALS.lower()), part(2)


def site_rule(host: Column, path: Column, rules=SITE_RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text and as verdict; null if none does.

    A rule fits its host and all subdomains, for paths that start with the rule's path.
    """
    rule = verdict = None
    for what, site, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        rule = (F if rule is None else rule).when(fits, F.lit(site + start))
        verdict = (F if verdict is None else verdict).when(fits, F.lit(what))
    empty = F.lit(None).cast("string")
    return (empty, empty) if rule is None else (rule, verdict)


def url_tokens(url: Column) -> Column:
    """Distinct lower-case words of a URL, sorted; numbers are left out, as they name
    single pages."""
    words = F.split(F.lower(F.coalesce(url, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w.rlike(r"\p{L}"))))


def mined_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that mostly lead to unwanted pages: rule_id, tokens, confidence.

    ``labelled`` has tokens and unwanted.  A combination must occur on ``min_pages`` unwanted pages,
    however large the input, and ``min_confidence`` of the pages that have it must be unwanted.

    Only tokens that are more common on unwanted pages than elsewhere are combined.  Those sure
    enough alone are rules already, so no combination needs them, and tokens that always occur
    together count as one: long fixed query strings thus add no combinations of their own.
    """
    pages = stored(labelled.where(F.size("tokens") > 0).select(
        F.monotonically_increasing_id().alias("page"), "tokens", "unwanted"), "labelled_urls")
    number, unwanted = pages.agg(F.count("*"), F.count_if("unwanted")).first()
    by_page = pages.select("page", "unwanted", F.explode("tokens").alias("token"))
    # Equal counts and equal sums of two hashes of the pages: the same pages.
    tokens = by_page.groupBy("token").agg(
        F.count("*").alias("n"), F.count_if("unwanted").alias("bad"),
        F.struct(*[F.sum(F.xxhash64("page", F.lit(i)).cast("decimal(38,0)")) for i in (1, 2)]).alias("where"))
    confidence = F.col("bad") / F.col("n")
    merged = stored(tokens.where((F.col("bad") >= min_pages) & (confidence > unwanted / max(number, 1))).groupBy(
        "where", "n", "bad").agg(F.sort_array(F.collect_list("token")).alias("tokens")).select(
        F.col("tokens")[0].alias("item"), "tokens", confidence.alias("confidence")), "url_tokens")
    sure = F.col("confidence") >= min_confidence
    alone = merged.where(sure).select(F.col("tokens"), "confidence")
    items = stored(
        by_page.join(merged.where(~sure).select(F.col("item").alias("token")), "token")
        .groupBy("page", "unwanted").agg(F.collect_list("token").alias("items"))
        .select(F.when(F.col("unwanted"), F.concat("items", F.array(F.lit(_UNWANTED)))).otherwise(F.col("items")).alias("items")),
        "url_items")
    left = items.count()
    rules = alone
    if left >= min_pages:
        model = FPGrowth(itemsCol="items", minSupport=min_pages / left, minConfidence=min_confidence).fit(items)
        combined = model.associationRules.where(F.col("consequent") == F.array(F.lit(_UNWANTED)))
        rules = alone.unionByName(combined.select(F.col("antecedent").alias("tokens"), "confidence"))
    return stored(rules.select(F.monotonically_increasing_id().alias("rule_id"), "tokens", "confidence"), "url_rules")


def matched_tokens(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The token sets that hold every token of at least one rule.

    Each rule is listed under all of its tokens; a set meets a rule when it finds it as
    often as the rule has tokens.  Sets are distinct, so a host with many pages counts once.
    """
    index = rules.select("rule_id", F.size("tokens").alias("_size"), F.explode("tokens").alias("_token"))
    return (
        token_sets.select("tokens", F.explode("tokens").alias("_token")).join(index, "_token")
        .groupBy("tokens", "rule_id", "_size").count().where(F.col("count") == F.col("_size"))
        .select("tokens").distinct())


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=SITE_RULES, **mining) -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``).

    ``labelled`` has url and unwanted.  A URL that no rule of ``rules`` fits and no mined
    combination matches is allowed, and so are null and malformed ones.  Repeated URLs are
    judged alike; columns of the same names are replaced, all others stay.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select("url", F.struct(*own).alias("_own"))
    mined = mined_rules(labelled.select(
        url_tokens(F.col("url")).alias("tokens"), F.coalesce("unwanted", F.lit(False)).alias("unwanted")),
        **mining)
    host, path = url_parts(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path})
    rule, verdict = site_rule(F.col("host"), F.col("path"), rules)
    ruled = parsed.withColumns({"rule": rule, "_said": verdict, "_tokens": url_tokens(F.col("url"))})
    open_sets = ruled.where(F.col("_said").isNull()).select(F.col("_tokens").alias("tokens")).distinct()
    blocked = matched_tokens(open_sets, mined).select(
        F.col("tokens").alias("_blocked"), F.lit("block").alias("_mined"))
    return ruled.join(blocked, F.col("_tokens") == F.col("_blocked"), "left").withColumn(
        "verdict", F.coalesce("_said", "_mined", F.lit("allow"))
    ).select("_own.*", "host", "path", "rule", "verdict")


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """URL and label of the pages that carry a labelled document.

    The last number in a page's path is the id of its document.  Pages of low quality and
    toxic ones are unwanted.
    """
    _, path = url_parts(F.col("url"))
    number = F.regexp_extract(path, r"(\d{1,18})\D*\z", 1)
    carried = pages.select("url", number.try_cast("long").alias("doc_id"))
    return carried.join(labels, "doc_id").select(
        "url", (F.coalesce(F.col("quality") == 0, F.lit(False))
                | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("unwanted"))


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labelled = page_labels(pages, read_table(spark, folder, "labels"))
    return judge_urls(pages, labelled).select("page_id", "host", "path", "rule", "verdict")
