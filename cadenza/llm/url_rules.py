"""Filtering web pages by their URLs, with listed rules and mined ones.

Listed rules (a host with its subdomains, and the start of a path) decide
what they cover. What they decided also serves as labels: FP-growth mines
the token combinations that go with one verdict among labelled URLs, and
rules with enough support and confidence judge the other URLs. Tokens that
always occur together, such as one site's query names, are mined as a single
item, as every combination of them would make the same rule. An inverted
index finds the rules: each rule is filed under its rarest token, so a URL meets
only rules that share that token with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.sources import saved, small_enough

#: host, start of the path, verdict
LISTED = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        choice = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: parts of the host, words of the path and names in the query, each marked by its place."""
    def marked(mark: str, parts: Column) -> Column:
        return F.transform(F.array_remove(parts, ""), lambda x: F.concat(F.lit(mark), x))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    return F.array_distinct(
        F.concat(
            marked("host:", F.split(host, r"[.:@]")),
            marked("path:", F.split(F.lower(path), r"[^\p{L}]+")),
            marked("query:", F.split(F.regexp_replace(query, r"=[^&]*", ""), "&")),
        )
    )


def token_items(labelled: DataFrame, min_support: float) -> DataFrame:
    """Items for mining: each token (with its item) that enough labelled URLs have; tokens of the same URLs share an item.

    At most the tokens of a URL divided by ``min_support`` can be so common.
    """
    uses = labelled.select("row", F.explode("tokens").alias("token"))
    rows = [F.bit_xor(F.xxhash64("row", F.lit(seed))).alias(f"rows{seed}") for seed in (1, 2)]
    least = min_support * labelled.count()
    common = uses.groupBy("token").agg(F.count(F.lit(1)).alias("n"), *rows).where(F.col("n") >= least)
    item = F.min("token").over(Window.partitionBy("n", "rows1", "rows2"))
    return saved(common.select("token", item.alias("item")))


def with_items(urls: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of URLs with the item of each of their common tokens, repeated if several tokens share it."""
    uses = urls.select("row", F.explode("tokens").alias("token")).join(small_enough(items, 200), "token")
    return uses.groupBy("row").agg(F.collect_list("item").alias("items"))


def mine_rules(labelled: DataFrame, items: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules from combinations of items to a verdict: needs, verdict, confidence, support and key.

    ``labelled`` has ``row``, ``tokens`` and ``verdict``. ``key`` is the rule's item
    that fewest labelled URLs have.
    """
    found = labelled.select("row", "verdict").join(with_items(labelled, items), "row", "left")
    known = F.array_distinct(F.coalesce("items", F.array().cast("array<string>")))
    baskets = found.select(F.array_append(known, F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.select(
        F.col("antecedent").alias("needs"),
        F.regexp_extract(F.col("consequent")[0], "^verdict:(.*)", 1).alias("verdict"),
        "confidence",
        "support",
    ).where("verdict <> ''")
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("key"), "freq")
    rules = rules.withColumn("rule_id", F.xxhash64("needs", "verdict"))
    rarest = (
        rules.select("rule_id", F.explode("needs").alias("key"))
        .join(counts, "key")
        .groupBy("rule_id")
        .agg(F.min(F.struct("freq", "key")).alias("rarest"))
    )
    return rules.join(rarest, "rule_id").select("needs", "verdict", "confidence", "support", F.col("rarest.key").alias("key"))


def judge_urls(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    rules: Sequence[tuple[str, str, str]] = LISTED,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Judge every page by its URL: id, host, path, rule, verdict and the confidence of a mined verdict.

    Among mined rules that fit, the most confident decides, then the one
    with most support, then the one that covers more of the URL's tokens, and at last ``block`` before
    ``allow``. URLs that no rule fits are allowed, and so is a null URL (its
    host and path are empty). Repeated rows and ids are judged row by row.
    Other columns are not read.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = saved(
        pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"))
        .withColumn("host", host)
        .withColumn("path", path)
        .withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
        .withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
        .withColumn("row", F.monotonically_increasing_id())
        .drop("url")
    )
    labelled = urls.where("listed is not null").select("row", "tokens", F.col("listed.verdict").alias("verdict"))
    open_urls = urls.where("listed is null")
    if labelled.isEmpty():
        mined = open_urls.select("row", F.lit(None).cast("struct<confidence:double,support:double,size:int,verdict:string>").alias("best"))
    else:
        items = token_items(labelled, min_support)
        found = saved(mine_rules(labelled, items, min_support, min_confidence))
        covered = F.size(F.filter("items", lambda item: F.array_contains("needs", item))).alias("size")
        mined = (
            with_items(open_urls, items)
            .select("row", "items", F.explode(F.array_distinct("items")).alias("key"))
            .join(small_enough(found, 500), "key")
            .where(F.size(F.array_except("needs", "items")) == 0)
            .groupBy("row")
            .agg(F.max(F.struct("confidence", "support", covered, "verdict")).alias("best"))
        )
    return urls.join(mined, "row", "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "best.verdict", F.lit("allow")).alias("verdict"),
        F.col("best.confidence").alias("confidence"),
    )
