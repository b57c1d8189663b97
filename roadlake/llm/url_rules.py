"""Verdicts on page addresses from listed rules and from rules mined out of them."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.staging import staged

#: Host and path beginning of the listed rules, with their verdicts.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
DEFAULT = "allow"
#: A mined rule holds for this share of the judged pages, and is right for this share of those it fits.
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule whose host is the page's or a parent domain and whose path begins the page's path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """All distinct host labels and path words of an address, marked by where they stand; no numbers."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.lower(path), "[/._-]"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.rlike(r":\d*$"))))


def merge_tokens(judged: DataFrame) -> DataFrame:
    """(token, item): tokens that occur on exactly the same judged pages become one item, named after the first.

    Any of them says as much as all of them. Mined one by one, the words of a path
    that many pages share would give a rule for each of their combinations.
    """
    page = F.xxhash64("tokens")
    places = judged.select("tokens").distinct().select(F.explode("tokens").alias("token"), page.alias("page"))
    same = places.groupBy("token").agg(
        F.count("*").alias("pages"), F.sum(F.col("page").cast("decimal(38,0)")).alias("sum"), F.bit_xor("page").alias("xor")
    )
    # Tokens of one item stand together in one address, which bounds their number.
    items = same.groupBy("pages", "sum", "xor").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    return items.select(F.explode("tokens").alias("token"), "item")


def token_items(addresses: DataFrame, merged: DataFrame) -> DataFrame:
    """(tokens, items, by_item): each distinct token set, its items, and which token stands for which item."""
    pairs = addresses.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(merged, "token")
    return pairs.groupBy("tokens").agg(
        F.array_sort(F.collect_set("item")).alias("items"), F.collect_list(F.struct("item", "token")).alias("by_item")
    )


def mine_rules(judged: DataFrame, support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(token, tokens, verdict, confidence, support): rules from token combinations to a verdict.

    ``judged`` has the columns ``tokens`` and ``verdict``. FP-growth counts the
    combinations; rules below the given support or confidence are pruned.
    ``token`` is the rarest of a rule's tokens, under which the rule is filed.
    """
    verdict = F.concat(F.lit("verdict:"), F.col("verdict"))
    baskets = judged.select(F.array_append("tokens", verdict).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
        "confidence",
        "support",
    )
    single = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    filed = rules.select(F.explode("tokens").alias("token"), "*").join(single, "token")
    return (
        filed.groupBy("tokens", "verdict")
        .agg(
            F.min(F.struct("freq", "token")).getField("token").alias("token"),
            F.first("confidence").alias("confidence"),
            F.first("support").alias("support"),
        )
        .select("token", "tokens", "verdict", "confidence", "support")
    )


def apply_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, verdict, because): the surest mined rule for each token set that one fits.

    Rules are found through the one item they are filed under, then checked whole.
    """
    fitting = (
        sets.select("*", F.explode("items").alias("token"))
        .join(rules.withColumnRenamed("tokens", "needed"), "token")
        .where(F.size(F.array_except("needed", "items")) == 0)
    )
    reasons = F.filter("by_item", lambda pair: F.array_contains("needed", pair["item"]))["token"]
    best = F.max(F.struct("confidence", "support", "verdict", "needed", F.array_sort(reasons).alias("because")))
    return fitting.groupBy("tokens").agg(best.alias("best")).select("tokens", "best.verdict", "best.because")


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, default: str = DEFAULT) -> DataFrame:
    """(page_id, host, path, rule, verdict, because): one row for each row of ``pages``.

    A listed rule decides the pages it fits, the longest first. Their verdicts
    are the labels from which rules between address tokens are mined, and those
    decide the other pages; ``because`` holds the page's tokens that fit the mined rule. Pages
    that no rule fits, null addresses among them, get ``default``. Columns other
    than ``page_id`` and ``url`` are not read.

    Mined rules are matched against distinct token sets, so a host with a third
    of all pages is matched once for each kind of path.
    """
    if unknown := set(rules.values()) - {"block", "allow"}:
        raise ValueError(f"verdicts are block or allow, not {sorted(unknown)}")
    host, path = split_url(F.col("url").cast("string"))
    listed = listed_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*(F.lit(x) for item in rules.items() for x in item)) if rules else None
    addresses = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*", listed.alias("rule"), url_tokens(F.col("host"), F.col("path")).alias("tokens")
    )
    addresses = staged(
        addresses.withColumn("listed", verdicts[F.col("rule")] if rules else F.lit(None).cast("string")), "addresses"
    )
    judged = addresses.where("listed IS NOT NULL").select("tokens", F.col("listed").alias("verdict"))
    merged = staged(merge_tokens(judged), "merged-tokens")
    labelled = judged.join(token_items(judged, merged), "tokens", "left").select(
        F.coalesce("items", F.array().cast("array<string>")).alias("tokens"), "verdict"
    )
    rules = staged(mine_rules(labelled), "mined-rules")
    mined = staged(apply_rules(token_items(addresses.where("listed IS NULL"), merged), rules), "mined-verdicts")
    return addresses.join(mined, (F.col("listed").isNull()) & (addresses.tokens == mined.tokens), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "verdict", F.lit(default)).alias("verdict"), "because"
    )
