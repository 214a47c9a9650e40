"""URL filtering by hand-written rules, and by rules mined from them for all other URLs.

URLs that a hand-written rule decides are the labelled examples. FP-growth finds
which combinations of URL tokens (host labels and path segments) go with one
verdict; tokens that always occur together count as one, so that a long path
doesn't double the combinations with every segment. Combinations with enough support and confidence become rules, matched
through an index from token to rule. Different token sets are few next to pages,
so all mining and matching is done once for each token set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """Decides the URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct host labels and path segments without numbers, each marked by where it stands."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host "), x))
    segments = F.filter(F.split(path, "/"), lambda x: (x != "") & ~x.rlike("[0-9]"))
    return F.array_sort(F.array_distinct(F.concat(labels, F.transform(segments, lambda x: F.concat(F.lit("path "), x)))))


def _decided(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; NULL where none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    min_support: float = 0.005,
    min_confidence: float = 0.8,
    default: str = "allow",
) -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``pages`` has url. rule is the text of the hand-written rule that decides, or
    NULL; then the mined rule with the highest confidence (then support, then the
    verdict's name) decides, and ``default`` where none fits. A rule is mined if
    its tokens and verdict stand in ``min_support`` of the different decided token sets
    and ``min_confidence`` of those with its tokens have its verdict. NULL and
    malformed URLs have an empty host and path. Columns with the new names are
    replaced.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parsed = pages.drop("host", "path", "rule", "verdict", "_tokens").withColumns({"host": host, "path": path})
    text, verdict = _decided(F.col("host"), F.col("path"), rules)
    parsed = parsed.withColumns({"rule": text, "_ruled": verdict, "_tokens": url_tokens(F.col("host"), F.col("path"))})

    examples = parsed.filter("_ruled IS NOT NULL").select("_tokens", "_ruled").distinct()
    tokens = examples.select("_tokens", "_ruled", F.explode("_tokens").alias("token"))
    # Tokens that stand in exactly the same examples are one item: rules on any choice of them would all say the same.
    example = F.xxhash64("_tokens", "_ruled")
    item = F.concat_ws(" ", F.count(F.lit(1)), F.bit_xor(example), F.bit_xor(F.xxhash64(example)))
    folded = tokens.groupBy("token").agg(item.alias("item"))
    items = (
        tokens.join(folded, "token")
        .groupBy("_tokens", "_ruled")
        .agg(F.collect_set("item").alias("found"))
        .select(F.concat("found", F.array(F.concat(F.lit("verdict "), F.col("_ruled")))).alias("items"))
    )
    mined = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    verdict_rules = mined.filter(F.col("consequent")[0].startswith("verdict ") & ~F.exists("antecedent", lambda x: x.startswith("verdict "))).select(
        F.xxhash64(F.array_sort("antecedent")).alias("mined"),
        "antecedent",
        F.struct("confidence", "support", F.substring(F.col("consequent")[0], 9, 1000).alias("verdict")).alias("ruling"),
    )
    index = verdict_rules.select("mined", "ruling", F.size("antecedent").alias("needed"), F.explode("antecedent").alias("item"))

    open_sets = parsed.filter("_ruled IS NULL").select("_tokens").distinct()
    rulings = (
        open_sets.select("_tokens", F.explode("_tokens").alias("token"))
        .join(folded, "token")
        .select("_tokens", "item")
        .distinct()
        .join(index, "item")
        .groupBy("_tokens", "mined", "ruling", "needed")
        .agg(F.count(F.lit(1)).alias("found"))
        .filter("found = needed")
        .groupBy("_tokens")
        .agg(F.max("ruling").getField("verdict").alias("_mined"))
    )
    return (
        parsed.join(rulings, "_tokens", "left")
        .withColumn("verdict", F.coalesce("_ruled", "_mined", F.lit(default)))
        .drop("_tokens", "_ruled", "_mined")
    )
