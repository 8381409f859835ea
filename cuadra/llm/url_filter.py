"""Allowing or blocking web addresses by domain rules and, beyond them, by a learned filter."""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.common import broadcast_within
from cuadra.sources.tables import read_table

# (verdict, host and path prefix)
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_FEATURES = [
    "_length", "_host_length", "_depth", "_labels", "_digit_ratio", "_entropy",
    "_parameters", "_hyphens", "_suffix_rows", "_suffix_blocked",
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct(verdict, rule), or null.

    A rule fits its host and all subdomains, if the path starts with the rule's path.
    """
    fitted = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        fitted = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fitted)
    return fitted


def _entropy(text: Column) -> Column:
    """Bits per character of the distribution of characters in ``text``."""
    size = F.length(text)

    def bits(total, char):
        share = (size - F.length(F.replace(text, char, F.lit("")))) / size
        return total - share * F.log2(share)

    chars = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.when(size > 0, F.aggregate(chars, F.lit(0.0), bits)).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that the url alone gives, and its ``_suffix`` (the last label of the host)."""
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "_suffix": F.substring_index("host", ".", -1),
        "_length": F.length(url).cast("double"),
        "_host_length": F.length("host").cast("double"),
        "_depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "_labels": F.size(F.split("host", r"\.")).cast("double"),
        "_digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "_entropy": _entropy(url),
        "_parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "_hyphens": F.regexp_count(F.col("host"), F.lit("-")).cast("double"),
    })


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, max_training_rows: int = 200_000, trees: int = 20, seed: int = 5
) -> DataFrame:
    """Allow or block every page's url.

    Urls that a rule fits take its verdict. They are also the labelled examples from which
    gradient-boosted trees learn lexical features (length, depth, digit ratio, entropy,
    parameter count, and how many labelled urls share the host's suffix and how often those
    are blocked); both verdicts weigh the same. The trees judge the rest. The trees are fitted on at most about
    ``max_training_rows`` of the examples, drawn by a hash of the url; the suffix statistics
    cover them all.

    Returns page_id, host, path, rule (null where none fits), verdict and block_score (the
    trees' probability of a block, null where a rule decides). A null url, or one without
    ``://``, has an empty host and path and is judged by the trees. Equal urls get equal
    verdicts. If the rules label no url, or all alike, there is nothing to learn: the rest
    then takes the one verdict seen, or is allowed.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    rows = lexical_features(known).withColumn("_blocked", (F.col("_rule.verdict") == "block").cast("double"))
    suffixes = rows.where("_blocked is not null").groupBy("_suffix").agg(
        F.log1p(F.count(F.lit(1))).alias("_suffix_rows"), ((F.sum("_blocked") + 0.5) / (F.count(F.lit(1)) + 1)).alias("_suffix_blocked")
    )
    rows = rows.join(broadcast_within(suffixes, 100_000), "_suffix", "left").fillna({"_suffix_rows": 0.0, "_suffix_blocked": 0.5})
    seen = {r["_blocked"]: r["count"] for r in rows.where("_blocked is not null").groupBy("_blocked").count().collect()}
    out = ["page_id", "host", "path", F.col("_rule.rule").alias("rule")]
    if len(seen) < 2:
        only = "block" if seen.get(1.0) else "allow"
        return rows.select(*out, F.coalesce("_rule.verdict", F.lit(only)).alias("verdict"), F.lit(None).cast("double").alias("block_score"))
    share = min(1.0, max_training_rows / sum(seen.values()))
    drawn = F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000)
    features = VectorAssembler(inputCols=_FEATURES, outputCol="_features")
    examples = features.transform(rows.where(F.col("_blocked").isNotNull() & drawn)).select(
        "_features", "_blocked", F.when(F.col("_blocked") == 1.0, 0.5 / seen[1.0]).otherwise(0.5 / seen[0.0]).alias("_weight")
    )
    boosted = GBTClassifier(featuresCol="_features", labelCol="_blocked", predictionCol="_predicted", weightCol="_weight", maxIter=trees, maxDepth=4, seed=seed)
    model = boosted.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(examples)
    judged = model.transform(features.transform(rows))
    learned = F.when(F.col("_predicted") == 1.0, "block").otherwise("allow")
    score = F.when(F.col("_rule").isNull(), vector_to_array("_probability")[1])
    return judged.select(*out, F.coalesce("_rule.verdict", learned).alias("verdict"), score.alias("block_score"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url allowed or blocked."""
    return judge_urls(read_table(spark, folder, "pages"))
