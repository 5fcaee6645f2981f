"""Allow or block web addresses by rules, and by a learned model where no rule fits.

The addresses that a rule decides are the labelled examples. Gradient-boosted trees learn
from what such addresses look like: length, depth, digits, entropy, parameters, and how
often addresses with the same host suffix occur and get blocked. The trees then judge the
addresses that no rule names.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.common import stored

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Statistics of suffixes are kept by hash in this many rows at most, whatever the table's size.
SUFFIX_ROWS = 1 << 16

LEXICAL_FEATURES = {
    "size": "length(url)",
    "host_size": "length(host)",
    "host_labels": "size(split(host, '[.]'))",
    "depth": "size(filter(split(path, '/'), part -> part != ''))",
    "digit_ratio": "length(regexp_replace(url, '[^0-9]', '')) / greatest(1, length(url))",
    "hyphens": "length(host) - length(replace(host, '-', ''))",
    "parameters": "size(regexp_extract_all(url, '[?&][^?&#=]+=', 0))",
    "entropy": """aggregate(
        array_distinct(regexp_extract_all(url, '(?s).', 0)), 0D, (sum, letter) -> sum - (
            (length(url) - length(replace(url, letter, ''))) / length(letter) / length(url)
            * ln((length(url) - length(replace(url, letter, ''))) / length(letter) / length(url))))""",
}


def fitting_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of the (verdict, "host/path") rules that fits the columns host and path.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    fits = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1], r[0])):
        name, slash, rest = rule.partition("/")
        here = (F.col("host") == name.lower()) | F.col("host").endswith("." + name.lower())
        fits.append(
            F.when(
                here & F.col("path").startswith(slash + rest),
                F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")),
            )
        )
    return F.coalesce(*fits)


def parsed_addresses(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """page_id, url, host and path, with the rule that fits and its verdict."""
    lowered = F.translate(
        F.regexp_extract("url", HOST_AND_PATH, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
        .withColumns({"host": lowered, "path": F.regexp_extract("url", HOST_AND_PATH, 2)})
        .withColumn("decided", fitting_rule(rules))
        .select("page_id", "url", "host", "path", "decided.*")
    )


def suffix_number() -> Column:
    return F.pmod(F.xxhash64(F.substring_index("host", ".", -2)), F.lit(SUFFIX_ROWS))


def half() -> Column:
    """Deals addresses out to two halves, so that no example helps to describe itself."""
    return F.pmod(F.hash("url"), F.lit(2))


def suffix_statistics(parsed: DataFrame) -> DataFrame:
    """Pages, and labelled and blocked ones in each half, by hashed host suffix."""

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, F.lit(1)))

    known, blocked = F.col("rule").isNotNull(), F.col("verdict") == BLOCK
    return parsed.groupBy(suffix_number().alias("suffix")).agg(
        F.count("*").alias("suffix_pages"),
        *(count(known & (half() == k)).alias(f"known_{k}") for k in (0, 1)),
        *(count(blocked & (half() == k)).alias(f"blocked_{k}") for k in (0, 1)),
    )


def with_features(parsed: DataFrame, statistics: DataFrame) -> DataFrame:
    """The addresses with a vector of their features."""

    def of_other_half(name: str) -> Column:
        own = F.when(half() == 0, F.col(f"{name}_0")).otherwise(F.col(f"{name}_1"))
        return F.col(f"{name}_0") + F.col(f"{name}_1") - F.when(F.col("rule").isNull(), 0).otherwise(own)

    described = (
        parsed.withColumn("suffix", suffix_number())
        .join(F.broadcast(statistics), "suffix")
        .withColumns({name: F.expr(sql).cast("double") for name, sql in LEXICAL_FEATURES.items()})
        .withColumns(
            {
                "suffix_frequency": F.log("suffix_pages"),
                "suffix_blocked": (of_other_half("blocked") + 0.5) / (of_other_half("known") + 1),
            }
        )
    )
    names = [*LEXICAL_FEATURES, "suffix_frequency", "suffix_blocked"]
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(described)
    return assembled.select("page_id", "url", "host", "path", "rule", "verdict", "features")


def judge_addresses(
    pages: DataFrame, rules: list[tuple[str, str]], sample: int = 20_000, trees: int = 20
) -> DataFrame:
    """page_id, host, path, rule and verdict ("allow" or "block") for every row of `pages`.

    The longest rule that fits decides, of equally long ones the first by name; `rule` is null
    where none fits. The model learns from about `sample` distinct addresses at most that a
    rule decides, chosen by hash; suffixes are counted over all rows. Unless rules decide addresses both
    ways, there is nothing to learn, and what no rule names is allowed. An address that is
    null or has no "://" has an empty host and path, and is judged like any other. Repeated
    rows count and are returned as often as they occur. Columns besides page_id and url are
    ignored. Rules become part of the query, so they should number thousands at most.
    """
    parsed = parsed_addresses(pages, rules)
    statistics = stored(suffix_statistics(parsed))
    known, blocked = statistics.agg(
        F.sum(F.col("known_0") + F.col("known_1")), F.sum(F.col("blocked_0") + F.col("blocked_1"))
    ).first()
    if not known or blocked in (0, known):
        verdict = F.coalesce("verdict", F.lit(ALLOW))
        return parsed.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
    steps = 1 << 30
    chosen = F.pmod(F.xxhash64("url"), F.lit(steps)) < int(steps * min(1.0, sample / known))
    examples = parsed.where(F.col("rule").isNotNull() & chosen).dropDuplicates(["url"])
    labelled = stored(
        with_features(examples, statistics)
        .select("features", (F.col("verdict") == BLOCK).cast("double").alias("label"))
        .coalesce(4)
    )
    described = with_features(parsed, statistics)
    if labelled.select("label").distinct().count() < 2:
        judged = described.withColumn("prediction", F.lit(float(2 * blocked > known)))
    else:
        model = GBTClassifier(maxIter=trees, maxDepth=4, seed=1).fit(labelled)
        judged = model.transform(described)
    learned = F.when(F.col("prediction") > 0.5, BLOCK).otherwise(ALLOW)
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict")
    )
