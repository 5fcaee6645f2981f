"""Quality rules for documents and for the hosts they come from.

Each document is measured and judged by simple rules. Failures are then counted by host,
and each host's failure rate is shrunk towards the rate of all hosts with an empirical beta
prior, so a host with few documents isn't condemned for one bad page. Documents of hosts
that fail too often go as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.common import stored

SPACE = r"[\\x20\\x09-\\x0D]"
# An SQL array of the text's words; text is never null here.
WORDS = rf"filter(split(text, '{SPACE}+'), w -> w != '')"
# Words inside three-word windows that occur twice or more. The windows' hashes are sorted
# with their places, neighbours with equal hashes are kept, and covered words are counted.
REPEATED_WORDS = """
    CASE WHEN size(words) < 4 THEN 0 ELSE
    transform(array(sort_array(transform(sequence(0, size(words) - 3), i ->
        struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS h, i AS i)))), s ->
    aggregate(
        array_sort(filter(
            transform(s, (x, k) -> if(
                (k > 0 AND s[greatest(k - 1, 0)].h = x.h)
                OR (k < size(s) - 1 AND s[least(k + 1, size(s) - 1)].h = x.h), x.i, -1)),
            i -> i >= 0)),
        struct(-3 AS last, 0 AS words),
        (a, i) -> struct(i AS last, a.words + least(3, i - a.last) AS words),
        a -> a.words))[0] END
"""


def host_of(source: str) -> Column:
    """The host of a web address in lower case; a source that is no address stands for itself."""
    host = F.lower(F.regexp_extract(source, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    return F.coalesce(F.when(host != "", host), source, F.lit(""))


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, host and the document's counts; a null text has no words."""
    lines = rf"transform(filter(split(text, '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]'), l -> xxhash64(l))"
    counted = f"""transform(array({WORDS}), words -> struct(
        size(words) AS n_words, {REPEATED_WORDS} AS n_repeat_words))[0]"""
    spaces = "concat(' ', char(9), char(10), char(11), char(12), char(13))"
    return (
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            host_of("source").alias("host"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .select(
            "doc_id",
            "host",
            F.expr(counted).alias("counted"),
            F.expr(f"length(translate(text, {spaces}, ''))").alias("word_chars"),
            F.expr("length(text) - length(translate(text, '#*$%&|<>', ''))").alias("n_symbols"),
            F.expr(f"transform(array({lines}), l -> size(l) - size(array_distinct(l)))[0]").alias(
                "n_dup_lines"
            ),
        )
        .select("doc_id", "host", "counted.*", "word_chars", "n_symbols", "n_dup_lines")
    )


def judge_documents(
    docs: DataFrame, least_words: int = 50, most_repeated: int = 50, host_limit: float = 0.5
) -> DataFrame:
    """doc_id, the counts, base_failed, host_rate and kept for every row.

    A document fails with fewer than `least_words` words or more than `most_repeated`
    percent repeated words. It is kept if it passes and its host's shrunk failure rate is
    at most `host_limit`. The host is taken from `source`. Null and empty texts fail. Documents without a source share one
    host. Repeated rows count and are returned as often as they occur.
    """
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")
    )
    measured = stored(measures(docs).withColumn("base_failed", failed))
    hosts = stored(
        measured.groupBy("host").agg(
            F.count("*").alias("pages"), F.sum(F.col("base_failed").cast("int")).alias("failures")
        )
    )
    rate = F.col("failures") / F.col("pages")
    mean, variance, inverse = hosts.agg(
        F.sum("failures") / F.sum("pages"), F.var_pop(rate), F.avg(1 / F.col("pages"))
    ).first()
    # Method of moments: what hosts differ by beyond the chance of drawing their pages.
    mean = mean or 0.0
    spread = mean * (1 - mean)
    between = max((variance or 0.0) - spread * (inverse or 0.0), spread / 1000, 1e-12)
    strength = max(2.0, spread / between - 1)
    verdicts = hosts.select(
        "host",
        ((F.col("failures") + mean * strength) / (F.col("pages") + strength)).alias("host_rate"),
    )
    return measured.join(verdicts, "host").select(
        "doc_id",
        *(
            F.col(c).cast("bigint").alias(c)
            for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        ),
        "base_failed",
        (~F.col("base_failed") & (F.col("host_rate") <= host_limit)).alias("kept"),
        "host_rate",
    )
