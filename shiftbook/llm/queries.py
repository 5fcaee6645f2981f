"""The text operators applied to whole tables, one query each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.common import benchmark, documents, id_fold, labels
from shiftbook.llm.decontamination import find_leaks
from shiftbook.llm.host_rules import judge_documents
from shiftbook.llm.language_model import score_documents
from shiftbook.llm.packing import pack_documents
from shiftbook.llm.personal_data import find_personal_data
from shiftbook.llm.repeated_bytes import remove_repeated_bytes
from shiftbook.llm.repeated_words import remove_repeated_words
from shiftbook.llm.sharding import shard_documents
from shiftbook.llm.simhash import near_duplicates
from shiftbook.llm.toxicity import labelled_texts, score_toxicity
from shiftbook.llm.url_filter import judge_addresses

BASE_KINDS = ["email", "ip", "card", "phone"]
ADDRESS_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = documents(spark, base_dir)
    held_out = id_fold() == 0
    labelled = labelled_texts(docs, labels(spark, base_dir).where(~held_out))
    scored = score_toxicity(docs, labelled)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "hits")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(documents(spark, base_dir), benchmark(spark, base_dir))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likelihood of every document under a model trained outside the held-out fold."""
    held_out = id_fold() == 1
    scored = score_documents(documents(spark, base_dir), ~held_out)
    return scored.withColumn("held_out", held_out)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return pack_documents(documents(spark, base_dir), capacity=2048)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, base_dir), width=3, allowance=2)


def repeated_byte_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier."""
    return remove_repeated_bytes(documents(spark, base_dir), length=100)


def repeated_word_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without word windows that occur earlier."""
    return remove_repeated_words(documents(spark, base_dir), window=20)


def curve_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_documents(documents(spark, base_dir), shards=40)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where personal data stands in every document, with counts by kind."""
    found = find_personal_data(documents(spark, base_dir))

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in BASE_KINDS),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.concat("base", "more")).alias("spans"),
    )


def host_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and quality verdict of every document, its host's record included."""
    return judge_documents(documents(spark, base_dir))


def judged_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the model learned from the rules."""
    pages = spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet")
    return judge_addresses(pages, ADDRESS_RULES)
