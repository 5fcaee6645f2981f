"""Turn raw documents into packed training sequences, stage by stage.

    toxicity         drops toxic documents
    near_duplicates  keeps the first document of each group of near copies
    decontamination  drops documents that hold benchmark items
    personal_data    replaces personal data by its kind
    packing          lays the documents' tokens out in training sequences

Each stage is a function of (spark, docs, base_dir). All but the last return the columns of
the documents table. `run` writes each result to the shared work folder and gives it to the
next stage, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.common import benchmark, documents, labels, stored
from shiftbook.llm.decontamination import find_leaks
from shiftbook.llm.packing import pack_documents
from shiftbook.llm.personal_data import redact_personal_data
from shiftbook.llm.simhash import near_duplicates
from shiftbook.llm.toxicity import labelled_texts, score_toxicity


def row_key() -> Column:
    """Tells rows apart by id and text, as different texts may share an id or have none."""
    return F.xxhash64("doc_id", "text")


def keyed(docs: DataFrame) -> DataFrame:
    """The texts with their row keys in place of their ids."""
    return docs.select(row_key().alias("doc_id"), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row key isn't among `rejected` (one column, doc_id)."""
    keys = rejected.select(F.col("doc_id").alias("rejected_key")).distinct()
    return docs.join(keys, row_key() == keys["rejected_key"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, learned from all labels, rejects."""
    labelled = labelled_texts(docs, labels(spark, base_dir))
    scored = score_toxicity(keyed(docs), labelled)
    return without(docs, stored(scored.where("predicted = 1").select("doc_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the least id of each group; one row where rows repeat it.

    Documents without an id come last.
    """
    groups = stored(near_duplicates(keyed(docs), width=3, allowance=2))
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    ids = docs.select(row_key().alias("row_key"), "doc_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = ids.join(members, "row_key").groupBy("component_id").agg(F.min(order)["row_key"].alias("row_key"))
    chosen = stored(first.select(F.col("row_key").alias("chosen_key")))
    kept = docs.join(chosen, row_key() == chosen["chosen_key"], "left_semi")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    keys = repeated.toDF("repeated_key")
    again = kept.join(keys, row_key() == keys["repeated_key"], "left_semi")
    return without(kept, repeated).union(again.dropDuplicates(["doc_id", "text"]))


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without(docs, stored(find_leaks(keyed(docs), benchmark(spark, base_dir)).select("doc_id")))


def redact(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data; n_chars follows the new text."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = documents(spark, base_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
