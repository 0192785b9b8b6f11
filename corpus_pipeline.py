"""Turning raw documents into packed training sequences, stage by stage.

Each stage takes (spark, documents so far, folder of tables) and its result is written before the next one
reads it, so a stage that fails can be run again alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialgrid.llm import mixing, near_duplicates, packing, pii, toxicity
from trialgrid.operators.joins import join_summary, materialize
from trialgrid.sinks.tables import shared_root
from trialgrid.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not, judged by their nearest labelled examples."""
    index = toxicity.build_index(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, index).where("score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts, and one row of each document."""
    groups = materialize(near_duplicates.near_duplicate_groups(docs))
    rows = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows"), F.bool_and("kept").alias("_kept"))
    marked = join_summary(docs, rows.where("_rows > 1 or not _kept"), ["doc_id"], "left").where("coalesce(_kept, true)")
    once = marked.where("_rows is null")
    return once.union(marked.where("_rows > 1").dropDuplicates(["doc_id"])).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix reads them; a last, partial reading holds the document's first words.

    Documents without an id are read once.
    """
    taken = mixing.mix_by_source(docs.where("doc_id is not null")).select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    rows = join_summary(docs, taken.where("_taken > 0 or _size = 0"), ["doc_id"])
    left = F.greatest(F.lit(0), F.least(F.col("_size"), F.col("_taken") - F.col("_read") * F.col("_size")))
    read = rows.withColumn("_read", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.ceil(F.col("_taken") / F.greatest("_size", F.lit(1))) - 1))))
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")
    text = F.when(left < F.col("_size"), F.array_join(F.slice(words, F.lit(1), left.cast("int")), " ")).otherwise(F.col("text"))
    mixed = read.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return mixed.select(*docs.columns).union(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of several lengths that hold the text of every document as the stages before left it."""
    return packing.packed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn over the ``documents`` table; returns the packed sequences with their texts."""
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}_{name}")
        docs = spark.read.parquet(path)
    return docs
