"""Full-text search: an inverted index of words, and BM25 ranking of the documents for many searches at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialgrid.operators.joins import join_summary, materialize

# How fast repeats of a word stop counting, and how much long documents lose.
K1, B = 1.2, 0.75


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def word_index(documents: DataFrame, key: str, texts: list[str], keep: list[str]) -> DataFrame:
    """One row per word and document: word, ``key``, ``keep``, count and the document's length in words.

    Sorted by word, so that a search reads only the files and row groups that can hold its words.  The empty word
    stands for a document as a whole.
    """
    found = F.concat(*[F.coalesce(words(F.col(t)), F.array().cast("array<string>")) for t in texts])
    split = documents.select(key, *keep, found.alias("words")).withColumn("length", F.size("words"))
    each = split.select(key, *keep, "length", F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
    counts = each.groupBy("word", key, *keep, "length").agg(F.count(F.lit(1)).alias("count"))
    return counts.repartitionByRange("word", key).sortWithinPartitions("word", key)


def search(index: DataFrame, searches: DataFrame, query: str, key: str, matches: Column, best: int = 10) -> DataFrame:
    """The ``best`` documents of each row of ``searches`` by BM25, of those that ``matches`` lets through.

    Returns the other columns of ``searches`` with rank, ``key`` and score (6 decimals); equal scores go to the
    smaller key.
    """
    own = [c for c in searches.columns if c != query]
    asked = materialize(searches.withColumn("search", F.monotonically_increasing_id()).select(
        "search", *own, F.explode(F.array_distinct(words(F.col(query)))).alias("word")))
    documents, length = index.where("word = ''").agg(F.count(F.lit(1)), F.avg("length")).first()
    postings = materialize(join_summary(index, asked.select("word").distinct(), ["word"]))
    held = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    weighed = join_summary(postings, held, ["word"])
    rarity = F.log(1 + (documents - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    gain = F.col("count") * (K1 + 1) / (F.col("count") + K1 * (1 - B) + K1 * B * F.col("length") / F.lit(length))
    hits = join_summary(weighed.withColumn("gain", rarity * gain), asked, ["word"]).where(matches)
    scores = hits.groupBy("search", *own, key).agg(F.round(F.sum("gain"), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), key))
    return scores.withColumn("rank", rank).where(F.col("rank") <= best).select(*own, "rank", key, "score")
