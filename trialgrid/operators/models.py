"""Learned models with Spark ML: termination risk and condition topic clusters."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialgrid.functions.dates import months_between, registry_date_of
from trialgrid.functions.text import split_items
from trialgrid.operators.joins import materialize

OPEN_STATUSES = ("RECRUITING", "ACTIVE_NOT_RECRUITING", "NOT_YET_RECRUITING", "ENROLLING_BY_INVITATION")
CATEGORICAL = ("study_type", "funder_type", "phases")
# Columns that a study's features are made of, besides its id and status.
STUDY_TRAITS = (*CATEGORICAL, "enrollment", "conditions", "interventions", "collaborators", "start_date", "completion_date")


def _n_items(col: str):
    return F.coalesce(F.size(F.filter(split_items(col), lambda p: p != "")), F.lit(0))


def _category(col: str):
    """Code of a categorical value; missing and blank ones have codes too, since a category needs a name."""
    code = F.upper(F.trim(F.col(col)))
    return F.when(code == "", "EMPTY").otherwise(F.coalesce(code, F.lit("NULL"))).alias(col)


def study_features(df: DataFrame) -> DataFrame:
    """Numeric and categorical traits of a study known before it ends (no status or id)."""
    start = registry_date_of(df, "start_date")
    end = registry_date_of(df, "completion_date")
    planned = months_between(end, start)
    return df.select(
        "nct_number", "study_status",
        *[_category(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce(F.col("enrollment"), F.lit(0)), F.lit(0)).cast("double")).alias("log_enrollment"),
        F.col("enrollment").isNull().cast("double").alias("enrollment_missing"),
        _n_items("conditions").cast("double").alias("n_conditions"),
        _n_items("interventions").cast("double").alias("n_interventions"),
        _n_items("collaborators").cast("double").alias("n_collaborators"),
        F.coalesce(F.when((planned >= 0) & (planned < 1200), planned), F.lit(-1.0)).alias("planned_months"),
        F.coalesce(F.year(start), F.lit(0)).cast("double").alias("start_year"),
    )


def termination_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + [
        "log_enrollment", "enrollment_missing", "n_conditions", "n_interventions", "n_collaborators",
        "planned_months", "start_year"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[*idx, ohe, assemble, lr])


def termination_risk(dedup: DataFrame, model_path: str, seed: int = 7):
    """Train on a random 80% of finished studies, score the held-out 20% and open studies.

    Returns (scores, held-out AUC).  The fitted pipeline is saved under ``model_path``.
    """
    feats = materialize(study_features(dedup))
    label = F.when(F.col("study_status") == "TERMINATED", 1.0).when(F.col("study_status") == "COMPLETED", 0.0)
    labeled = feats.withColumn("label", label).where(F.col("label").isNotNull())
    train, test = labeled.randomSplit([0.8, 0.2], seed=seed)
    model = termination_pipeline().fit(train)
    model.write().save(model_path)
    scored_test = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored_test)
    open_rows = feats.where(F.col("study_status").isin(*OPEN_STATUSES)).withColumn("label", F.lit(None).cast("double"))
    held = scored_test.select("nct_number", F.lit(True).alias("held_out"), "probability")
    opened = model.transform(open_rows).select("nct_number", F.lit(False).alias("held_out"), "probability")
    scores = held.unionByName(opened).select(
        "nct_number", "held_out", vector_to_array("probability")[1].alias("risk"))
    return scores, auc


def condition_topics(token_counts: DataFrame, k: int = 16, seed: int = 11, features: int = 1 << 14) -> DataFrame:
    """Cluster distinct condition names into k topics by TF-IDF of their words and word pieces.

    ``token_counts`` has Condition and Frequency.  Words and their 4-character pieces (so 'diabetes'
    and 'diabetic' share 'diab') are hashed, weighted by IDF, L2-normalized and clustered with k-means
    (cosine geometry).  Each cluster is labelled by the word with most mentions among its members.
    """
    words = F.regexp_extract_all(F.lower("Condition"), F.lit(r"[\p{L}]{3,}"), 0)
    pieces = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w) - 3, F.lit(1))), lambda i: F.substring(w, i, 4))))
    docs = token_counts.where(F.col("Condition") != "").select(
        "Condition", "Frequency", words.alias("words"), F.concat(words, pieces).alias("terms"))
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=features).transform(docs)
    tfidf = IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)
    normed = Normalizer(inputCol="tfidf", outputCol="features").transform(tfidf)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30)
    clustered = km.fit(normed).transform(normed).select("Condition", "Frequency", "words", "cluster")
    word_weight = clustered.select("cluster", "Frequency", F.explode(F.array_distinct("words")).alias("word")).groupBy(
        "cluster", "word").agg(F.sum("Frequency").alias("weight"))
    label = word_weight.groupBy("cluster").agg(
        F.min(F.struct((-F.col("weight")).alias("w"), F.col("word").alias("t"))).alias("__b")).select(
        "cluster", F.col("__b.t").alias("topic"))
    size = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("topic_conditions"),
                                            F.sum("Frequency").cast(T.LongType()).alias("topic_mentions"))
    return clustered.join(label, "cluster", "left").join(size, "cluster").select(
        "Condition", F.col("cluster").cast("int").alias("cluster"), "topic",
        F.col("Frequency").alias("mentions"), "topic_conditions", "topic_mentions")
