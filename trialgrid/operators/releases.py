"""Releases of a registry: their differences field by field, and an archive that keeps every one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialgrid.operators.dedup import snapshot_order
from trialgrid.operators.joins import materialize
from trialgrid.sinks.tables import latest_version, publish


def release_diff(old: DataFrame, new: DataFrame, key: str = "nct_number") -> DataFrame:
    """What changed from ``old`` to ``new``, both with one row per ``key`` and the same columns.

    A row added or removed gives one row with null field and values; a row in both gives one per column whose
    values differ, as text.  An empty text counts as null, and nulls are equal.
    """
    fields = [c for c in old.columns if c != key]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(key, F.struct(*[F.nullif(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in fields]).alias(name))

    both = side(old, "old").join(side(new, "new"), key, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.filter(F.array(*[F.struct(F.lit(c).alias("field"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value")) for c in fields]),
                         lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    whole = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("field", "old_value", "new_value")]))
    rows = both.select(key, change.alias("change"), F.explode(F.when(change == "changed", differing).otherwise(whole)).alias("f"))
    return rows.select(key, "change", "f.*")


def read_archive(spark: SparkSession, path: str) -> DataFrame | None:
    """What each release changed: ``release``, ``file_name`` and the full record of every study that it added or
    replaced, and one row without a study per release.  None if nothing is archived yet."""
    latest = latest_version(spark, path)
    if latest is None:
        return None
    schema = spark.read.parquet(latest).schema
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{path}/versions")


def archive_releases(records: DataFrame, files: DataFrame, path: str, key: str = "nct_number") -> DataFrame:
    """Add the delivered ``files`` (file_name) to the archive at ``path``, one release each, in order of their names.

    ``records`` holds the registry columns with the file_name they came in.  The registry after a release has one
    current row per study, of all records up to it.  Only studies that a release adds or replaces are stored with it,
    so an archive grows with what changes, not with releases times studies.  Files archived before are passed
    over, and nothing stored is ever rewritten.
    """
    spark = records.sparkSession
    columns = [c for c in records.columns if c != "file_name"]
    old = read_archive(spark, path)
    last = 0
    if old is not None:
        last = old.agg(F.max("release")).first()[0]
        files = files.join(old.where(F.col(key).isNull()), "file_name", "left_anti")
    # One row per file: a small table.
    number = F.row_number().over(Window.orderBy("file_name")) + F.lit(last)
    new = materialize(files.select("file_name").distinct().select("file_name", number.cast("int").alias("release")))
    if new.isEmpty():
        return old
    rows = records.join(new, "file_name").select("release", *columns)
    if old is not None:
        rows = rows.union(old.where(F.col(key).isNotNull()).select(F.lit(last).alias("release"), *columns))
    # Partial minima keep one row per study and release, however often a file repeats a study.
    best = rows.groupBy(key, "release").agg(F.min(snapshot_order(rows, columns)).alias("own"))
    in_order = Window.partitionBy(key).orderBy("release")
    seen = best.select("release", F.min("own").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
                       F.min("own").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    changed = seen.where((F.col("release") > last) & (F.col("before").isNull() | (F.col("before") != F.col("now"))))
    stored = changed.join(new, "release").select("release", "file_name", *[F.col("now.row").getField(c).alias(c) for c in columns])
    publish(stored.unionByName(new, allowMissingColumns=True), path)
    return read_archive(spark, path)


def registry_at(archive: DataFrame, release: int, key: str = "nct_number") -> DataFrame:
    """The whole registry as it stood after ``release``."""
    columns = [c for c in archive.columns if c not in ("release", "file_name")]
    known = archive.where((F.col("release") <= release) & F.col(key).isNotNull())
    return known.groupBy(key).agg(F.max_by(F.struct(*columns), "release").alias("row")).select("row.*")


def release_counts(archive: DataFrame, matches, key: str = "nct_number") -> DataFrame:
    """Per release: studies in its registry, those added and replaced, and those for which ``matches`` holds.

    Each release is counted from the one before it and its own changes.
    """
    history = Window.partitionBy(key).orderBy("release")
    listed = F.col(key).isNotNull()
    holds = F.coalesce(matches & listed, F.lit(False)).cast("long")
    rows = archive.select("release", "file_name", key, holds.alias("holds"))
    known = rows.where(listed).withColumns({"first": F.row_number().over(history) == 1,
                                            "step": F.col("holds") - F.coalesce(F.lag("holds").over(history), F.lit(0))})
    changes = known.groupBy("release").agg(F.count_if("first").alias("added"), F.count_if(~F.col("first")).alias("replaced"), F.sum("step").alias("step"))
    all_releases = rows.where(~listed).select("release", "file_name").join(changes, "release", "left").fillna(0)
    # One row per release: a small table.
    so_far = Window.orderBy("release")
    return all_releases.select("release", "file_name", F.sum("added").over(so_far).alias("studies"), "added", "replaced",
                               F.sum("step").over(so_far).alias("matching"))
