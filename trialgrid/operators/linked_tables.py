"""The registry as linked tables: studies, the names they mention, and links between the two.

Names are known by ids that never change.  Each kind of name has a table of its own that only grows: a run adds
the names it meets for the first time, numbered on from the highest id so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialgrid.functions.text import trim_spaces
from trialgrid.operators.frequency import explode_tokens, item_pieces
from trialgrid.operators.joins import join_summary, materialize
from trialgrid.sinks.merge import merge_into, read_merged
from trialgrid.sinks.tables import publish

# The kind of name that each role of a name in a study belongs to.
KINDS = {"condition": "conditions", "intervention": "interventions", "sponsor": "organisations", "collaborator": "organisations"}
NAMES_SCHEMA = "entity_id bigint, name string"


def study_names(studies: DataFrame) -> DataFrame:
    """Distinct (nct_number, role, name): condition tokens in their normal form, and interventions, sponsor and
    collaborators without outer spaces, unless nothing is left."""
    key = ("nct_number",)
    conditions = explode_tokens(studies, "conditions", keep=key, name="name").select(*key, F.lit("condition").alias("role"), "name")
    parts = [item_pieces(studies, column, keep=key).select(*key, F.lit(role).alias("role"), trim_spaces("__piece").alias("name"))
             for role, column in (("intervention", "interventions"), ("collaborator", "collaborators"))]
    parts.append(studies.select(*key, F.lit("sponsor").alias("role"), trim_spaces("sponsor").alias("name")))
    others = parts[0].union(parts[1]).union(parts[2]).where("name != ''")
    return conditions.union(others).distinct()


def one_id_per_name(names: DataFrame) -> DataFrame:
    return names.groupBy("name").agg(F.min("entity_id").alias("entity_id")).select("entity_id", "name")


def number_rows(rows: DataFrame, first: int, name: str) -> DataFrame:
    """``rows`` numbered without gaps from ``first``, in no special order and not in one task.

    The rows are written once with ids that tell the writing task and the place in it; the sizes of the tasks
    before then turn places into numbers.
    """
    placed = materialize(rows.withColumn("__id", F.monotonically_increasing_id()))
    task = F.shiftright("__id", 33)
    placed = placed.withColumn("__task", task)
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("__task").agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select("__task", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    place = F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    return join_summary(placed, starts, ["__task"]).withColumn(name, place + F.col("__start") + first).drop("__id", "__task", "__start")


def names_with_ids(names: DataFrame, path: str) -> DataFrame:
    """The table of names at ``path`` after adding those of ``names`` that it lacks: entity_id, name."""
    spark = names.sparkSession
    known = read_merged(spark, path, NAMES_SCHEMA, one_id_per_name)
    last = 0
    if known is not None:
        last = known.agg(F.max("entity_id")).first()[0] or 0
        names = names.join(known, "name", "left_anti")
    merged = merge_into(number_rows(names.distinct(), last + 1, "entity_id").select("entity_id", "name"), path, one_id_per_name)
    return materialize(merged)


def publish_linked_tables(studies: DataFrame, path: str) -> DataFrame:
    """Write studies, names and links under ``path``; returns the links: nct_number, role, name, entity_id.

    ``studies`` has one row per study.  Studies and links are replaced by each run; a name keeps its id, also while
    no study mentions it.  Runs on one ``path`` must not overlap.
    """
    held = publish(studies, f"{path}/studies")
    mentions = materialize(study_names(held))
    links = None
    for kind in dict.fromkeys(KINDS.values()):
        own = mentions.where(F.col("role").isin([role for role, k in KINDS.items() if k == kind]))
        found = join_summary(own, names_with_ids(own.select("name"), f"{path}/{kind}"), ["name"], "left")
        links = found if links is None else links.unionByName(found)
    links = publish(links.select("nct_number", "role", "name", "entity_id"), f"{path}/links")
    lost = links.where("entity_id is null").count() + links.join(held.select("nct_number"), "nct_number", "left_anti").count()
    if lost:
        raise ValueError(f"{lost} links without a study or name")
    return links
