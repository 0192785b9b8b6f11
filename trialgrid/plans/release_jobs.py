"""Jobs that publish the registry release by release, compare releases, and search the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialgrid.functions.dates import registry_date_of
from trialgrid.functions.text import contains_ignore_case
from trialgrid.operators import linked_tables, releases, text_search
from trialgrid.operators.dedup import latest_snapshot_rows
from trialgrid.plans import sql
from trialgrid.plans.common import keywords, trials
from trialgrid.plans.export_jobs import typed_registry_rows
from trialgrid.sinks.tables import source_tag, table_dir, write_table
from trialgrid.sources import export_files as ef


def registry_linked_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between studies and the conditions, interventions and organisations they name, for joins that spelling
    doesn't disturb.  All runs share one set of names, so ids last from release to release."""
    return linked_tables.publish_linked_tables(latest_snapshot_rows(trials(spark, base_dir)), table_dir(spark, "linked_registry"))


def registry_release_diff(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Studies that the export files in ``folder`` add to, remove from or change in the registry, field by field."""
    lines = ef.read_export_lines(spark, folder)
    delivered = typed_registry_rows(ef.clean_records(ef.multiline_records(lines), ef.file_layouts(lines)))
    diff = releases.release_diff(latest_snapshot_rows(trials(spark, base_dir)), latest_snapshot_rows(delivered))
    return write_table(diff, "registry_release_diff")


def registry_release_archive(spark: SparkSession, folder: str, archive_path: str | None = None) -> DataFrame:
    """Archive the registry as it stands after each export file in ``folder``, and count the diabetes studies of each
    release, so that an analysis can be repeated on any past one (``releases.registry_at``)."""
    lines = ef.read_export_lines(spark, folder)
    layouts = ef.file_layouts(lines)
    records = typed_registry_rows(ef.clean_records(ef.multiline_records(lines), layouts), "file_name")
    archive = releases.archive_releases(records, layouts.table.select("file_name"),
                                        archive_path or table_dir(spark, f"registry_releases/{source_tag(folder)}"))
    matches = (contains_ignore_case(F.col("conditions"), "diabetes") & (F.col("study_status") == "COMPLETED")
               & registry_date_of(archive, "completion_date").isNotNull())
    return releases.release_counts(archive, matches).withColumnRenamed("matching", "diabetes_studies")


def study_text_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten studies that answer each saved search best, from an index of their titles and conditions."""
    studies = latest_snapshot_rows(trials(spark, base_dir))
    index = write_table(text_search.word_index(studies, "nct_number", ["study_title", "conditions"], ["study_status"]), "study_word_index")
    searches = keywords(spark, base_dir).select("keyword_id", "keyword", F.col("study_status").alias("wanted_status"))
    found = text_search.search(index, searches, "keyword", "nct_number", F.expr("wanted_status is null or wanted_status = study_status"))
    return found.drop("wanted_status")


STUDY_TEXT_SEARCH_SQL = (
    f"WITH docs AS (SELECT nct_number, study_status, list_concat(regexp_extract_all(lower(study_title), '[\\p{{L}}\\p{{N}}]+'), "
    f"coalesce(regexp_extract_all(lower(conditions), '[\\p{{L}}\\p{{N}}]+'), [])) AS w FROM ({sql.SNAPSHOT_DEDUP})), "
    "stats AS (SELECT count(*) AS n, avg(len(w)) AS m FROM docs), "
    "tf AS (SELECT nct_number, study_status, len(w) AS l, unnest(w) AS word FROM docs), "
    "counts AS (SELECT nct_number, study_status, l, word, count(*) AS f FROM tf GROUP BY ALL), "
    "df AS (SELECT word, count(*) AS d FROM counts GROUP BY ALL), "
    "asked AS (SELECT keyword_id, study_status AS wanted, unnest(list_distinct(regexp_extract_all(lower(keyword), '[\\p{L}\\p{N}]+'))) AS word FROM keywords), "
    "scores AS (SELECT keyword_id, nct_number, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * f * 2.2 / (f + 0.3 + 0.9 * l / m)), 6) AS score "
    "FROM asked JOIN counts USING (word) JOIN df USING (word), stats WHERE wanted IS NULL OR wanted = study_status GROUP BY ALL) "
    "SELECT keyword_id, row_number() OVER (PARTITION BY keyword_id ORDER BY score DESC, nct_number) AS rank, nct_number, score "
    "FROM scores QUALIFY rank <= 10"
)
