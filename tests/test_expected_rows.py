"""Loading export files with Spark's reader, and ordered results, against rows written out by hand."""

from trialgrid.plans import building_blocks, registry_questions
from trialgrid.sources.csv import read_csv

TRIALS = ("nct_number string, study_title string, acronym string, study_status string, conditions string, interventions string, sponsor string, "
          "collaborators string, enrollment bigint, funder_type string, study_type string, study_design string, phases string, start_date string, "
          "completion_date string, last_update_posted string")


def _registry(spark, folder, rows):
    names = [c.split()[0] for c in TRIALS.split(", ")]
    spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], TRIALS).write.parquet(f"{folder}/trials.parquet")
    return str(folder)


def test_csv_files_are_read_by_their_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Id,Note,Seen\n1,"a ""b"", c",2024-01-02\n2,,2024-02-03\n')
    text = read_csv(spark, str(tmp_path), schema="Id string, Note string, Seen string")
    assert sorted(tuple(r) for r in text.collect()) == [("1", 'a "b", c', "2024-01-02"), ("2", None, "2024-02-03")]
    typed = read_csv(spark, str(tmp_path))
    assert [t for _, t in typed.dtypes] == ["int", "string", "date"] and typed.count() == 2


def test_sorted_results_keep_their_order(spark, tmp_path):
    base = _registry(spark, tmp_path, [
        {"nct_number": "A", "conditions": "flu|Cold", "completion_date": "2021-01"}, {"nct_number": "B", "conditions": "FLU|asthma", "completion_date": "2019"},
        {"nct_number": "C", "conditions": "flu|cold", "completion_date": "2020-02-03"}, {"nct_number": "D", "completion_date": "2021"}])
    falling = [tuple(r) for r in building_blocks.sort_desc(spark, base).collect()]
    assert falling == [("flu", 3), ("cold", 2), ("asthma", 1)]
    rising = [tuple(r) for r in building_blocks.sort_asc(spark, base).collect()]
    assert [r for r in rising if r[0] is not None] == [(2019, 1), (2020, 1), (2021, 2)]


def test_preview_shows_the_first_prepared_rows(spark, tmp_path):
    rows = [{"nct_number": f"N{i}", "study_status": s, "conditions": "flu", "completion_date": "2021"} for i, s in enumerate("GCAFBDE")]
    got = registry_questions.preview(spark, _registry(spark, tmp_path, rows)).collect()
    assert [r.study_status for r in got] == list("ABCDE")
    assert all(str(r.completion_date) == "2021-01-01" for r in got)
