"""Risk of termination learnt from made-up studies."""

from trialgrid.operators import models


def test_blank_categories_are_categories(spark, tmp_path):
    # Phases are blank, missing or given; blank is neither the most nor the least frequent value.
    phases = ["PHASE1", "PHASE1", "PHASE1", " ", "", None, "PHASE2"]
    rows = [(f"N{i:03}", ("TERMINATED", "COMPLETED", "RECRUITING")[i % 3], "OBSERVATIONAL", "NIH", phases[i % 7], i, "a|b", "x", None, "2001-01-01", "2002-01-01")
            for i in range(210)]
    columns = ["nct_number", "study_status", *models.STUDY_TRAITS]
    studies = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'enrollment' else 'string'}" for c in columns))
    scores, _ = models.termination_risk(studies, f"{tmp_path}/model")
    got = scores.collect()
    assert {r.nct_number for r in got if not r.held_out} == {r[0] for r in rows if r[1] == "RECRUITING"}
    assert any(r.held_out for r in got) and all(0 <= r.risk <= 1 for r in got)
