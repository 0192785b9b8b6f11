"""Linked registry tables, release differences, and alerts of saved searches, on small invented studies."""

import datetime as dt

import pytest

from trialgrid.operators.linked_tables import publish_linked_tables
from trialgrid.operators.releases import release_diff

STUDY = "nct_number string, conditions string, interventions string, sponsor string, collaborators string"


def test_ids_of_names_last_over_runs(spark, tmp_path):
    first = [("A", "Flu| flu |Älter", "DRUG: x| |DRUG: x", " Org ", "Org|Lab"), ("B", None, None, " ", "||"), ("C", "x| ", None, None, "org")]
    more = [("A", "flu", "New", "Lab", None), ("D", "cold|älter", "DRUG: x", "Zed", "Org")]
    runs = [publish_linked_tables(spark.createDataFrame(rows, STUDY).repartition(3), str(tmp_path)).collect() for rows in (first, first[:1], more, first + more[1:])]
    assert {tuple(r)[:3] for r in runs[0]} == {
        ("A", "condition", "flu"), ("A", "condition", "älter"), ("A", "intervention", "DRUG: x"), ("A", "sponsor", "Org"), ("A", "collaborator", "Org"),
        ("A", "collaborator", "Lab"), ("C", "condition", "x"), ("C", "condition", ""), ("C", "collaborator", "org")}
    ids = {}
    for run in runs:
        assert len(run) == len({tuple(r)[:3] for r in run})
        for r in run:
            kind = "organisation" if r.role in ("sponsor", "collaborator") else r.role
            assert ids.setdefault((kind, r.name), r.entity_id) == r.entity_id
    for kind in ("condition", "intervention", "organisation"):
        own = [i for (k, _), i in ids.items() if k == kind]
        assert len(own) == len(set(own))


def test_differences_between_releases(spark):
    schema = "nct_number string, title string, enrollment bigint, phase string"
    old = [("A", "t", 1, None), ("B", "t", None, "P1"), ("C", "", 3, "x"), ("E", "same", 5, "")]
    new = [("A", "T", 1, ""), ("B", "t", 7, None), ("D", "n", 1, "x"), ("E", "same", 5, None)]
    diff = release_diff(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert {tuple(r) for r in diff.collect()} == {
        ("A", "changed", "title", "t", "T"), ("B", "changed", "enrollment", None, "7"), ("B", "changed", "phase", "P1", None),
        ("C", "removed", None, None, None), ("D", "added", None, None, None)}


def test_a_release_does_not_differ_from_itself(spark, odd_dir):
    from trialgrid.operators.dedup import latest_snapshot_rows
    trials = spark.read.parquet(f"{odd_dir}/trials.parquet")
    assert release_diff(latest_snapshot_rows(trials), latest_snapshot_rows(trials.repartition(5).union(trials))).count() == 0
