"""Export files whose headers name other columns, or the usual ones in another order."""

from trialgrid.plans import export_jobs

# Made-up files: columns swapped, one column fewer with a new one, and the usual names in another spelling.
FILES = {
    "a.csv": 'Study Title,NCT Number,Enrollment\n"one, ""1""",A,5\n" two\nlines ",B,\nshort,C\n',
    "b.csv": "NCT Number,Export Batch\r\nD,X\r\nE,Y,extra\r\n",
    "c.csv": "\ufeff nct number ,STUDY TITLE\nF,six",
}


def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_values_go_to_the_columns_their_header_names(spark, tmp_path):
    rows = export_jobs.load_mixed_layouts(spark, folder(tmp_path)).collect()
    assert {(r.nct_number, r.study_title, r.enrollment, r.export_batch) for r in rows} == {
        ("A", 'one, "1"', 5, None), ("B", " two\nlines ", None, None), ("D", None, None, "X"), ("F", "six", None, None)}
