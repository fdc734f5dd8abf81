"""Test CSV upload ingestion. All uploads, including the malformed ones, are synthetic."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.functions.csv_text import split_fields
from cohortkit.operators import uploads
from cohortkit.plans.ingestion import build_modelling_file, ingest_student_csv
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import SCHEMAS, load
from cohortkit.sources.upload_files import read_upload_folder

HEADER = "Student ID,CGPA,placement_status,Salary Package,City,cgpa,Notes"


def test_split_fields_enforces_strict_quoting(table):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"' + 'x""' * 20_000 + '"' + "," * 20_000: ['x"' * 20_000] + [""] * 20_000,
        'a,"cut off': None,
        'a"b,c': None,
        '"a"b,c': None,
    }
    lines_df = table("line string", [(line,) for line in cases])
    assert dict(lines_df.select("line", split_fields(F.col("line"))).collect()) == cases


def test_ingest_casts_valid_rows_and_quarantines_invalid_input(spark, tmp_path):
    lines = [
        HEADER,
        ' 7 ,8.5,1,"4.2","Pune, East",9,x',
        "8,NA,0,-0.5,NULL,9,x",
        "",
        "9,8.5,1,4.2,Pune,9",
        '9,8.5,1,4.2,"Pune,9,x',
        "9,eight,1,4.2,Pune,9,x",
        "9,1;2,1,4.2,Pune,9,x",
        "9.0,8.5,1,4.2,Pune,9,x",
        ",8.5,1,4.2,Pune,9,x",
    ]
    (tmp_path / "1.csv").write_text("\r\n".join(lines))
    (tmp_path / "2.csv").write_text("StudentID,CGPA\n1,2\n")
    (tmp_path / "3.csv").write_text("\n1,2\n")
    students_df = ingest_student_csv(spark, str(tmp_path), f"{tmp_path}/out").orderBy(
        "line_no"
    )
    assert students_df.select(
        "student_id", "cgpa", "salary_package", "city", "gender"
    ).collect() == [
        (7, 8.5, 4.2, "Pune, East", None),
        (8, None, -0.5, None, None),
    ]
    out = OutputFolder(spark, f"{tmp_path}/out")
    assert dict(out.read("rejected_files").collect()) == {
        2: "header lacks placement_status, salary_package",
        3: "no header",
    }
    rejected_df = (
        out.read("rejected_lines").where("upload_id = 1").select("line_no", "reason")
    )
    assert dict(rejected_df.collect()) == {
        5: "wrong number of fields",
        6: "broken quoting",
        7: "bad number",
        8: "bad number",
        9: "bad number",
        10: "no student_id",
    }


def test_build_modelling_file_creates_downstream_tables_from_csv(
    spark, graduates, tmp_path
):
    valid_pdf = graduates[:200].drop(columns=["record_id", "college_id", "batch_year"])
    invalid_pdf = valid_pdf[:2].assign(
        student_id=[1, 2], placement_status=[1, None], cgpa=85, projects=1.5
    )
    input_pdf = pd.concat([valid_pdf, valid_pdf[:9], invalid_pdf]).rename(
        columns={"branch": "Stream"}
    )
    input_pdf.to_csv(tmp_path / "students.csv", index=False)
    modelling_df = build_modelling_file(spark, str(tmp_path), f"{tmp_path}/out")
    assert modelling_df.schema == StructType.fromDDL(SCHEMAS["graduates"])
    result = modelling_df.orderBy("student_id").toPandas()
    assert sorted(result.record_id) == list(range(len(valid_pdf.drop_duplicates()) + 1))
    assert result.loc[0, ["cgpa", "projects"]].isna().all()
    assert list(result.branch[1:]) == list(
        valid_pdf.drop_duplicates().sort_values("student_id").branch
    )
    data_dir = OutputFolder(spark, f"{tmp_path}/out").current("tables")
    assert load(spark, data_dir, "student_records").count() == len(input_pdf)
    nulled_counts = json.loads((tmp_path / "out" / "blanked.json").read_text())
    assert (
        nulled_counts["wrong_type"]["projects"],
        nulled_counts["out_of_range"]["cgpa"],
    ) == (2, 1)


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    (tmp_path / "big college.csv").write_text("".join(f"{n}\n" for n in range(1, 5001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    lines = read_upload_folder(session, str(tmp_path)).collect()
    assert sorted((row.line_no, row.line_text) for row in lines) == [
        (n, str(n)) for n in range(1, 5001)
    ]


@pytest.mark.parametrize("lines_per_run", [1, 10_000])
def test_column_types_are_inferred_from_all_values(table, monkeypatch, lines_per_run):
    monkeypatch.setattr(uploads, "LINES_PER_RUN", lines_per_run)
    lines = [
        "whole,gap,point,long,word,none",
        " -1,1,1,1,1,",
        f"2,NA,2.0,{'9' * 19},1e3,N/A",
        "x",
    ]
    rows = [(1, line_no, text) for line_no, text in enumerate(lines, start=1)]
    lines_df = table(
        "upload_id bigint, line_no bigint, line_text string",
        [*rows, *rows, (2, 1, "a")],
    )
    types_df = uploads.infer_column_types(lines_df).orderBy("upload_id", "position")
    assert [tuple(row)[2:] for row in types_df.collect()] == [
        ("whole", "bigint", 2, 0),
        ("gap", "double", 1, 1),
        ("point", "double", 2, 0),
        ("long", "double", 2, 0),
        ("word", "string", 2, 0),
        ("none", "double", 0, 2),
        ("a", "double", 0, 0),
    ]
