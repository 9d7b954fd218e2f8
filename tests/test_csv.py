"""Test CSV file loading and line-level ingestion. All malformed lines and files are synthetic."""

import pytest
from pyspark.sql.types import StructType

from riskloom import cli
from riskloom.plans.ingestion import (
    CsvSource,
    UnreadableSourceError,
    ingest_lines,
    load_sources,
)
from riskloom.sources.csv_lines import infer_file_schemas, parse_lines
from riskloom.sources.tables import read_table, read_tables
from tests.support import collect_sorted_rows

SCHEMA = "sk_id_curr bigint, note string, n int, amount double"

LINES = {
    '1,"a, ""b""",+7,1e3': ("ok", 1, 'a, "b"', 7, 1000.0),
    '2, 5" nail\\,-0,.5': ("ok", 2, ' 5" nail\\', 0, 0.5),
    '"3","NA",null,"2."': ("ok", 3, None, None, 2.0),
    "4": ("ok", 4, None, None, None),
    '5,""""': ("ok", 5, '"', None, None),
    '6,"' + 'x""' * 20_000 + '"': ("ok", 6, 'x"' * 20_000, None, None),
    '1,"open': ("bad_shape",),
    '1,"closed"early,1,1': ("bad_shape",),
    '1,"ends in a pair""': ("bad_shape",),
    "x,a,1,1,": ("bad_shape",),
    "1,a, 1,1": ("bad_number",),
    "1,a,1.0,1": ("bad_number",),
    "1,a,2147483648,1": ("bad_number",),
    "1,a,١,1": ("bad_number",),
    "1,a,1,1e999": ("bad_number",),
    "1,a,1,1d": ("bad_number",),
    "1,a,1,Infinity": ("bad_number",),
    ",a,many,1": ("bad_number",),
    "None,a,1,1": ("no_id",),
}


def make_raw_lines_df(table, **files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return table("file_name string, line_no int, line_text string", rows)


def test_parse_lines_assigns_first_matching_status(table):
    parsed_df = parse_lines(make_raw_lines_df(table, a=["header", "", *LINES]), SCHEMA)
    actual = {row.line_text: tuple(row)[3:] for row in parsed_df.collect()}
    assert actual == {
        line: (*expected, *[None] * 4)[:5] for line, expected in LINES.items()
    }


def test_reingestion_overwrites_accepted_and_rejected_tables(spark, table, tmp_path):
    ingest_lines(
        make_raw_lines_df(table, old=["header", "1", "x"]), str(tmp_path), SCHEMA
    )
    ingest_lines(
        make_raw_lines_df(table, new=["header", "y", "2,b"]), str(tmp_path), SCHEMA
    )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "accepted")) == [
        ("new", 3, 2, "b", None, None)
    ]
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "rejected")) == [
        ("new", 2, "y", "bad_number")
    ]


def test_types_are_inferred_per_file(table):
    lines_df = make_raw_lines_df(
        table,
        full=[
            "id,gap,big,word,none",
            "1,1,9223372036854775808,1",
            "2,NA,1,x,",
            "x,x,x,x,x,x",
            '"x',
        ],
        bare=['"only, header"'],
    )
    assert collect_sorted_rows(infer_file_schemas(lines_df)) == [
        ("bare", 1, "only, header", "double", 0, 0),
        ("full", 1, "id", "bigint", 2, 0),
        ("full", 2, "gap", "double", 1, 1),
        ("full", 3, "big", "double", 2, 0),
        ("full", 4, "word", "string", 2, 0),
        ("full", 5, "none", "double", 0, 2),
    ]


def test_load_job_applies_schema_selects_columns_and_downcasts(spark, tmp_path):
    (tmp_path / "bureau.csv").write_text("code,n,gap,unused\n007,300,,x\n008,1,1,y\n")
    (tmp_path / "application_test.csv").write_text("n,gap\n1,\n2,1\n")
    args = ["load", str(tmp_path), str(tmp_path), "--narrow"]
    args += [
        "--schema",
        "bureau",
        "code string, n bigint, gap int, unused string",
        "--columns",
        "bureau",
    ]
    cli.main([*args, "code", "n", "gap"])
    tables = read_tables(spark, str(tmp_path), ["bureau", "application_test"])
    dtypes = {name: [dtype for _, dtype in df.dtypes] for name, df in tables.items()}
    assert dtypes == {
        "bureau": ["string", "smallint", "tinyint"],
        "application_test": ["tinyint", "float"],
    }
    with pytest.raises(ValueError, match="bureau.csv lacks.*nowhere"):
        cli.main([*args, "nowhere"])


def test_missing_file_is_skipped(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,note\n1,é\n2,NA\n")
    sources = {"a": CsvSource("a.csv"), "b": CsvSource("b.csv")}
    report_df = load_sources(spark, str(tmp_path), str(tmp_path / "out"), sources)
    assert collect_sorted_rows(report_df) == [
        ("a", "loaded", 2, 2, 1, 1),
        ("b", "skipped", *[None] * 4),
    ]


@pytest.mark.parametrize(
    "content",
    [
        "n,note\nx,a\n",
        "n,note\n1,a,b\n",
        "note,n\n1,1\n",
        'n,note\n1,"a"b"\n',
        'n,note\n1,"x\n' + "2,y\n" * 3,
        'n,note\n1,"x\n2,y\n3,"z\n',
        'n,note\n1,"a\nb"\n2,"cut off',
        'n,note\n1,"a\nb",c\n',
        'note,n\n1,"a\nb"\n',
    ],
)
@pytest.mark.parametrize("columns", [None, ["n"]])
def test_corrupt_file_error_includes_file_name(spark, tmp_path, content, columns):
    (tmp_path / "broken.csv").write_text(content)
    source = CsvSource("broken.csv", StructType.fromDDL("n int, note string"), columns)
    with pytest.raises(UnreadableSourceError, match="broken.csv"):
        load_sources(spark, str(tmp_path), str(tmp_path / "out"), {"t": source})
