import gzip
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from playlake.sources import archive, json_files, queries, sql
from tests.compare import (
    assert_matches_sql,
    assert_results_equal,
    collect_rows,
    run_sql,
    parametrize_queries,
)
from tests.datasets import make_df, write_files

ARCHIVE_SCHEMA = "file_path string, line_no bigint, body string"


@parametrize_queries(
    (queries.read_catalog_json, sql.CATALOG_RECORDS),
    (queries.read_log_json, sql.LOG_RECORDS),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def read(spark, tmp_path, lines):
    write_files(tmp_path, {"a.json": lines})
    return collect_rows(
        json_files.read_records(
            spark, f"{tmp_path}/*.json", "n int, x double, text string"
        )
    )


def test_type_mismatch_nulls_only_affected_field(spark, tmp_path):
    lines = [
        '{"n": "one", "x": 2, "text": "a"}',
        '{"text": 1999, "x": "NaN", "n": 1}',
        '{"n": 1.5, "x": true, "text": "b", "extra": {"n": 3}}',
        '{"n": {"deep": [1]}, "text": "\\u00e9\\ud83c\\udfb5"}',
    ]
    expected = {
        (None, 2.0, "a"),
        (1, None, "1999"),
        (None, None, "b"),
        (None, None, "é\U0001f3b5"),
    }
    assert set(read(spark, tmp_path, lines)) == expected


def test_line_that_is_not_single_json_object_yields_null_row(spark, tmp_path):
    # These malformed lines are synthetic test data.
    valid = '{"n": 12, "more": {"a": [1]}, "text": "abc"}'
    malformed = [valid[:length] for length in range(1, len(valid))]
    malformed += [
        f"[{valid}]",
        valid + valid,
        f"{valid},{valid}",
        f"{valid} x",
        f"{valid}]",
        "{'n': 1}",
        "null",
        "7",
    ]
    malformed += [
        valid + '],"x":[1',
        valid + "]}",
        valid + '],"values":[' + valid,
        valid + ',{"x":[1',
    ]
    assert read(spark, tmp_path, [*malformed, "", " \t"]) == [(None, None, None)] * len(
        malformed
    )


@pytest.mark.parametrize(
    ("glob", "expected"),
    [
        ("logs/*/*/*.json", [1, 2, 3]),
        ("logs/2024/*/*.json", [1, 2]),
        ("logs/{2024/11,2025/01}/*.json", [1, 3]),
        ("logs/*/1[12]/b*.json", [2]),
        ("logs/2024/11/a.json", [1]),
    ],
)
def test_reads_only_files_matching_glob(spark, tmp_path, glob, expected):
    paths = [
        "2024/11/a.json",
        "2024/12/b.json",
        "2025/01/c.json",
        "2024/x.json",
        "2024/11/r/y.json",
        "2024/11/z.tmp",
    ]
    root = tmp_path / "odd name+100%"
    write_files(
        root / "logs",
        {path: [json.dumps({"n": n})] for n, path in enumerate(paths, start=1)},
    )
    assert collect_rows(json_files.read_records(spark, f"{root}/{glob}", "n int")) == [
        (n,) for n in expected
    ]


def test_partition_discovery_is_disabled(spark, tmp_path):
    write_files(tmp_path, {"year=1/a.json": ['{"year": 2001}']})
    assert collect_rows(
        json_files.read_records(spark, f"{tmp_path}/*/*.json", "year int")
    ) == [(2001,)]


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b'{"n": 1}\r\n\r\n{"n": 2}'))
    assert collect_rows(
        json_files.read_records(spark, f"{tmp_path}/*.gz", "n int")
    ) == [(1,), (2,)]


def test_glob_in_missing_directory_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        json_files.read_log(spark, f"{tmp_path}/typo/*/*.json")


def test_schema_inference_keeps_undeclared_fields(spark, sample_dir):
    inferred_df = queries.read_log_inferred(spark, sample_dir)
    assert "status" in inferred_df.columns
    expected = run_sql(sample_dir, f"SELECT ts, page, song FROM ({sql.LOG_RECORDS})")
    assert_results_equal(inferred_df.select("ts", "page", "song"), expected)


def test_schema_inference_disambiguates_field_names_differing_by_case(spark, tmp_path):
    # The last line is intentionally malformed.
    lines = [
        '{"userId":"1"}',
        '{"userID":"2","userid_2":3,"geo":[{"a":4,"A":5}]}',
        '{"_corrupt_record":6}',
        '{"cut',
    ]
    write_files(tmp_path, {"a.json": lines})
    rows = json_files.read_inferred(spark, f"{tmp_path}/*.json").toArrow().to_pylist()
    assert [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ] == [
        {"userId_3": "1"},
        {"userID": "2", "userid_2": 3, "geo": [{"A": 5, "a_2": 4}]},
        {"_corrupt_record_2": 6},
        {"_corrupt_record": '{"cut'},
    ]


def test_schema_inference_on_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.read_log_inferred(spark, empty_dir).collect() == []


def test_restore_and_archive_round_trip(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    lines = [
        {
            "file_path": path,
            "line_no": line_no,
            "body": "" if line_no % 7 == 0 else f"line {line_no} ж",
        }
        for path in ("log_data/2024/11/a b.json", "log_data/2024/12/c.json")
        for line_no in range(1, 120)
    ]
    archive_df = make_df(spark, lines[::-1], ARCHIVE_SCHEMA)
    assert_results_equal(
        archive.archive_files(
            spark, archive.restore_logs(archive_df), json_files.LOG_GLOB
        ),
        archive_df,
    )


def test_large_file_is_restored_in_chunks_that_map_to_original_path(spark):
    path = "log_data/2024/11/a.json"
    lines = make_df(
        spark,
        [{"file_path": path, "line_no": n, "body": str(n)} for n in range(1, 26)],
        ARCHIVE_SCHEMA,
    )
    root = archive.restore_logs(lines, lines_per_piece=10)
    assert len(list(Path(root.removeprefix("file://")).glob(json_files.LOG_GLOB))) == 3
    chunks = archive.archive_files(spark, root, json_files.LOG_GLOB)
    assert_results_equal(
        chunks.select(archive.original_path("file_path").alias("file_path"), "body"),
        lines.drop("line_no"),
    )


def test_restore_logs_rejects_path_traversal(spark):
    with pytest.raises(PythonException, match="leaves its tree"):
        archive.restore_logs(
            make_df(
                spark,
                [{"file_path": "../a.json", "line_no": 1, "body": "{}"}],
                ARCHIVE_SCHEMA,
            )
        )
