import datetime
import json
import os

import pytest

from playlake.cli import main, discover_queries
from tests.compare import collect_rows
from tests.datasets import (
    MONDAY,
    T0,
    format_log_line,
    make_log_df,
    make_play,
    record,
    write_data_dir,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command on a small dataset and return its output. ``{}`` expands to the dataset directory."""
    write_files(
        tmp_path,
        {
            "songs/A/B/C/TR1.json": [
                json.dumps(record("S1", "Rain", "A1", "Ana", year=2001))
            ],
            "songs/A/B/D/TR2.json": [
                json.dumps(record("S2", "Sun", "A2", "Bo", year=2001))
            ],
            "logs/2024/12/a.json": [
                format_log_line(make_play(T0)),
                "not json",
                format_log_line(make_play(T0 + 1, song="New")),
            ],
            "catalog.args": [f"--catalog={tmp_path}/songs/*/*/*/*.json"],
            "log.args": [f"--log={tmp_path}/logs/*/*/*.json"],
        },
    )

    def run_command(command, status=0):
        assert main(command.replace("{}", str(tmp_path)).split(), spark) == status
        return "".join(capsys.readouterr())

    return run_command


def test_refresh_check_and_compact(run, tmp_path):
    output = run(
        "refresh @{}/catalog.args @{}/log.args --lake {}/lake --time-prefix calendar"
    )
    assert output.split()[1::2] == ["2", "2", "2", "2", "1", "2", "1"]
    assert (tmp_path / "lake/calendar/year=2024/month=12").is_dir()
    assert "songplays" in run("check --lake {}/lake --time-prefix calendar")
    run("compact-songs --lake {}/lake --output {}/compact")
    assert len(list(tmp_path.glob("compact/year=2001/*.parquet"))) == 1


def test_stages_run_separately_and_failed_check_sets_exit_status(run):
    run("load-catalog @{}/catalog.args --lake {}/lake")
    assert "songplays: 1" in run("load-log @{}/log.args --lake {}/lake --trial")
    run("load-catalog --catalog {}/songs/A/B/D/*.json --lake {}/lake")
    assert "1 orphaned facts" in run("check --lake {}/lake", status=1)


def test_audit_refresh_and_erase_on_remote_filesystem(spark, run, remote, tmp_path):
    input_args = f"--catalog {remote}/songs/*/*/*/*.json --log {remote}/logs/*/*/*.json"
    assert "sessionId" in run(f"audit {input_args} --output {remote}/audit")
    assert ("unmatched", 1) in collect_rows(
        spark.read.parquet(f"{tmp_path}/audit/counts")
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/audit/matched_users")) == [
        ("1", None, None, None)
    ]
    assert "songplays: 1" in run(
        f"refresh {input_args} --lake {remote}/lake --run-id tonight --dense-ids"
    )
    spark.sql("SELECT 1 AS user_id").write.parquet(f"{remote}/accounts")
    run(f"erase-users --lake {remote}/lake --accounts {remote}/accounts")
    run(f"check --lake {remote}/lake")
    assert [
        spark.read.parquet(f"{tmp_path}/lake/{name}").count()
        for name in ("songplays", "time")
    ] == [0, 2]


def test_rejects_glob_matching_no_files(run):
    assert "no catalog records" in run(
        "load-catalog --catalog {}/songs/*.csv --lake {}/lake", status=1
    )


def test_append_plays_rematch_and_update_songs(run, tmp_path):
    update = {
        "track_id": "T1",
        "delivered_at": datetime.datetime(2025, 1, 5),
        **record("S3", "New", "A1", "Ana"),
    }
    write_data_dir(tmp_path, catalog_updates=[update])
    table_args = "--facts {}/facts --parked {}/parked"
    assert "facts added: 1" in run(
        f"append-plays @{{}}/catalog.args @{{}}/log.args {table_args} --month 2024-12"
    )
    assert "facts added: 1" in run(f"rematch --data {{}} {table_args}")
    assert "inserted" in run("update-songs --data {} --output {}/store")


def test_staged_files_can_be_queried(spark, run, tmp_path):
    write_files(
        tmp_path,
        {"logs/2025/01/2025-01-02-events.json": [format_log_line(make_play(T0))]},
    )
    os.utime(tmp_path / "logs/2024/12/a.json", (T0 / 1000, T0 / 1000))
    assert "activity_log: 4" in run(
        "stage @{}/catalog.args @{}/log.args --output {}/staging"
    )
    run("query audit_late_arrivals --data {}/staging --output {}/late")
    late_arrivals = collect_rows(spark.read.parquet(f"{tmp_path}/late"))
    assert late_arrivals == [
        (MONDAY, 0, 2, 0),
        (MONDAY, None, 1, 0),
        (datetime.date(2025, 1, 2), 3, 1, 1),
    ]


def test_screen_reports_accepted_and_rejected_counts(run):
    assert run("screen @{}/log.args --output {}/screened").split() == [
        "accepted:",
        "2",
        "rejected:",
        "1",
    ]


def test_ingest_stream_and_append_late_plays(spark, run, tmp_path):
    run("ingest @{}/log.args --output {}/plays --checkpoint {}/checkpoint")
    assert spark.read.parquet(f"{tmp_path}/plays").count() == 2
    make_log_df(
        spark, [make_play(T0), make_play(T0), make_play(0, file_date=MONDAY)]
    ).write.parquet(f"{tmp_path}/inbox")
    run(
        "stream songplays @{}/catalog.args --inbox {}/inbox --output {}/live --checkpoint {}/checkpoint"
    )
    assert spark.read.parquet(f"{tmp_path}/live/songplays").count() == 1
    run(
        "append-late-plays @{}/catalog.args --facts {}/live/songplays --late {}/live/late_plays --month 2024-12"
    )
    assert spark.read.parquet(f"{tmp_path}/live/songplays").count() == 2


@pytest.mark.parametrize(
    "job", ["users", "hourly-plays", "trending-songs", "spells", "shared-accounts"]
)
def test_streaming_job_writes_to_table_of_same_name(spark, run, tmp_path, job):
    make_log_df(
        spark, [make_play(T0), make_play(T0 + 1, sessionid=11, location="Oslo")]
    ).write.parquet(f"{tmp_path}/inbox")
    run(
        f"stream {job} --inbox {{}}/inbox --output {{}}/live --checkpoint {{}}/checkpoint"
    )
    output_df = spark.read.parquet(f"{tmp_path}/live/{job.replace('-', '_')}")
    assert output_df.count() == (4 if job == "trending-songs" else 1)


def test_queries_run_on_sampled_data(spark, run, sample_dir, tmp_path):
    run(f"sample --data {sample_dir} --output {{}}/small --fraction 0.3")
    assert "first_name" in run("query dim_users --data {}/small")
    run("query dim_songs --data {}/small --output {}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0


def test_every_query_is_listed_with_a_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
