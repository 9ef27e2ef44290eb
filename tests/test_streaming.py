import datetime
import os
import time

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playlake.functions.epoch import DAY_MS, MINUTE_MS
from playlake.lake import incremental
from playlake.lake.layout import MONTH_PARTITION_COLUMNS
from playlake.operators.frames import create_literal_df
from playlake.plans.facts import FACT_DEDUP_ORDER
from playlake.plans.plays import FACT_KEY
from playlake.plans.sql import USERS_WITH_LAST_PLAYED
from playlake.session import SETTINGS
from playlake.sources.staging import read_log_and_catalog
from playlake.storage.tables import Table
from playlake.streaming import counters, loading, queries, shared_accounts, spells, sql
from playlake.streaming.events import read_events
from playlake.streaming.runner import (
    OutOfOrderError,
    create_foreach_batch_writer,
    replay,
    run,
)
from tests.compare import (
    assert_matches_sql,
    assert_results_equal,
    collect_rows,
    run_sql,
    collect_sql_rows,
    parametrize_queries,
)
from tests.datasets import (
    MONDAY,
    T0,
    make_catalog_df,
    format_log_line,
    make_log_df,
    make_play,
    record,
    write_files,
)

TUESDAY, WEDNESDAY = (MONDAY + datetime.timedelta(days) for days in (1, 2))


@parametrize_queries(
    (queries.stream_log_ingest, sql.INGESTED_PLAYS),
    (queries.stream_users_upsert, USERS_WITH_LAST_PLAYED),
    (queries.stream_hourly_plays, sql.HOURLY_PLAYS),
    (queries.stream_trending_songs, sql.TRENDING_SONGS),
    (queries.stream_listening_spells, sql.LISTENING_SPELLS),
    (queries.stream_shared_accounts, sql.SHARED_ACCOUNTS),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def assert_one_valid_fact_per_key(actual_rows, data_dir):
    candidate_rows = set(collect_sql_rows(data_dir, sql.CANDIDATE_FACTS))
    assert set(actual_rows) <= candidate_rows
    assert (
        len(actual_rows)
        == len({row[:3] for row in actual_rows})
        == len({row[:3] for row in candidate_rows})
    )


def test_streamed_facts_have_one_matching_play_per_key(spark, sample_dir):
    assert_one_valid_fact_per_key(
        collect_rows(queries.stream_songplays(spark, sample_dir)), sample_dir
    )


def test_quarantines_late_plays_and_deduplicates_across_restarts(
    spark, messy_dir, tmp_path
):
    log_df, catalog_df = read_log_and_catalog(spark, messy_dir)
    fact_table = incremental.fact_table(f"{tmp_path}/facts")
    late_table = loading.late_plays_table(f"{tmp_path}/late")
    replay(
        log_df,
        lambda events_df: loading.match_songplays(
            events_df, catalog_df, fact_table, late_table
        ),
        min_parts=5,
    )
    stored_df = fact_table.read(spark).select(
        *FACT_KEY, *FACT_DEDUP_ORDER, *MONTH_PARTITION_COLUMNS
    )
    assert_one_valid_fact_per_key(collect_rows(stored_df), messy_dir)
    assert_results_equal(late_table.read(spark), run_sql(messy_dir, sql.LATE_PLAYS))


def test_multi_batch_replay_delivers_rows_once_in_order_and_scans_log_twice(
    spark, sample_dir
):
    log_df, _ = read_log_and_catalog(spark, sample_dir)
    scanned_row_count = spark.sparkContext.accumulator(0)
    batches = []

    def count_scanned_rows(record_batches):
        for record_batch in record_batches:
            scanned_row_count.add(len(record_batch))
            yield record_batch

    def job(events_df):
        return {
            "seen": create_foreach_batch_writer(
                events_df,
                "append",
                lambda batch_df, _: batches.append(batch_df.toArrow()),
            )
        }

    replay(log_df.mapInArrow(count_scanned_rows, log_df.schema), job, min_parts=6)
    days = [
        day for batch in batches for day in sorted(set(batch["file_date"].to_pylist()))
    ]
    assert len(batches) == 6 and days == sorted(set(days))
    assert_results_equal(pa.concat_tables(batches), log_df)
    assert scanned_row_count.value == 2 * log_df.count()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends events to the source directory and runs a job from its checkpoint."""

    def write_events_and_run(job, events):
        if events:
            make_log_df(spark, events).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/inbox"
            )
        run(job(read_events(spark, f"{tmp_path}/inbox")), f"{tmp_path}/checkpoint")

    return write_events_and_run


def test_plays_micro_batch_is_not_cached_or_counted(
    spark, tmp_path, deliver, monkeypatch
):
    catalog_df = make_catalog_df(spark, [record("S1", "Rain", "A1", "Ana")])
    fact_table = incremental.fact_table(f"{tmp_path}/facts")
    late_table = loading.late_plays_table(f"{tmp_path}/late")
    persisted_columns = []
    original_persist = type(catalog_df).persist

    def persist_spy(df):
        persisted_columns.append(df.columns)
        return original_persist(df)

    monkeypatch.setattr(type(catalog_df), "persist", persist_spy)
    monkeypatch.setattr(type(catalog_df), "count", None)
    deliver(
        lambda events_df: loading.match_songplays(
            events_df, catalog_df, fact_table, late_table
        ),
        [make_play(T0), make_play(T0 + 1)],
    )
    assert len(persisted_columns) == 1 and "song_id" in persisted_columns[0]
    assert collect_rows(fact_table.read(spark).select("songplay_id")) == [(0,), (1,)]


def test_ids_stay_contiguous_with_null_keys_duplicates_and_empty_batches(
    spark, tmp_path, deliver
):
    catalog_df = make_catalog_df(
        spark, [record("S1", "Rain", "A1", "Ana"), record("S2", None, "A1", "Ana")]
    )
    fact_table = incremental.fact_table(f"{tmp_path}/facts")
    late_table = loading.late_plays_table(f"{tmp_path}/late")
    null_key_play = make_play(T0, userid=None, sessionid=None)

    def job(events_df):
        return loading.match_songplays(events_df, catalog_df, fact_table, late_table)

    deliver(job, [make_play(T0, page="Home"), make_play(None)])
    assert not (tmp_path / "facts").exists()
    for events in (
        [make_play(T0, song=None)],
        [null_key_play, null_key_play],
        [null_key_play, make_play(T0 + 1)],
        [null_key_play],
        [make_play(T0 + 2)],
    ):
        deliver(job, events)
    stored_df = fact_table.read(spark).select(
        "songplay_id", F.unix_millis("start_time") - T0
    )
    assert collect_rows(stored_df) == [(0, 0), (1, 1), (2, 2)]
    assert collect_rows(late_table.read(spark).select("ts")) == [(None,)]


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    table = loading.plays_table(f"{tmp_path}/plays")
    for name, events in [
        ("12/a.json", [make_play(T0), make_play(T0)]),
        ("01/b.json", [make_play(0)]),
        ("01/c.tmp", [make_play(T0)]),
    ]:
        write_files(
            tmp_path / "logs", {name: [format_log_line(event) for event in events]}
        )
        run(
            loading.ingest_log_files(spark, f"{tmp_path}/logs/*/*.json", table),
            f"{tmp_path}/checkpoint",
        )
    assert collect_rows(table.read(spark).select("year")) == [(1970,), (2024,), (2024,)]


def test_late_play_merges_sessions_and_batch_retry_is_idempotent(
    spark, tmp_path, deliver, monkeypatch
):
    table = spells.spells_table(f"{tmp_path}/spells")
    original_revise = Table.revise

    def job(events_df):
        return spells.track_spells(events_df, table)

    def revise_and_fail(*args, **kwargs):
        original_revise(*args, **kwargs)
        raise InterruptedError

    def collect_sessions():
        return collect_rows(
            table.read(spark).select(
                F.unix_millis("first_time") - T0, "plays", F.col("closed_by") >= 0
            )
        )

    deliver(job, [make_play(T0), make_play(T0 + 60 * MINUTE_MS)])
    assert collect_sessions() == [(0, 1, False), (60 * MINUTE_MS, 1, False)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "revise", revise_and_fail)
        deliver(
            job,
            [
                make_play(T0 + 30 * MINUTE_MS, file_date=WEDNESDAY),
                make_play(T0, file_date=WEDNESDAY),
            ],
        )
    deliver(job, [make_play(T0 + 9 * DAY_MS)])
    assert collect_sessions() == [(0, 3, True), (9 * DAY_MS, 1, False)]


def test_watermark_keeps_play_at_lateness_limit_and_ignores_future_timestamps(
    spark, tmp_path, deliver
):
    table = counters.hourly_table(f"{tmp_path}/hourly")

    def job(events_df):
        return counters.count_hourly_plays(events_df, table)

    deliver(
        job,
        [
            make_play(T0),
            make_play(T0 + 3 * DAY_MS - 1),
            make_play(T0 + 90 * DAY_MS, file_date=WEDNESDAY),
        ],
    )
    deliver(
        job,
        [
            make_play(T0, file_date=WEDNESDAY),
            make_play(T0, userid="2", file_date=WEDNESDAY),
        ],
    )
    assert collect_rows(table.read(spark).drop("year", "month")) == [
        (datetime.datetime(2024, 12, 30, 0), 2, 2),
        (datetime.datetime(2025, 1, 1, 23), 1, 1),
    ]


def test_late_play_flags_overlapping_play_on_next_day(spark, tmp_path, deliver):
    flags_table, seen_table = (
        shared_accounts.located_plays_table(f"{tmp_path}/{name}")
        for name in ("flags", "seen")
    )
    before_midnight = T0 + DAY_MS - MINUTE_MS

    def job(events_df):
        return shared_accounts.flag_shared_accounts(events_df, flags_table, seen_table)

    deliver(
        job,
        [
            make_play(before_midnight + 5 * MINUTE_MS),
            make_play(before_midnight + 5 * MINUTE_MS + 1),
        ],
    )
    assert collect_rows(flags_table.read(spark)) == []
    deliver(
        job,
        [
            make_play(
                before_midnight, sessionid=11, location="Oslo", file_date=WEDNESDAY
            )
        ],
    )
    assert collect_rows(shared_accounts.count_daily_flags(flags_table.read(spark))) == [
        ("1", TUESDAY, 1)
    ]


def test_overlap_detection_spreads_skewed_account_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    captured_outputs = []
    original_running_total = shared_accounts.with_running_total
    monkeypatch.setattr(
        shared_accounts,
        "with_running_total",
        lambda *args: captured_outputs.append(original_running_total(*args))
        or captured_outputs[0],
    )
    rows = [
        ("1", T0 + 1000 * n, n % 2, "Oslo" if n == 100 else "Rome") for n in range(1800)
    ]
    plays_df = create_literal_df(
        spark, rows, "user_id string, ts bigint, session_id bigint, location string"
    )
    assert collect_rows(shared_accounts.find_overlapping_plays(plays_df)) == [
        rows[100],
        *rows[101:401:2],
    ]
    partition_sizes = [
        size
        for _, size in captured_outputs[0]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_shared_accounts_batch_does_not_list_old_partitions(spark, tmp_path, deliver):
    flags_table, seen_table = (
        shared_accounts.located_plays_table(f"{tmp_path}/{name}")
        for name in ("flags", "seen")
    )
    # Add corrupt partitions that would fail any job that listed them.
    write_files(
        tmp_path,
        {
            f"{name}/play_date=2020-01-01/odd=1/part-0.parquet": ["junk"]
            for name in ("flags", "seen")
        },
    )
    for events in ([make_play(T0)], [make_play(T0 + 1, sessionid=11, location="Oslo")]):
        deliver(
            lambda events_df: shared_accounts.flag_shared_accounts(
                events_df, flags_table, seen_table
            ),
            events,
        )
    assert spark.read.parquet(f"{flags_table.path}/play_date={MONDAY}").count() == 1


def test_file_with_month_old_mtime_is_ingested_exactly_once(spark, tmp_path, deliver):
    plays_table = loading.plays_table(f"{tmp_path}/plays")
    users_table = loading.users_table(f"{tmp_path}/users")
    for user_id, age_days in (("1", 0), ("2", 30), ("3", 0)):
        existing_paths = set(tmp_path.rglob("*"))
        write_files(
            tmp_path,
            {f"logs/{user_id}.json": [format_log_line(make_play(userid=user_id))]},
        )
        make_log_df(spark, [make_play(userid=user_id)]).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        for path in set(tmp_path.rglob("*")) - existing_paths:
            os.utime(path, (time.time() - age_days * 86_400,) * 2)
        run(
            loading.ingest_log_files(spark, f"{tmp_path}/logs/*.json", plays_table),
            f"{tmp_path}/checkpoint",
        )
        deliver(lambda events_df: loading.upsert_users(events_df, users_table), [])
    for table in (plays_table, users_table):
        assert collect_rows(table.read(spark).select("user_id")) == [
            ("1",),
            ("2",),
            ("3",),
        ]


def test_out_of_order_files_lose_no_facts_and_late_plays_can_be_backfilled(
    spark, tmp_path, deliver
):
    fact_table = incremental.fact_table(f"{tmp_path}/facts")
    late_table = loading.late_plays_table(f"{tmp_path}/late")
    catalog_df = make_catalog_df(spark, [record("S1", "Rain", "A1", "Ana")])
    late_play = make_play(T0 - 9 * DAY_MS, file_date=MONDAY)
    for events in (
        [make_play(T0), late_play],
        [make_play(T0 + 20 * DAY_MS)],
        [make_play(T0 + 21 * DAY_MS)],
        [make_play(T0), make_play(T0 + 1)],
    ):
        deliver(
            lambda events_df: loading.match_songplays(
                events_df, catalog_df, fact_table, late_table
            ),
            events,
        )
    assert [
        incremental.load_plays(fact_table, late_table.read(spark), catalog_df, MONDAY)
        for _ in range(2)
    ] == [1, 0]
    stored_rows = collect_rows(
        spark.read.parquet(fact_table.path).select(F.unix_millis("start_time") - T0)
    )
    assert stored_rows == [(-9 * DAY_MS,), (0,), (1,), (20 * DAY_MS,), (21 * DAY_MS,)]


def test_stateful_job_on_rocksdb_raises_on_out_of_order_file(
    spark, tmp_path, deliver, configure
):
    configure({name: value for name, value in SETTINGS.items() if "stateStore" in name})
    table = counters.hourly_table(f"{tmp_path}/hourly")

    def job(events_df):
        return counters.count_hourly_plays(events_df, table)

    for _ in range(2):
        deliver(job, [make_play(T0 + 20 * DAY_MS)])
    assert collect_rows(table.read(spark).select("plays")) == [(1,)]
    assert list(tmp_path.glob("checkpoint/hourly_plays/state/**/*.zip"))
    with pytest.raises(OutOfOrderError):
        deliver(job, [make_play(T0)])


def test_trending_songs_counts_duplicate_and_replayed_plays_once_without_state_store(
    spark, tmp_path, deliver, monkeypatch
):
    table = counters.trending_table(f"{tmp_path}/charts")
    original_revise = Table.revise

    def job(events_df):
        return counters.chart_trending_songs(events_df, table, places=1)

    def revise_and_fail(*args, **kwargs):
        original_revise(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "revise", revise_and_fail)
        deliver(job, [make_play(T0), make_play(T0 + 1), make_play(T0 + 2, song="Sun")])
    deliver(
        job,
        [
            make_play(T0, file_date=TUESDAY),
            make_play(T0 - 1, song="Sun"),
            make_play(T0 - 2, song="Sun"),
        ],
    )
    window_offset_hours = (F.unix_millis("window_start") - T0) / (60 * MINUTE_MS)
    stored_rows = sorted(
        collect_rows(table.read(spark).select(window_offset_hours, "song", "plays"))
    )
    assert stored_rows == [
        (-24, "Sun", 2),
        (-18, "Sun", 3),
        (-12, "Sun", 3),
        (-6, "Sun", 3),
        (0, "Rain", 2),
    ]
    assert not list(tmp_path.glob("checkpoint/trending_songs/state/*"))


def test_overlap_detection_prunes_plays_far_in_time_from_other_locations(
    spark, monkeypatch
):
    captured_inputs = []
    original_running_total = shared_accounts.with_running_total
    monkeypatch.setattr(
        shared_accounts,
        "with_running_total",
        lambda *args: captured_inputs.append(args[0]) or original_running_total(*args),
    )
    overlapping_rows = [("1", T0 - 5 * MINUTE_MS, 1, "Rome"), ("1", T0, 2, "Oslo")]
    isolated_rows = [
        ("1", T0 + day * DAY_MS, 2 + day, f"Town {day}") for day in range(1, 9)
    ]
    plays_df = create_literal_df(
        spark,
        overlapping_rows + isolated_rows,
        "user_id string, ts bigint, session_id bigint, location string",
    )
    assert (
        collect_rows(shared_accounts.find_overlapping_plays(plays_df))
        == overlapping_rows[1:]
    )
    assert (
        collect_rows(captured_inputs[0].select(*plays_df.columns).distinct())
        == overlapping_rows
    )
