import datetime
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playlake import schemas
from playlake.functions.epoch import DAY_MS
from playlake.lake import (
    compaction,
    erasure,
    incremental,
    integrity,
    parking,
    queries,
    refresh,
    song_history,
    sql,
)
from playlake.lake.layout import TABLE_KEYS, Lake
from playlake.lake.quarantine import Quarantine
from playlake.lake.refresh import EmptyInputError, Refresh, RefreshOptions
from playlake.lake.sampling import UserSample
from playlake.lake.song_updates import SongStore
from playlake.plans import dimensions, facts
from playlake.plans import sql as star_sql
from playlake.sources.staging import catalog_updates, read_log_and_catalog, song_catalog
from playlake.storage.tables import ForeignDataError, Table
from tests.compare import (
    assert_matches_sql,
    assert_results_equal,
    collect_rows,
    run_sql,
    collect_sql_rows,
    parametrize_queries,
)
from tests.datasets import (
    T0,
    make_catalog_df,
    make_df,
    format_log_line,
    make_log_df,
    make_play,
    record,
    write_files,
)

DECEMBER = datetime.date(2024, 12, 1)
JANUARY = datetime.date(2025, 1, 1)


@parametrize_queries(
    (queries.lake_full_refresh, sql.REFRESH_COUNTS),
    (queries.catalog_stage_load, sql.CATALOG_STAGE_ROWS),
    (queries.lake_trial_run, sql.TRIAL_COUNTS),
    (queries.lake_replace_output, sql.STAGED_LAKE_ROW_COUNTS),
    (queries.lake_restart_after_stop, sql.RAW_LAKE_ROW_COUNTS),
    (queries.lake_integrity_check, sql.INTEGRITY_REPORT),
    (queries.quarantine_log_lines, sql.REJECTED_LINES),
    (queries.songplays_incremental_load, sql.FACTS_BY_LOAD),
    (queries.lake_erase_users, sql.ERASED_ROWS),
    (queries.song_versions_in_force, sql.SONG_VERSIONS),
    (queries.songs_upsert, sql.UPDATED_SONGS),
    (queries.rematch_parked_plays, sql.PENDING_PLAY_OUTCOMES),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def validate_and_drop_ids(facts_df):
    """Assert that ``songplay_id`` is non-null and unique, then return the facts without it."""
    assert (
        facts_df.select("songplay_id").dropna().distinct().count() == facts_df.count()
    )
    return facts_df.drop("songplay_id")


def test_log_stage_assigns_unique_fact_ids_without_dense_numbering(
    spark, data_dir, monkeypatch
):
    monkeypatch.delattr(facts, "with_dense_ids")
    assert_matches_sql(
        validate_and_drop_ids(queries.log_stage_load(spark, data_dir)),
        data_dir,
        sql.LOG_STAGE_FACTS,
    )


@pytest.fixture
def catalog(spark):
    return make_catalog_df(
        spark,
        [
            record("S1", "Rain", "A1", "Ana", year=2001),
            record("S2", "Sun", "A2", "Bo", year=0),
        ],
    )


@pytest.fixture
def log(spark):
    return make_log_df(
        spark,
        [
            make_play(T0),
            make_play(T0 + 3 * DAY_MS, userid="2", song="Sun", artist="Bo"),
        ],
    )


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path), {name: f"output/{name}/" for name in TABLE_KEYS})


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def folders(table):
    return sorted(
        {str(path.parent.relative_to(table.path)) for path in list_data_files(table)}
    )


def test_refresh_writes_star_schema_tables(spark, sample_dir, lake):
    log, catalog = read_log_and_catalog(spark, sample_dir)
    Refresh(lake, RefreshOptions(dense_ids=True)).load_all(catalog, log)
    statements = (
        star_sql.SONGS,
        star_sql.ARTISTS,
        star_sql.USERS,
        star_sql.TIME,
        star_sql.INDEPENDENT_FACTS,
    )
    for name, statement in zip(TABLE_KEYS, statements, strict=True):
        assert_results_equal(lake.read(spark, name), run_sql(sample_dir, statement))


def test_refresh_replaces_stale_partitions_and_preserves_unrelated_files(
    spark, lake, catalog, log, tmp_path
):
    Refresh(lake).load_all(
        make_catalog_df(spark, [record("S9", "Rain", "A9", "Ana", year=1980)]),
        make_log_df(spark, [make_play(0)]),
    )
    unrelated_file = tmp_path / "output/songs_notes.txt"
    unrelated_file.write_text("keep")
    Refresh(lake).load_all(catalog, log)
    month_partitions = ["year=2024/month=12", "year=2025/month=1"]
    assert {name: folders(lake.table(name)) for name in TABLE_KEYS} == {
        "songs": ["year=0/artist_id=A2", "year=2001/artist_id=A1"],
        "artists": ["."],
        "users": ["."],
        "time": month_partitions,
        "songplays": month_partitions,
    }
    assert unrelated_file.read_text() == "keep"


def test_refresh_without_plays_fails_before_writing(spark, lake, catalog, tmp_path):
    with pytest.raises(EmptyInputError, match="no plays"):
        Refresh(lake).load_all(catalog, make_log_df(spark, [make_play(page="Home")]))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "prefix", ["", ".", "/elsewhere", "../up", "users", "users/below"]
)
def test_rejects_prefix_that_would_overwrite_other_data(prefix):
    with pytest.raises(ValueError, match="prefix"):
        Lake("/lake", {"songs": prefix})


def test_refresh_does_not_overwrite_non_table_directory(catalog, tmp_path):
    write_files(tmp_path, {"songs/A/TR1.json": ["{}"]})
    with pytest.raises(ForeignDataError):
        Refresh(Lake(str(tmp_path))).load_catalog(catalog)
    assert (tmp_path / "songs/A/TR1.json").exists()


def test_songs_can_be_partitioned_by_year_only(catalog, tmp_path):
    lake = Lake(str(tmp_path), songs_partition_by=("year",))
    Refresh(lake).load_catalog(catalog)
    assert folders(lake.table("songs")) == ["year=0", "year=2001"]


def test_trial_run_limits_output_rows_but_matches_against_all_songs(
    spark, lake, catalog
):
    log = make_log_df(
        spark, [make_play(T0 + n, song="Sun", artist="Bo") for n in range(3)]
    )
    counts = Refresh(lake, RefreshOptions(row_limit=1)).load_all(catalog, log)
    assert (counts["songs"], counts["songplays"]) == (2, 3)
    assert collect_rows(lake.read(spark, "songs").select("song_id")) == [("S1",)]
    assert collect_rows(
        lake.read(spark, "songplays").select("song_id", "songplay_id")
    ) == [("S2", 0)]


def test_restart_skips_completed_tables_and_rewrites_failed_table(
    spark, lake, catalog, log, monkeypatch
):
    options = RefreshOptions(run_id="tonight")
    with monkeypatch.context() as patch, pytest.raises(
        (PySparkException, Py4JJavaError), match="disk full"
    ):
        failing_id = F.raise_error("disk full").cast("long")
        patch.setattr(
            facts,
            "with_unique_ids",
            lambda df: df.withColumn("songplay_id", failing_id),
        )
        Refresh(lake, options).load_all(catalog, log)
    with pytest.raises(
        integrity.IntegrityError, match="songplays: the last write did not finish"
    ):
        integrity.verify_integrity(spark, lake)
    committed_files = list_data_files(lake.table("time"))
    counts = Refresh(lake, options).load_all(catalog, log)
    assert set(counts.values()) == {2} and len(counts) == 7
    assert list_data_files(lake.table("time")) == committed_files
    assert [
        row.total_rows for row in integrity.verify_integrity(spark, lake).collect()
    ] == [2] * 5


def test_restart_rewrites_tables_when_input_changes(spark, lake, catalog):
    options = RefreshOptions(run_id="tonight")
    Refresh(lake, options).load_catalog(catalog)
    Refresh(lake, options).load_catalog(catalog.withColumn("title", F.lit("Renamed")))
    assert collect_rows(lake.read(spark, "songs").select("title")) == [("Renamed",)] * 2


def test_log_stage_restart_detects_changed_songs(spark, lake, catalog, log):
    songs_df = dimensions.songs(catalog)
    artists_df = dimensions.artists(catalog)
    for input_songs_df in (songs_df, songs_df.where("song_id = 'S2'")):
        Refresh(lake, RefreshOptions(run_id="tonight")).load_log(
            log, input_songs_df, artists_df
        )
    assert collect_rows(lake.read(spark, "songplays").select("song_id")) == [("S2",)]


def test_integrity_check_fails_on_duplicate_keys_and_orphaned_facts(
    spark, lake, catalog, log
):
    Refresh(lake).load_all(catalog, log)
    lake.table("users").overwrite(
        make_df(spark, [{"user_id": "1"}, {"user_id": "1"}, {}], schemas.USERS)
    )
    assert ("users", 3, 1, 1, 1, 1) in collect_rows(
        integrity.build_integrity_report(spark, lake)
    )
    with pytest.raises(
        integrity.IntegrityError, match="users: 1 repeated keys, 1 orphaned facts"
    ):
        integrity.verify_integrity(spark, lake)


def test_incremental_load_is_append_only_and_idempotent(spark, catalog, tmp_path):
    table = incremental.fact_table(str(tmp_path / "facts"))
    initial_plays = [make_play(T0), make_play(None, userid=None)]
    next_batch_df = make_log_df(
        spark,
        [
            *initial_plays,
            make_play(T0, level="paid"),
            make_play(T0 - 1),
            make_play(T0 + 3 * DAY_MS),
        ],
    )
    assert (
        incremental.load_plays(
            table, make_log_df(spark, initial_plays), catalog, DECEMBER
        )
        == 2
    )
    initial_files = list_data_files(table)
    assert incremental.load_plays(table, next_batch_df, catalog, JANUARY) == 2
    files_after_append = list_data_files(table)
    assert incremental.load_plays(table, next_batch_df, catalog, JANUARY) == 0
    assert initial_files < files_after_append == list_data_files(table)
    assert collect_rows(
        table.read(spark).select("songplay_id", "load_month", "month")
    ) == [
        (0, DECEMBER, 12),
        (1, DECEMBER, None),
        (2, JANUARY, 12),
        (3, JANUARY, 1),
    ]


def test_incremental_load_recovers_from_partial_commit(
    spark, catalog, log, tmp_path, monkeypatch
):
    table = incremental.fact_table(str(tmp_path / "facts"))
    original_append = Table.append

    def append_partially_then_fail(self, df, arranged):
        original_append(self, df.where("month = 1"), arranged)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_partially_then_fail)
        incremental.load_plays(table, log, catalog, JANUARY)
    assert incremental.load_plays(table, log, catalog, JANUARY) == 1
    assert collect_rows(table.read(spark).select("user_id", "songplay_id")) == [
        ("1", 2),
        ("2", 1),
    ]


@pytest.mark.parametrize("dense_ids", [False, True])
def test_incremental_load_appends_after_full_refresh(
    spark, lake, catalog, log, dense_ids
):
    Refresh(lake, RefreshOptions(dense_ids=dense_ids)).load_all(catalog, log)
    table = incremental.fact_table(lake.table("songplays").path)
    assert (
        incremental.load_plays(
            table,
            make_log_df(spark, [make_play(T0), make_play(T0 + 1)]),
            catalog,
            JANUARY,
        )
        == 1
    )
    assert validate_and_drop_ids(lake.read(spark, "songplays")).count() == 3
    assert not dense_ids or collect_rows(
        lake.read(spark, "songplays").select("songplay_id")
    ) == [(0,), (1,), (2,)]


def test_song_upsert_is_order_independent_and_idempotent(spark, messy_dir, tmp_path):
    store = SongStore(str(tmp_path))
    updates_df = catalog_updates(spark, messy_dir)
    store.create(song_catalog(spark, messy_dir))
    for batch_df in (
        updates_df.where("track_id < 'T4'"),
        updates_df,
        updates_df.where("track_id >= 'T4'"),
    ):
        store.merge(batch_df)
    assert_results_equal(store.read(spark), run_sql(messy_dir, sql.UPDATED_SONGS))
    assert_results_equal(
        store.set_aside.read(spark), updates_df.where("song_id IS NULL")
    )


def test_song_upsert_writes_only_updated_rows(spark, sample_dir, tmp_path):
    store = SongStore(str(tmp_path))
    store.create(song_catalog(spark, sample_dir))
    updates_df = (
        dimensions.get_latest_deliveries(catalog_updates(spark, sample_dir))
        .orderBy("track_id")
        .limit(30)
    )
    for _ in range(2):
        files_before = set(tmp_path.rglob("*.parquet"))
        store.merge(updates_df)
        new_files = set(tmp_path.rglob("*.parquet")) - files_before
        assert sum(pq.read_metadata(path).num_rows for path in new_files) == 30


def test_play_matches_lowest_song_id_valid_at_event_time(spark, catalog):
    def make_update(track_id, offset_ms, *fields):
        delivered_at = datetime.datetime.fromtimestamp(
            T0 / 1000, datetime.timezone.utc
        ) + datetime.timedelta(milliseconds=offset_ms)
        return {
            "track_id": track_id,
            "delivered_at": delivered_at,
            **record(*fields, "A1", "Ana"),
        }

    updates = [
        make_update("T1", 10, "S1", "Lost"),
        make_update("T2", 10, "S1", "Hail"),
        make_update("T3", 4.5, "S0", "Rain"),
    ]
    versions_df = song_history.song_versions(
        catalog, make_df(spark, updates, schemas.CATALOG_UPDATE)
    )
    log = make_log_df(
        spark,
        [
            make_play(T0 + offset_ms, song=song)
            for offset_ms in (4, 4, 5, 9, 10)
            for song in ("Rain", "Hail")
        ],
    )
    assert collect_rows(
        song_history.add_play_counts(versions_df, log).select(
            "song_id", "version", "title", "plays"
        )
    ) == [
        ("S0", 1, "Rain", 3),
        ("S1", 1, "Rain", 1),
        ("S1", 2, "Hail", 1),
        ("S2", 1, "Sun", 0),
    ]


@pytest.mark.parametrize("stop_in", [None, "songplays", "users"])
def test_erasure_purges_user_data_and_preserves_other_rows(
    spark, catalog, tmp_path, remote, monkeypatch, stop_in
):
    lake = Lake(remote)
    original_append = Table.append
    accounts_df = make_df(spark, [{"user_id": "2"}, {}], "user_id string")
    plays_to_erase = [make_play(ts, userid="2") for ts in (T0, T0 + 3 * DAY_MS, None)]
    Refresh(lake).load_all(
        catalog,
        make_log_df(
            spark,
            [make_play(T0), make_play(T0, userid=None), make_play(0), *plays_to_erase],
        ),
    )
    expected = {
        name: collect_rows(lake.read(spark, name).where("NOT user_id <=> '2'"))
        for name in erasure.PERSONAL_DATA_TABLES
    }
    unaffected_files = set(tmp_path.glob("songplays/year=1970/*/*"))

    def fail_before_append(self, df):
        if self.path.endswith(stop_in):
            raise InterruptedError
        original_append(self, df)

    if stop_in:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "append", fail_before_append)
            erasure.erase_users(lake, accounts_df)
        assert not lake.table(stop_in).is_complete(spark)
    erasure.erase_users(lake, accounts_df)
    paths_after_erasure = set(tmp_path.rglob("*"))
    erasure.erase_users(lake, accounts_df)
    assert unaffected_files < paths_after_erasure == set(tmp_path.rglob("*"))
    assert {
        name: collect_rows(lake.read(spark, name))
        for name in erasure.PERSONAL_DATA_TABLES
    } == expected
    parquet_rows = [
        row
        for path in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert "2" not in {row.get("user_id") for row in parquet_rows}
    integrity.verify_integrity(spark, lake)


def test_pending_play_is_resolved_when_later_load_matches_its_key(
    spark, catalog, tmp_path
):
    pending_table = parking.get_pending_table(f"{tmp_path}/parked")
    for batch, expected_pending in (
        ([make_play(T0, song="New"), make_play(T0 + 1, song="New")], 2),
        ([make_play(T0)], 1),
    ):
        parking.defer_unmatched_plays(pending_table, make_log_df(spark, batch), catalog)
        assert (
            parking.read_pending_plays(spark, pending_table).count() == expected_pending
        )


def test_rematch_loads_matched_plays_once_and_leaves_unmatched_pending(
    spark, catalog, tmp_path
):
    pending_table = parking.get_pending_table(f"{tmp_path}/parked")
    fact_table = incremental.fact_table(f"{tmp_path}/facts")
    log = make_log_df(
        spark,
        [
            make_play(T0),
            make_play(T0, song="New"),
            make_play(T0 + 1, song="New"),
            make_play(T0 + 2, song="Never"),
        ],
    )
    update = {
        "track_id": "T1",
        "delivered_at": datetime.datetime(2025, 1, 5),
        **record("S3", "New", "A1", "Ana"),
    }
    for expected in (1, 0):
        assert (
            parking.defer_unmatched_plays(pending_table, log, catalog) == 2 * expected
        )
        assert (
            parking.rematch(
                pending_table,
                make_df(spark, [update], schemas.CATALOG_UPDATE),
                fact_table,
            )
            == expected
        )
        assert collect_rows(
            parking.read_pending_plays(spark, pending_table).select("song")
        ) == [("Never",)]
    assert collect_rows(
        fact_table.read(spark).select(F.unix_millis("start_time"), "song_id")
    ) == [(T0 + 1, "S3")]


def test_compaction_writes_one_file_per_small_partition(spark, data_dir):
    year_stats = queries.compact_songs_table(spark, data_dir).toArrow()
    assert_results_equal(
        year_stats.select(["year", "songs", "artists"]),
        run_sql(data_dir, sql.SONGS_PER_YEAR),
    )
    assert all(
        files_after == 1 and files_before >= artist_count
        for *_, artist_count, files_before, files_after in collect_rows(year_stats)
    )


def test_compaction_splits_large_partition_into_multiple_files(spark, tmp_path):
    source = Lake(str(tmp_path)).table("songs")
    target = Table(f"{tmp_path}/compact", schemas.SONGS, ("year",))
    songs = [
        {"song_id": f"S{n}", "artist_id": f"A{n % 12}", "year": 0 if n else 1999}
        for n in range(120)
    ]
    source.overwrite(make_df(spark, songs, schemas.SONGS))
    (_, files_before, files_after), small_partition = collect_rows(
        compaction.compact(spark, source, target, file_bytes=5000)
    )
    assert 1 < files_after < files_before and small_partition == (1999, 1, 1)
    assert_results_equal(target.read(spark), source.read(spark))
    with pytest.raises(ValueError, match="onto itself"):
        compaction.compact(
            spark, source, Table(str(tmp_path), schemas.SONGS, ("year",))
        )


def test_quarantine_parses_valid_lines_and_stores_rejected_lines_verbatim(
    spark, tmp_path
):
    # The truncated JSON line is synthetic test data.
    bodies = [
        format_log_line(make_play(userid=77)),
        '{"page": "Next',
        " ",
        format_log_line(make_play(level=None)),
        '{"page": "Home"}',
    ]
    lines = [
        {"file_path": "a.json", "line_no": line_no, "body": body}
        for line_no, body in enumerate(bodies, start=1)
    ]
    quarantine = Quarantine(str(tmp_path / "screened"))
    counts = quarantine.screen(
        make_df(spark, lines, "file_path string, line_no bigint, body string")
    )
    assert counts == {"accepted": 2, "rejected": 2}
    accepted_df = quarantine.accepted.read(spark)
    assert collect_rows(accepted_df.select("line_no", "userid", "ts")) == [
        (1, "77", T0),
        (5, None, None),
    ]
    assert collect_rows(quarantine.rejected.read(spark)) == [
        ("a.json", 2, "malformed", bodies[1]),
        ("a.json", 4, "no_level", bodies[3]),
    ]


def test_sample_writes_all_events_for_ten_percent_of_users(spark, large_dir):
    user_stats = collect_rows(queries.sample_log_by_user(spark, large_dir))
    assert [row[:2] for row in user_stats] == collect_sql_rows(
        large_dir, "SELECT userid, count(*) FROM activity_log GROUP BY 1"
    )
    assert all(
        rows_written == (rows_read if is_sampled else 0)
        for _, rows_read, is_sampled, rows_written in user_stats
    )
    assert sum(is_sampled for _, _, is_sampled, _ in user_stats) == pytest.approx(
        len(user_stats) / 10, abs=math.sqrt(len(user_stats))
    )


def test_sampled_catalog_matches_songs_played_by_sampled_users(
    spark, messy_dir, tmp_path
):
    log, catalog = read_log_and_catalog(spark, messy_dir)
    sample = UserSample(str(tmp_path), fraction=0.2)
    sample.write(log, catalog)
    sampled_log, sampled_catalog = read_log_and_catalog(spark, sample.root)
    plays_df = sampled_log.where("page = 'NextSong'")
    assert_results_equal(sampled_log, log.where(sample.is_drawn()))
    assert_results_equal(
        sampled_catalog,
        catalog.join(
            plays_df, F.expr("title = song AND artist_name = artist"), "left_semi"
        ),
    )


@pytest.fixture
def listed_layouts(monkeypatch):
    """Record the partition columns of tables read with ``Table.read``, which lists all their files on the driver."""
    layouts, original_read = set(), Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, spark: layouts.add(table.partition_by)
        or original_read(table, spark),
    )
    return layouts


def test_integrity_check_detects_duplicate_song_without_full_file_listing(
    spark, lake, catalog, listed_layouts
):
    Refresh(lake).load_all(catalog, make_log_df(spark, [make_play()]))
    lake.table("songs").append(
        make_df(
            spark, [{"song_id": "S1", "artist_id": "A9", "year": 1950}], schemas.SONGS
        )
    )
    with pytest.raises(
        integrity.IntegrityError, match="songs: 1 repeated keys, 0 orphaned"
    ):
        integrity.verify_integrity(spark, lake)
    assert lake.songs_partition_by not in listed_layouts


def test_compaction_avoids_full_file_listing_of_source(spark, tmp_path, listed_layouts):
    source = Lake(str(tmp_path)).table("songs")
    target = Table(f"{tmp_path}/compact", schemas.SONGS, ("year",))
    songs = [
        {"song_id": f"S{n}", "artist_id": f"A{n}", "year": 1999} for n in range(20)
    ]
    source.overwrite(make_df(spark, songs, schemas.SONGS))
    assert collect_rows(compaction.compact(spark, source, target)) == [(1999, 20, 1)]
    assert source.partition_by not in listed_layouts


def test_songs_table_has_one_file_per_partition_and_is_unchanged_by_erasure(
    spark, lake, catalog
):
    def read_song_files():
        return {
            path: path.read_bytes()
            for path in Path(lake.table("songs").path).glob("*/*/*")
        }

    Refresh(lake).load_all(
        catalog, make_log_df(spark, [make_play(), make_play(userid="2")])
    )
    files_before = read_song_files()
    erasure.erase_users(lake, make_df(spark, [{"user_id": "1"}], "user_id string"))
    assert collect_rows(lake.read(spark, "songplays").select("user_id")) == [("2",)]
    assert read_song_files() == files_before
    assert (
        len(files_before)
        == lake.read(spark, "songs").select(*lake.songs_partition_by).distinct().count()
    )


def test_refresh_does_not_materialize_stored_inputs_or_reshuffle_facts(
    spark, lake, catalog, log, monkeypatch
):
    shuffled_tables = set()
    original_arrange = Table.arrange
    monkeypatch.setattr(
        Table,
        "arrange",
        lambda table, df: shuffled_tables.add(table) or original_arrange(table, df),
    )
    monkeypatch.delattr(refresh, "materialize")
    counts = Refresh(lake, RefreshOptions(stored_inputs=True)).load_all(
        catalog, log.union(log)
    )
    assert (
        counts["plays"],
        counts["songplays"],
        len(list_data_files(lake.table("songplays"))),
    ) == (4, 2, 2)
    assert lake.table("songplays") not in shuffled_tables


def test_refresh_validates_counts_and_sizes_plays_in_single_scan(
    spark, lake, catalog, log
):
    Refresh(lake).load_all(catalog, log)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    Refresh(lake, RefreshOptions(stored_inputs=True)).load_all(
        catalog, log.mapInArrow(count_scanned_rows, log.schema)
    )
    # One validation scan, plus one each for users, time, distinct tracks and facts.
    assert rows_scanned.value == 5 * log.count()


def test_refresh_counts_duplicate_undated_and_null_key_plays(spark, lake, catalog, log):
    Refresh(lake).load_all(catalog, log)
    null_key_play = make_play(None, userid=None, sessionid=None)
    options = RefreshOptions(allow_empty=True, stored_inputs=True)
    invalid_ts_play = make_play() | {"ts": 10**18}
    edge_cases_df = make_log_df(
        spark,
        [
            make_play(T0),
            make_play(T0),
            null_key_play,
            null_key_play,
            invalid_ts_play,
            make_play(T0, song=None),
            make_play(page=None),
        ],
    )
    counts = Refresh(lake, options).load_all(
        catalog, edge_cases_df.withColumn("user_id", F.lit("extra"))
    )
    assert [counts[name] for name in ("plays", "users", "time", "songplays")] == [
        6,
        2,
        2,
        3,
    ]
    counts = Refresh(lake, options).load_all(catalog, edge_cases_df.limit(0))
    assert (
        counts["plays"],
        counts["songplays"],
        lake.read(spark, "songplays").count(),
    ) == (0, 0, 0)


def test_unreadable_column_in_stored_input_leaves_lake_unchanged(
    spark, lake, catalog, log
):
    Refresh(lake).load_all(catalog, log)
    paths_before = set(Path(lake.root).rglob("*"))
    # Simulate a corrupt column by raising an error when it is read.
    corrupt_df = log.withColumn(
        "useragent",
        F.when(log.userid == "2", F.raise_error("damaged")).otherwise(log.useragent),
    )
    with pytest.raises(PySparkException, match="damaged"):
        Refresh(lake, RefreshOptions(stored_inputs=True)).load_all(catalog, corrupt_df)
    assert set(Path(lake.root).rglob("*")) == paths_before
