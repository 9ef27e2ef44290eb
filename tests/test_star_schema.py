import datetime

import pytest

from playlake.functions.epoch import MINUTE_MS
from playlake.plans import dimensions, facts, queries, sql
from tests.brute_force import edit_distance
from tests.compare import (
    assert_matches_sql,
    assert_results_equal,
    get_executed_plan,
    sort_rows,
    collect_rows,
    run_sql,
    collect_sql_rows,
    parametrize_queries,
)
from tests.datasets import T0, make_catalog_df, make_log_df, make_play, record


@parametrize_queries(
    (queries.staged_plays, sql.PLAY_DETAILS),
    (queries.dim_songs, sql.SONGS),
    (queries.dim_artists, sql.ARTISTS),
    (queries.dim_artists_canonical, sql.CANONICAL_ARTISTS),
    (queries.dim_users, sql.USERS),
    (queries.dim_time, sql.TIME),
    (queries.user_level_history, sql.LEVEL_HISTORY),
    (queries.fact_songplays, sql.PAIRED_FACTS),
    (queries.songplay_dense_ids, sql.DENSE_PLAY_IDS),
    (queries.songplays_enriched, sql.ENRICHED_PLAYS),
    (queries.missing_songs_backlog, sql.MISSING_SONGS),
    (queries.match_normalized_names, sql.NORMALIZED_MATCHES),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@parametrize_queries(
    (queries.fact_songplays_paired, sql.PAIRED_FACTS),
    (queries.fact_songplays_independent, sql.INDEPENDENT_FACTS),
)
def test_facts_match_reference_sql_and_have_unique_ids(
    spark, data_dir, query, statement
):
    actual = query(spark, data_dir).toArrow()
    assert_results_equal(
        actual.drop_columns("songplay_id"),
        run_sql(data_dir, statement).drop_columns("songplay_id"),
    )
    assert len(actual["songplay_id"].drop_null().unique()) == actual.num_rows


def test_fuzzy_title_join_matches_brute_force(spark, data_dir):
    candidates_sql = f"""
        SELECT DISTINCT song, artist, title, song_id
        FROM ({sql.UNMATCHED_PLAYS}) JOIN song_catalog ON artist = artist_name
        WHERE song_id IS NOT NULL AND abs(length(song) - length(title)) <= 2
    """
    pairs = collect_sql_rows(data_dir, candidates_sql)
    best_matches = {}
    for distance, *pair in sorted(
        (edit_distance(pair[0], pair[2]), *pair) for pair in pairs
    ):
        if distance <= 2:
            best_matches.setdefault(tuple(pair[:2]), (*pair, distance))
    assert collect_rows(queries.match_misspelt_titles(spark, data_dir)) == sort_rows(
        best_matches.values()
    )


def test_time_dimension_uses_utc_with_iso_weeks_and_calendar_years(spark):
    monday = datetime.datetime(2024, 12, 30, 0, 0, 0, 796_000)
    end_of_1969 = datetime.datetime(1969, 12, 31, 23, 59, 59, 999_000)
    log = make_log_df(
        spark,
        [
            make_play(T0 + 796),
            make_play(T0 + 796),
            make_play(-1),
            make_play(5, page="Home"),
        ],
    )
    assert collect_rows(dimensions.time(log)) == [
        (end_of_1969, 23, 31, 1, 12, 1969, "Wed"),
        (monday, 0, 30, 1, 12, 2024, "Mon"),
    ]


def test_null_and_out_of_range_timestamps_yield_single_null_row(spark):
    nanosecond_play = {**make_play(), "ts": T0 * 1_000_000}
    assert collect_rows(
        dimensions.time(make_log_df(spark, [make_play(None), nanosecond_play]))
    ) == [(None,) * 7]


def test_user_dimension_uses_attributes_from_latest_play(spark):
    events = [
        make_play(T0, firstname="Kim"),
        make_play(T0 + 1, level="paid"),
        make_play(None),
        make_play(T0 + 2, page="Home"),
    ]
    page_view = make_play(userid="2", page="Home")
    assert collect_rows(dimensions.users(make_log_df(spark, [*events, page_view]))) == [
        ("1", None, None, None, "paid")
    ]


def test_independent_matching_can_mismatch_artists_but_paired_matching_cannot(spark):
    records = [
        record("S1", "Rain", "A1", "Ana"),
        record("S2", "Rain", "A2", "Bo"),
        record("S3", "Moon", "A3", "Cy"),
    ]
    catalog = make_catalog_df(spark, records)
    log = make_log_df(
        spark,
        [
            make_play(T0, artist="Bo"),
            make_play(T0 + MINUTE_MS, song="Moon"),
            make_play(T0, song="Unlisted"),
        ],
    )
    independent_df = facts.build_independent_facts(
        log, dimensions.songs(catalog), dimensions.artists(catalog)
    )
    assert collect_rows(independent_df.select("song_id", "artist_id")) == [
        ("S1", "A2"),
        ("S3", "A1"),
    ]
    assert collect_rows(
        facts.build_paired_facts(log, catalog).select("song_id", "artist_id")
    ) == [("S2", "A2")]


def test_facts_do_not_depend_on_join_strategy_or_partitioning(
    spark, sample_dir, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    assert_results_equal(
        queries.fact_songplays(spark, sample_dir), run_sql(sample_dir, sql.PAIRED_FACTS)
    )


@pytest.mark.parametrize(
    "query", [queries.dim_time, queries.dim_users, queries.fact_songplays_independent]
)
def test_plan_pushes_down_play_filter_and_has_no_python_udfs(
    spark, sample_dir, configure, query
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(query(spark, sample_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert "iteminsession" not in plan
    assert "Python" not in plan
