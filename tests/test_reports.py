import datetime

import pytest

from playlake.functions.epoch import DAY_MS, HOUR_MS
from playlake.reports import audience, charts, devices, queries, sessions, sql, traffic
from tests.compare import (
    assert_matches_sql,
    collect_rows,
    collect_sql_rows,
    parametrize_queries,
)
from tests.datasets import MONDAY, T0, make_catalog_df, make_log_df, make_play, record


@parametrize_queries(
    (queries.weekly_song_chart, sql.WEEKLY_SONG_CHART),
    (queries.top_artists_by_location, sql.TOP_ARTISTS_BY_LOCATION),
    (queries.artist_monthly_share, sql.ARTIST_MONTHLY_SHARE),
    (queries.plays_by_release_decade, sql.USE_BY_RELEASE_DECADE),
    (queries.plays_by_artist_origin, sql.USE_BY_ARTIST_ORIGIN),
    (queries.plays_by_weekday_hour, sql.TRAFFIC_BY_WEEKDAY_AND_HOUR),
    (queries.plays_rollup, sql.TRAFFIC_ROLLUP),
    (queries.peak_concurrent_plays, sql.DAILY_PEAKS),
    (queries.active_listeners_rolling, sql.ACTIVE_LISTENERS),
    (queries.user_listening_profile, sql.LISTENING_PROFILES),
    (queries.cohort_retention, sql.COHORT_RETENTION),
    (queries.upgrade_funnel, sql.UPGRADE_FUNNEL),
    (queries.session_summary, sql.SESSION_SUMMARIES),
    (queries.next_song_transitions, sql.NEXT_SONGS),
    (queries.song_skip_rates, sql.SKIP_RATES),
    (queries.song_feedback, sql.SONG_FEEDBACK),
    (queries.device_usage, sql.DEVICE_USAGE),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_previous_rank_can_exceed_chart_size(spark):
    catalog = make_catalog_df(
        spark, [record(f"S{n}", f"Song {n}", "A1", "Ana") for n in range(5)]
    )
    last_week_plays = [make_play(T0 - DAY_MS + n, song=f"Song {n}") for n in range(5)]
    chart = charts.weekly_song_chart(
        make_log_df(spark, [*last_week_plays, make_play(song="Song 4")]),
        catalog,
        places=2,
    )
    assert collect_rows(chart)[-1] == (MONDAY, 1, "S4", 1, 1, 5)


@pytest.fixture
def two_songs(spark):
    return make_catalog_df(
        spark, [record("S1", "Rain", "A1", "Ana"), record("S2", "Sun", "A1", "Ana")]
    )


def test_upgrade_funnel_requires_steps_in_order(spark):
    def make_events(user, view_hour, submit_hour, paid_hour):
        steps = [
            (view_hour, {"page": "Upgrade"}),
            (submit_hour, {"page": "SubmitUpgrade"}),
            (paid_hour, {"level": "paid"}),
        ]
        return [
            make_play(T0, userid=user),
            *(
                make_play(T0 + hours * HOUR_MS, userid=user, **fields)
                for hours, fields in steps
            ),
        ]

    events = [
        *make_events("a", 1, 2, 3),
        *make_events("b", 1, 5, 5),
        *make_events("c", 2, 1, 3),
        *make_events("d", 0, 1, 2),
    ]
    assert collect_rows(audience.upgrade_funnel(make_log_df(spark, events))) == [
        (datetime.date(2024, 12, 1), 4, 3, 2, 1, 3.5)
    ]


def test_rollup_subtotals_deduplicate_plays_across_subscription_levels(spark):
    events = [
        make_play(T0),
        make_play(T0, level="paid"),
        make_play(T0 + 1, userid=""),
        make_play(T0 + 2 * DAY_MS),
    ]
    totals = (
        traffic.rollup(make_log_df(spark, events))
        .where("rolled_up IN (3, 5, 7)")
        .drop("gender")
    )
    assert collect_rows(totals) == [
        (3, datetime.date(2024, 12, 1), None, 2, 2, 1),
        (3, datetime.date(2025, 1, 1), None, 1, 1, 1),
        (5, None, "free", 3, 2, 1),
        (5, None, "paid", 1, 1, 1),
        (7, None, None, 3, 2, 1),
    ]


def test_peak_concurrency_counts_plays_across_midnight_with_exclusive_end(spark):
    plays = [(-5, 10.9), (-5, 2.0), (4, 2.0), (5, 60.0), (7, 0.5)]
    log = make_log_df(
        spark,
        [
            make_play(T0 + 1000 * start_second, length=length)
            for start_second, length in plays
        ],
    )
    assert collect_rows(traffic.daily_peaks(log)) == [
        (
            datetime.date(2024, 12, 29),
            1,
            1,
            datetime.datetime(2024, 12, 29, 23, 59, 55),
        ),
        (MONDAY, 2, 2, datetime.datetime(2024, 12, 30, 0, 0, 4)),
    ]


def test_cohort_retention_counts_listeners_returning_after_inactive_week(spark):
    visits = [
        ("a", 0),
        ("a", 1),
        ("a", 14),
        ("b", 6),
        ("b", 7),
        ("b", 20),
        ("c", 7),
        ("", 0),
    ]
    log = make_log_df(
        spark, [make_play(T0 + day * DAY_MS, userid=user) for user, day in visits]
    )
    assert collect_rows(audience.cohort_retention(log)) == [
        (MONDAY, 0, 2, 2, 1.0),
        (MONDAY, 1, 1, 2, 0.5),
        (MONDAY, 2, 2, 2, 1.0),
        (datetime.date(2025, 1, 6), 0, 1, 1, 1.0),
    ]


@pytest.mark.parametrize(
    "start", [T0, T0 * 10**6], ids=["milliseconds", "beyond the calendar"]
)
def test_skip_rates_and_next_songs_use_only_relative_timestamps(
    spark, two_songs, start
):
    plays = [
        (0, "Rain"),
        (29_999, "Sun"),
        (59_999, "Rain"),
        (60_000, "Unlisted"),
        (70_000, "Rain"),
        (200_000, "Sun"),
    ]
    log = make_log_df(
        spark,
        [
            {**make_play(song=song), "ts": start + offset_ms}
            for offset_ms, song in plays
        ],
    )
    assert collect_rows(sessions.skip_rates(log, two_songs)) == [
        ("S1", 3, 2, 2 / 3),
        ("S2", 1, 0, 0.0),
    ]
    assert collect_rows(sessions.next_songs(log, two_songs)) == [
        ("S1", 1, "S2", 2, 1.0),
        ("S2", 1, "S1", 1, 1.0),
    ]


def test_feedback_is_attributed_to_preceding_play_in_session(spark, two_songs):
    events = [
        *(make_play(T0, userid=user) for user in "abcde"),
        *(make_play(T0 + 9 * DAY_MS, userid=user, page="Like") for user in "abc"),
        make_play(T0 + 1, userid="a", page="Dislike"),
        make_play(T0 + 9 * DAY_MS, userid="b", page="Dislike"),
        make_play(T0 + DAY_MS, userid="c", song="Unlisted"),
        make_play(T0, userid="d", song="Sun"),
        make_play(T0, userid="d", page="Like"),
        make_play(T0 - 1, userid="e", page="Like"),
        make_play(T0 + 1, userid="e", page="Like", sessionid=11),
    ]
    assert collect_rows(
        sessions.song_feedback(make_log_df(spark, events), two_songs)
    ) == [("S1", 2, 1, 2 / 3)]


def test_user_agent_parsing_requires_exact_spacing(spark):
    # These user agents are synthetic.
    user_agents = [
        "Тон/1.2 (Pad; Sky 9)",
        '"Тон/3 (Pad; Sky 10) more"',
        "Тон/1  (Pad; Sky 9)",
        "Тон/1 (Pad; Sky)",
        None,
    ]
    events = [
        make_play(T0 + n, useragent=user_agent)
        for n, user_agent in enumerate(user_agents)
    ]
    events += [make_play(useragent=user_agents[0], userid="2", page="Error")] * 2
    expected = [("Тон", "Pad", "Sky", 2, 2, 1, 1), (None, None, None, 1, 3, 0, 1)]
    assert collect_rows(devices.device_usage(make_log_df(spark, events))) == expected


def test_table_size_estimates_are_within_five_percent(spark, large_dir, messy_dir):
    for data_dir in (large_dir, messy_dir):
        exact = dict(collect_sql_rows(data_dir, sql.EXACT_TABLE_SIZES))
        estimates = dict(collect_rows(queries.approx_dimension_sizes(spark, data_dir)))
        assert estimates.keys() == exact.keys()
        assert all(
            abs(estimates[table] - size) <= max(2, 0.05 * size)
            for table, size in exact.items()
        )


def test_listener_estimates_are_within_five_percent(spark, large_dir, messy_dir):
    for data_dir in (large_dir, messy_dir):
        exact = collect_sql_rows(data_dir, sql.EXACT_ARTIST_LISTENERS)
        for estimate, expected in zip(
            collect_rows(queries.approx_artist_listeners(spark, data_dir)),
            exact,
            strict=True,
        ):
            assert estimate[:2] == expected[:2]
            assert estimate[2] >= 1 and abs(estimate[2] - expected[2]) <= max(
                2, 0.05 * expected[2]
            )


def test_session_quantiles_are_observed_durations_within_rank_tolerance(
    spark, large_dir, messy_dir
):
    for data_dir in (large_dir, messy_dir):
        exact = collect_sql_rows(data_dir, sql.EXACT_SESSION_SPANS)
        quantiles = collect_rows(queries.approx_session_quantiles(spark, data_dir))
        assert len(quantiles) == 3 * len({month for month, _ in exact})
        for month, percentile, session_count, value in quantiles:
            durations = [
                duration for start_month, duration in exact if start_month == month
            ]
            assert session_count == len(durations) and value in durations
            assert (
                100 * sum(duration < value for duration in durations)
                <= (percentile + 0.5) * session_count
            )
            assert (
                100 * sum(duration <= value for duration in durations)
                >= (percentile - 0.5) * session_count
            )


def test_heavy_hitter_songs_are_within_error_bounds(spark, large_dir, messy_dir):
    for data_dir in (large_dir, messy_dir):
        exact = {
            (song, artist): n
            for song, artist, n in collect_sql_rows(data_dir, sql.EXACT_TRACK_COUNTS)
        }
        total = sum(exact.values())
        heavy_hitters = collect_rows(queries.approx_heavy_songs(spark, data_dir))
        assert {row[:2] for row in heavy_hitters} >= {
            track for track, n in exact.items() if n >= 0.002 * total
        }
        for song, artist, estimate, total_rows in heavy_hitters:
            assert total_rows == total and exact[song, artist] >= 0.001 * total
            assert abs(estimate - exact[song, artist]) <= 0.001 * total


def test_approximate_queries_handle_empty_log(spark, empty_dir):
    assert collect_rows(queries.approx_heavy_songs(spark, empty_dir)) == []
    assert [
        size
        for _, size in collect_rows(queries.approx_dimension_sizes(spark, empty_dir))
    ] == [0] * 5
