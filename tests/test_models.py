"""Test exact models against brute-force references and trained models against baselines on holdout data."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.functions.epoch import DAY_MS, HOUR_MS
from playlake.models import forecast, lapse, listeners, queries, recommend, songs, sql
from playlake.models.artists import compute_artist_pagerank, find_cooccurring_artists
from playlake.models.holdout import get_cutoff_ms
from playlake.operators.frames import create_literal_df
from playlake.plans.sql import (
    LISTENER_PLAYS,
    PLAYS,
    SESSION_PLAYS,
    TRACK_IDS,
    TRACK_PLAYS,
)
from playlake.sources.staging import activity_log, read_log_and_catalog
from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_results_equal,
    collect_rows,
    run_sql,
    collect_sql_rows,
    parametrize_queries,
)
from tests.datasets import T0, make_catalog_df, make_log_df, make_play, record


@parametrize_queries(
    (queries.artist_identity_clusters, sql.IDENTITY_CLUSTERS),
    (queries.artists_heard_together, sql.ARTIST_COOCCURRENCE),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def load_artists_and_transitions(data_dir):
    rows = collect_sql_rows(data_dir, sql.ARTIST_TRANSITIONS)
    return sorted({artist for artist, _ in rows}), [
        (src, dst) for src, dst in rows if dst not in (src, None)
    ]


def test_artist_pagerank_matches_exact_solution(spark, data_dir):
    artists, transitions = load_artists_and_transitions(data_dir)
    expected = brute_force.exact_pagerank(
        artists, [(*transition, 1) for transition in transitions]
    )
    assert dict(
        collect_rows(queries.artist_flow_rank(spark, data_dir))
    ) == pytest.approx(expected, abs=1e-9)


def test_communities_cover_all_artists_with_high_modularity(spark, large_dir):
    artists, transitions = load_artists_and_transitions(large_dir)
    rows = collect_rows(queries.artist_communities(spark, large_dir))
    community_by_artist = {artist: label for artist, label, *_ in rows}
    sizes = Counter(community_by_artist.values())
    assert [row[0] for row in rows] == artists
    assert all(
        community_by_artist[label] == label and sizes[label] == size
        for _, label, size, _ in rows
    )
    assert brute_force.modularity(transitions, community_by_artist) > 0.4


def test_lookalike_accounts_have_high_recall_and_no_false_positives(spark, large_dir):
    expected = set(collect_sql_rows(large_dir, sql.EXACT_SIMILAR_USER_PAIRS))
    actual = collect_rows(queries.approx_lookalike_accounts(spark, large_dir))
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)


def test_song_embeddings_predict_next_song_in_holdout_sessions(spark, large_dir):
    log, catalog = read_log_and_catalog(spark, large_dir)
    embeddings_df = songs.compute_song_embeddings(
        log.where(F.col("sessionid") % 10 > 0), catalog
    )
    vectors = {
        song: np.array(vector) for song, _, vector in collect_rows(embeddings_df)
    }
    holdout_sql = f"""
        SELECT song_id, lead(song_id) OVER (PARTITION BY userid, sessionid ORDER BY ts, song_id) AS next_song_id
        FROM ({SESSION_PLAYS}) WHERE sessionid % 10 = 0
    """
    pairs = [
        (a, b)
        for a, b in collect_sql_rows(large_dir, holdout_sql)
        if a != b and a in vectors and b in vectors
    ]
    anchors, positives = (
        np.array([vectors[song] for song in song_ids])
        for song_ids in zip(*pairs, strict=True)
    )
    negatives = np.random.default_rng(0).permutation(positives)
    assert (
        (anchors * positives).sum(axis=1) > (anchors * negatives).sum(axis=1)
    ).mean() > 0.8


def test_every_played_song_has_unit_norm_embedding(spark, messy_dir):
    played_sql = f"SELECT DISTINCT song_id FROM ({PLAYS}) JOIN ({TRACK_IDS}) USING (song, artist) WHERE song_id IS NOT NULL"
    rows = collect_rows(queries.song_vectors(spark, messy_dir))
    assert [row[:1] for row in rows] == collect_sql_rows(messy_dir, played_sql)
    assert [np.linalg.norm(row[2]) for row in rows] == pytest.approx(
        [1] * len(rows), abs=1e-5
    )


def split_listening_history(spark, data_dir):
    """Return the artists each user played in the training period and in the holdout (the last four weeks)."""
    cutoff = get_cutoff_ms(activity_log(spark, data_dir), 28)
    train = defaultdict(set)
    holdout = defaultdict(set)
    history_sql = f"SELECT DISTINCT userid, artist_id, ts < {cutoff} FROM ({TRACK_PLAYS}) WHERE userid <> ''"
    for user, artist, before_cutoff in collect_sql_rows(
        data_dir, f"{history_sql} AND artist_id IS NOT NULL"
    ):
        (train if before_cutoff else holdout)[user].add(artist)
    return train, holdout


def test_recommendations_are_complete_rankings_of_unplayed_artists(spark, data_dir):
    train, _ = split_listening_history(spark, data_dir)
    known_artists = set().union(*train.values())
    recommendations = defaultdict(list)
    for user, *entry in collect_rows(queries.recommend_artists(spark, data_dir)):
        recommendations[user].append(entry)
    assert recommendations.keys() == {
        user for user, played in train.items() if played != known_artists
    }
    for user, entries in recommendations.items():
        ranks, artists, scores = zip(*entries, strict=True)
        assert list(ranks) == list(
            range(1, min(10, len(known_artists - train[user])) + 1)
        )
        assert (
            len(set(artists)) == len(artists)
            and set(artists) <= known_artists - train[user]
        )
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendations_match_brute_force_with_few_initial_neighbours(
    spark, sample_dir
):
    log, catalog = read_log_and_catalog(spark, sample_dir)
    cutoff = get_cutoff_ms(log, 28)
    plays_sql = f"SELECT DISTINCT userid, sessionid, ts, artist_id FROM ({TRACK_PLAYS}) WHERE ts < {cutoff}"
    plays = collect_sql_rows(
        sample_dir, f"{plays_sql} AND userid <> '' AND artist_id IS NOT NULL"
    )
    play_counts = defaultdict(Counter)
    edges = defaultdict(Counter)
    for user, _, _, artist in plays:
        play_counts[user][artist] += 1
    for (*session, _, artist), (*next_session, _, next_artist) in itertools.pairwise(
        plays
    ):
        if session == next_session and None not in session and artist != next_artist:
            edges[artist][next_artist] += 1
            edges[next_artist][artist] += 1
    popularity = Counter(artist for counts in play_counts.values() for artist in counts)
    expected = []
    for user, counts in play_counts.items():
        scores = Counter()
        for artist, play_count in counts.items():
            degree = edges[artist].total()
            scores.update(
                {
                    neighbour: play_count * math.ceil(n / degree * 10**6)
                    for neighbour, n in edges[artist].items()
                }
            )
        top_k = sorted(
            popularity.keys() - counts.keys(),
            key=lambda artist: (-scores[artist], -popularity[artist], artist),
        )[:10]
        expected += [
            (user, rank, artist, scores[artist] / counts.total() / 10**6)
            for rank, artist in enumerate(top_k, 1)
        ]
    assert collect_rows(
        recommend.recommend_artists(log, catalog, cutoff, first_neighbours=3)
    ) == sorted(expected)


def test_artist_graphs_include_plays_with_out_of_range_timestamps(spark):
    catalog = make_catalog_df(
        spark, [record("S1", "Rain", "A1", "Ana"), record("S2", "Rain", "A2", "Bo")]
    )
    plays = [
        (session, n, name)
        for session in range(3)
        for n, name in enumerate(["Ana", "Bo"])
    ]
    log = make_log_df(
        spark,
        [
            {**make_play(sessionid=session, artist=name), "ts": T0 * 10**6 + n}
            for session, n, name in plays
        ],
    )
    assert collect_rows(find_cooccurring_artists(log, catalog)) == [
        ("A1", 1, "A2", 3, 1.0),
        ("A2", 1, "A1", 3, 1.0),
    ]
    (_, first_score), (_, second_score) = collect_rows(
        compute_artist_pagerank(log, catalog)
    )
    assert first_score < second_score


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    train, holdout = split_listening_history(spark, large_dir)
    popularity = Counter(artist for played in train.values() for artist in played)
    ranked_artists = sorted(
        popularity, key=lambda artist: (-popularity[artist], artist)
    )
    unplayed = {
        user: [artist for artist in ranked_artists if artist not in played]
        for user, played in train.items()
    }
    baseline_hits = sum(
        artist in holdout[user]
        for user, artists in unplayed.items()
        for artist in artists[:10]
    )
    hits = sum(
        artist in holdout[user]
        for user, _, artist, _ in collect_rows(
            queries.recommend_artists(spark, large_dir)
        )
    )
    assert hits >= 2 * baseline_hits


def test_churn_probabilities_are_calibrated_and_meet_recency_baseline(spark, large_dir):
    users, labels, probabilities = zip(
        *collect_rows(queries.predict_listener_lapse(spark, large_dir)), strict=True
    )
    cutoff = get_cutoff_ms(activity_log(spark, large_dir), 28)
    last_ts = dict(
        collect_sql_rows(
            large_dir,
            f"SELECT userid, max(ts) FROM ({LISTENER_PLAYS}) WHERE ts < {cutoff} GROUP BY 1",
        )
    )
    recency_auc = brute_force.area_under_curve(
        labels, [-last_ts[user] for user in users]
    )
    assert brute_force.area_under_curve(labels, probabilities) >= recency_auc
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


def test_churn_labels_match_reference_sql(spark, data_dir):
    predictions = queries.predict_listener_lapse(spark, data_dir).toArrow()
    assert_results_equal(
        predictions.drop_columns("probability"), run_sql(data_dir, sql.CHURN_LABELS)
    )
    assert all(0 <= value <= 1 for value in predictions["probability"].to_pylist())


def test_churn_probability_increases_with_inactivity_when_history_is_insufficient(
    spark,
):
    log = make_log_df(
        spark,
        [
            make_play(T0 - 20 * DAY_MS, userid="quiet"),
            make_play(T0 - DAY_MS, userid="recent"),
        ],
    )
    inactive_user, recent_user = collect_rows(lapse.predict_lapse(log, T0))
    assert 0 < recent_user[2] < inactive_user[2] < 1


@pytest.mark.parametrize(
    "predict",
    [
        lambda log, catalog, cutoff: recommend.recommend_artists(log, catalog, cutoff),
        lambda log, catalog, cutoff: lapse.predict_lapse(log, cutoff).drop("lapsed"),
        lambda log, catalog, cutoff: forecast.forecast_hourly_plays(log, cutoff).drop(
            "actual"
        ),
    ],
    ids=["recommendations", "lapse", "forecast"],
)
def test_holdout_rows_do_not_leak_into_predictions(spark, sample_dir, predict):
    log, catalog = read_log_and_catalog(spark, sample_dir)
    cutoff = get_cutoff_ms(log, 28)
    assert_results_equal(
        predict(log, catalog, cutoff),
        predict(log.where(F.col("ts") < cutoff), catalog, cutoff),
    )


def test_segment_cost_is_close_to_best_k_means_restart(spark, large_dir):
    rows = collect_rows(queries.listener_segments(spark, large_dir))
    points = np.array([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    distances = brute_force.squared_distances(
        points, np.array([points[segments == n].mean(axis=0) for n in range(4)])
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    best_cost = min(brute_force.k_means_cost(points, 4, seed) for seed in range(10))
    assert distances[np.arange(len(rows)), segments].sum() <= 1.05 * best_cost


def test_day_part_shares_match_reference_sql(spark, data_dir):
    assert_results_equal(
        listeners.compute_day_part_shares(activity_log(spark, data_dir)),
        run_sql(data_dir, sql.DAY_PART_SHARES),
    )


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    log = make_log_df(
        spark,
        [
            make_play(userid="a"),
            make_play(userid="b"),
            make_play(T0 + 20 * HOUR_MS, userid="c"),
        ],
    )
    assert [row[-1] for row in collect_rows(listeners.segment_by_time_of_day(log))] == [
        0,
        0,
        1,
    ]


def test_forecast_actuals_match_reference_sql(spark, data_dir):
    predictions = queries.forecast_hourly_plays(spark, data_dir).toArrow()
    assert_results_equal(
        predictions.drop_columns("forecast"),
        run_sql(data_dir, sql.LAST_WEEK_HOURLY_PLAYS),
    )
    assert all(0 <= value < math.inf for value in predictions["forecast"].to_pylist())


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    log = activity_log(spark, large_dir)
    _, actual, predicted = np.array(
        collect_rows(queries.forecast_hourly_plays(spark, large_dir))
    ).T
    _, previous_week, _ = np.array(
        collect_rows(forecast.forecast_hourly_plays(log, get_cutoff_ms(log, 14)))
    ).T
    assert abs(predicted - actual).sum() < 0.85 * abs(previous_week - actual).sum()


def test_candidate_generation_emits_only_top_scoring_artists(spark):
    history_df = [("1", 0, 2, 1, 50), ("1", 50, 1, 0, 0)]
    history_df = create_literal_df(
        spark,
        history_df,
        "userid string, src bigint, plays bigint, ceiling bigint, links bigint",
    )
    top_edges_df = create_literal_df(
        spark,
        [(0, n, 10 + n) for n in range(1, 51)],
        "src bigint, rank bigint, chance bigint",
    )
    assert collect_rows(
        recommend._generate_candidate_artists(history_df, top_edges_df, 2)
    ) == [("1", 48, 116, 114), ("1", 49, 118, 116)]


def test_recommendations_are_independent_of_chunk_size(spark, sample_dir, monkeypatch):
    expected = collect_rows(queries.recommend_artists(spark, sample_dir))
    monkeypatch.setattr(recommend, "_LINKS_PER_PIECE", 100)
    assert collect_rows(queries.recommend_artists(spark, sample_dir)) == expected
