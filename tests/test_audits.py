from playlake.audits import comparison, profiling, queries, sql
from playlake.operators.frames import create_literal_df
from tests.compare import assert_matches_sql, collect_rows, parametrize_queries
from tests.datasets import NAN, T0, make_catalog_df, make_log_df, make_play, record


@parametrize_queries(
    (queries.staging_audit_report, sql.STAGING_SUMMARY),
    (queries.raw_files_audit, sql.RAW_FILES_SUMMARY),
    (queries.audit_candidate_plays, sql.CANDIDATE_ROW_COUNTS),
    (queries.audit_matched_plays, sql.MATCHED_CANDIDATES),
    (queries.audit_unmatched_plays, sql.UNMATCHED_CANDIDATES),
    (queries.audit_distinct_instants, sql.TIMESTAMP_COUNT),
    (queries.audit_simultaneous_plays, sql.SHARED_TIMESTAMPS),
    (queries.audit_distinct_users, sql.USER_COUNT),
    (queries.audit_matched_users, sql.MATCHED_USERS),
    (queries.audit_distinct_songs, sql.SONG_COUNT),
    (queries.audit_played_songs, sql.PLAYED_SONGS),
    (queries.audit_distinct_artists, sql.ARTIST_NAME_COUNT),
    (queries.audit_played_artists, sql.PLAYED_ARTISTS),
    (queries.audit_multiname_artists, sql.MULTINAME_ARTISTS),
    (queries.audit_multiname_top_ten, sql.TOP_ARTISTS_BY_NAME_COUNT),
    (queries.audit_artist_aliases, sql.ARTIST_ALIASES),
    (queries.audit_key_conflicts, sql.KEY_CONFLICTS),
    (queries.audit_join_fanout, sql.JOIN_FANOUT),
    (queries.audit_paired_matching_impact, sql.PAIRED_MATCHING_IMPACT),
    (queries.audit_update_impact, sql.UPDATE_IMPACT),
    (queries.audit_late_arrivals, sql.LATE_ARRIVALS),
    (queries.reconcile_log_to_facts, sql.RECONCILIATION),
    (queries.profile_staging_columns, sql.COLUMN_PROFILE),
    (queries.infer_log_schema, sql.FIELD_PROFILE),
    (queries.read_log_tree, sql.FILE_PROFILE),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_multiname_artists_are_sorted_by_name_count_descending(spark, sample_dir):
    name_counts = [
        row.names
        for row in queries.audit_multiname_artists(spark, sample_dir).collect()
    ]
    assert name_counts == sorted(name_counts, reverse=True)


def test_aliases_are_sorted_by_artist_id(spark, sample_dir):
    artist_ids = [
        row.artist_id
        for row in queries.audit_artist_aliases(spark, sample_dir).collect()
    ]
    assert artist_ids == sorted(artist_ids)


def test_column_profile_normalizes_nan_and_signed_zero(spark):
    numbers_df = create_literal_df(
        spark, [(0.0,), (-0.0,), (0.0,), (NAN,), (NAN,), (None,)], "x double"
    )
    assert collect_rows(
        profiling.profile_columns({"full": numbers_df, "none": numbers_df.limit(0)})
    ) == [
        ("full", "x", 6, 1, 0, 2, 3),
        ("none", "x", 0, 0, 0, 0, 0),
    ]


def test_json_fields_preserve_names_and_count_once_per_line(spark):
    lines = [
        '{"id": 1, "id": 2, "ID": 2.0, "a.b": []}',
        '{"id": 123456789012345678901, "ID": 3, "e": 1e2}',
    ]
    assert collect_rows(
        profiling.profile_json_fields(
            create_literal_df(spark, [(line,) for line in lines], "body string")
        )
    ) == [
        ("ID", "double", 2),
        ("a.b", "array", 1),
        ("e", "double", 1),
        ("id", "long", 2),
    ]


def test_staging_summary_is_all_zeros_for_empty_inputs(spark, empty_dir):
    assert [
        count
        for _, count in collect_rows(queries.staging_audit_report(spark, empty_dir))
    ] == [0] * 13


def test_json_field_types_are_inferred_from_literal_syntax(spark):
    lines = [
        '{"geo":{"a":1,"a":2},"ok":1}',
        '{"wide":10000000000000000000.0,"huge":1'
        + "0" * 50
        + ',"power":1e999,"ok":-0}',
        '{"digits":"12","brace":"{\\"","":[],"OK":false,"ok":null}',
        '{"hidden":1}],"x":[1',  # Intentionally malformed JSON.
    ]
    assert collect_rows(
        profiling.profile_json_fields(
            create_literal_df(spark, [(line,) for line in lines], "body string")
        )
    ) == [
        ("", "array", 1),
        ("OK", "boolean", 1),
        ("brace", "string", 1),
        ("digits", "string", 1),
        ("geo", "struct", 1),
        ("huge", "long", 1),
        ("ok", "long", 2),
        ("power", "double", 1),
        ("wide", "double", 1),
    ]


def test_matching_comparison_avoids_shuffling_locations_user_agents_and_catalog_ids_as_strings(
    spark, monkeypatch
):
    compared_dfs = []
    original_count_changes = comparison.count_changes
    monkeypatch.setattr(
        comparison,
        "count_changes",
        lambda *args: compared_dfs.extend(args[:2]) or original_count_changes(*args),
    )
    catalog = make_catalog_df(
        spark, [record("S1", "Rain", "A1", "Ana"), record("S2", "Sun", "A1", "Bo")]
    )
    # Only independent matching accepts Rain by Bo, which survives deduplication when its user agent sorts first.
    mismatched_plays = [
        make_play(T0 + n, artist="Bo", useragent=user_agent)
        for n, user_agent in enumerate(["a", "z", None, "a"])
    ]
    log = make_log_df(
        spark,
        [*mismatched_plays, *(make_play(T0 + n, useragent="m") for n in range(3))],
    )
    assert collect_rows(comparison.compute_paired_matching_impact(log, catalog)) == [
        (2024, 12, 0, 1, 1, 2)
    ]
    assert [
        name
        for facts_df in compared_dfs
        for name, dtype in facts_df.dtypes
        if dtype == "string"
    ] == ["user_id", "level"] * 2
