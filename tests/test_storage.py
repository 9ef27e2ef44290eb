import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playlake.operators.frames import create_literal_df
from playlake.operators.ranking import keep_first
from playlake.storage import files, workspace
from playlake.storage.tables import Table
from playlake.storage.versions import VersionedTable
from tests.compare import collect_rows

SCHEMA = "key string, part int, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(str(tmp_path / "table"), SCHEMA, ("part",))
    assert (
        partitioned_table.overwrite(
            create_literal_df(
                spark, [("a", 1, 10), ("b", 2, 20), ("c", None, 30)], SCHEMA
            )
        )
        == 3
    )
    return partitioned_table


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(
    spark, table, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(create_literal_df(spark, [("d", 3, 40)], SCHEMA))
    assert collect_rows(table.read(spark)) == [("d", 3, 40)]


def test_empty_overwrite_preserves_columns(spark, table):
    assert table.overwrite(create_literal_df(spark, [], SCHEMA)) == 0
    assert (table.read(spark).columns, table.read(spark).count()) == (
        ["key", "part", "n"],
        0,
    )


def test_read_touched_reads_only_affected_partitions_including_null(spark, table):
    touched_df = table.read_touched(
        create_literal_df(spark, [("x", None, 0), ("y", 2, 0), ("z", 9, 0)], SCHEMA)
    )
    assert collect_rows(touched_df) == [("b", 2, 20), ("c", None, 30)]
    assert not any("part=1" in path for path in touched_df.inputFiles())


def test_read_touched_handles_escaped_partition_values(spark, tmp_path):
    df = create_literal_df(
        spark, [(key, 1, 1) for key in ("a/b=c", "{x}[y]*", "50% é")], SCHEMA
    )
    table = Table(str(tmp_path / "table"), SCHEMA, ("key", "part"))
    table.write_new(df)
    assert collect_rows(table.read_touched(df)) == collect_rows(df)


def test_upsert_does_not_rewrite_unaffected_partitions(spark, table, tmp_path):
    unaffected_files = set(tmp_path.glob("table/part=2/*.parquet"))
    table.upsert(
        create_literal_df(spark, [("a", 1, 11), ("c", None, 1), ("e", 1, 5)], SCHEMA),
        ["key"],
        [F.desc("n")],
    )
    assert collect_rows(table.read(spark)) == [
        ("a", 1, 11),
        ("b", 2, 20),
        ("c", None, 30),
        ("e", 1, 5),
    ]
    assert set(tmp_path.glob("table/part=2/*.parquet")) == unaffected_files


def test_empty_upsert_preserves_unpartitioned_table(spark, table, tmp_path):
    unpartitioned_table = Table(str(tmp_path / "flat"), SCHEMA)
    unpartitioned_table.write_new(table.read(spark))
    unpartitioned_table.upsert(create_literal_df(spark, [], SCHEMA), ["key"], ["n"])
    assert collect_rows(unpartitioned_table.read(spark)) == collect_rows(
        table.read(spark)
    )


def increment_counters(spark, table, change_id):
    table.revise(
        spark, lambda: table.read(spark).withColumn("n", F.col("n") + 1), change_id
    )


def test_revise_is_idempotent_per_change_id(spark, table):
    for change_id in ("first", "first", "second", "first"):
        increment_counters(spark, table, change_id)
    assert [n for *_, n in collect_rows(table.read(spark))] == [12, 22, 32]


def test_interrupted_revision_completes_on_retry(spark, table, monkeypatch):
    def write_partially_and_fail(self, df):
        self.overwrite(df.limit(1))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "overwrite_touched", write_partially_and_fail)
        increment_counters(spark, table, "first")
    increment_counters(spark, table, "first")
    assert [n for *_, n in collect_rows(table.read(spark))] == [11, 21, 31]


def erase_key(spark, table, key):
    table.erase(create_literal_df(spark, [(key,)], "key string"))


def test_erase_writes_remaining_rows_once_without_shuffle(spark, table, monkeypatch):
    table.append(
        create_literal_df(spark, [("x", 1, 1), ("x", None, 2), ("x", 3, 3)], SCHEMA)
    )
    written_row_counts = []
    original_write = Table._write
    monkeypatch.setattr(
        Table, "_write", lambda *args: written_row_counts.append(original_write(*args))
    )
    monkeypatch.delattr(Table, "arrange")
    erase_key(spark, table, "x")
    assert written_row_counts == [2] and table.is_complete(spark)
    assert collect_rows(table.read(spark)) == [
        ("a", 1, 10),
        ("b", 2, 20),
        ("c", None, 30),
    ]


@pytest.mark.parametrize("copy_only", [False, True])
def test_erase_interrupted_between_moves_recovers_without_data_loss_or_duplicates(
    spark, table, tmp_path, monkeypatch, copy_only
):
    table.append(
        create_literal_df(spark, [("x", part, 0) for part in (1, 2, None)], SCHEMA)
    )
    original_publish = files.publish

    def publish_and_fail(session, source, target):
        if copy_only:
            # An object store moves a file by copying it first.
            shutil.copytree(source, target, dirs_exist_ok=True)
        else:
            original_publish(session, source, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish", publish_and_fail)
        erase_key(spark, table, "x")
    assert not table.is_complete(spark)
    erase_key(spark, table, "x")
    assert collect_rows(table.read(spark)) == [
        ("a", 1, 10),
        ("b", 2, 20),
        ("c", None, 30),
    ]
    assert table.is_complete(spark) and not list(
        tmp_path.glob("table.journal/**/*.parquet")
    )


def test_finish_revision_completes_erase_journalled_as_plain_rows(spark, table):
    Table(f"{table.path}.journal/rows", SCHEMA).write_new(
        table.read(spark).where("key = 'a'")
    )
    files.write_marker(
        spark, f"{table.path}.journal/pending", "stopped\npart=1\npart=2"
    )
    table.finish_revision(spark)
    assert collect_rows(table.read(spark)) == [("a", 1, 10), ("c", None, 30)]


def test_append_does_not_commit_temporary_files_from_killed_job(spark, table, tmp_path):
    shutil.copytree(
        tmp_path / "table/part=1",
        tmp_path / "table/_temporary/0/task_1_0001_m_000000/part=7",
    )
    table.append(create_literal_df(spark, [("d", 1, 40)], SCHEMA))
    assert [key for key, *_ in collect_rows(table.read(spark))] == ["a", "b", "c", "d"]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({workspace.CHECKPOINT_SETTING: str(tmp_path)})
    assert all(
        str(tmp_path) in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_cleanup_deletes_only_scratch_tables(spark, table, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({workspace.CHECKPOINT_SETTING: str(tmp_path)})

    @workspace.materialized
    def duplicate_rows(df):
        return workspace.materialize(df).union(workspace.materialize(df))

    with workspace.scratch_scope():
        stored_df = table.read(spark)
        result_df = duplicate_rows(stored_df)
        workspace.release(stored_df)
        assert (result_df.count(), len(list(tmp_path.glob("playlake-*/*")))) == (6, 1)
    assert (stored_df.count(), list(tmp_path.glob("playlake-*/*"))) == (3, [])


def test_versioned_table_appends_until_compaction_threshold(spark, tmp_path):
    versions_table = Table(str(tmp_path / "versions"), SCHEMA)
    table = VersionedTable(
        versions_table, lambda df: keep_first(df, ["key"], [F.desc("n")]), spare_files=5
    )
    table.add(
        create_literal_df(spark, [(str(key), key, 0) for key in range(5000)], SCHEMA)
    )
    row_counts = []
    for n in (3, 1, 3, 2, 6, 5):
        table.add(create_literal_df(spark, [("7", 7, n)], SCHEMA))
        row_counts.append(versions_table.read(spark).count())
    assert row_counts[:2] == [5001, 5002] and 5000 in row_counts
    assert (
        table.read(spark).count(),
        collect_rows(table.read(spark).where("n > 0")),
    ) == (5000, [("7", 7, 6)])


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def create_multi_partition_df(spark):
    keys = ("a/b=c", "{x}[y]*", "50% é+", "%41", "007", "_a", "", None)
    return create_literal_df(
        spark,
        [(key, part, n) for n, key in enumerate(keys) for part in (0, None)],
        SCHEMA,
    )


def test_range_key_write_matches_spark_writer_with_only_parquet_files_in_partitions(
    spark, tmp_path
):
    plain_table = Table(f"{tmp_path}/plain", SCHEMA, ("part", "key"))
    range_table = Table(
        f"{tmp_path}/many folders", SCHEMA, ("part", "key"), range_key="n"
    )
    range_table.write_new(create_literal_df(spark, [("stale", 9, 0)], SCHEMA))
    assert (
        range_table.overwrite(create_multi_partition_df(spark))
        == plain_table.overwrite(create_multi_partition_df(spark))
        == 16
    )
    assert collect_rows(range_table.read(spark)) == collect_rows(
        plain_table.read(spark)
    ) and range_table.is_complete(spark)
    actual_dirs, expected_dirs = (
        {path.parts[-2:] for path in tmp_path.glob(f"{name}/*/*")}
        for name in ("many folders", "plain")
    )
    assert actual_dirs == expected_dirs
    assert {path.suffix for path in tmp_path.glob("many folders/*/*/*")} == {".parquet"}


def test_failed_range_key_write_exposes_no_rows(spark, tmp_path):
    range_table = Table(f"{tmp_path}/table", SCHEMA, ("part", "key"), range_key="n")
    with pytest.raises(Exception, match="too long"):
        range_table.overwrite(
            create_literal_df(spark, [("a", 1, 1), ("b" * 300, 1, 2)], SCHEMA)
        )
    assert not range_table.is_complete(spark) and range_table.read(spark).isEmpty()


def test_read_whole_lists_partitions_on_executors_and_matches_read(
    spark, tmp_path, remote
):
    local_table, remote_table = (
        Table(f"{root}/table", SCHEMA, ("part", "key"), range_key="n")
        for root in (tmp_path, remote)
    )
    remote_table.overwrite(create_multi_partition_df(spark))
    for table in (local_table, remote_table):
        assert collect_rows(table.read_whole(spark).drop("_file")) == collect_rows(
            table.read(spark)
        )
    result_df = local_table.read_whole(spark)
    assert {path for *_, path in collect_rows(result_df)} == set(
        map(str, tmp_path.rglob("*.parquet"))
    )
    assert result_df.inputFiles() == []
