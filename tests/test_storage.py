"""Tests for the warehouse, CSV exports and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from rungwise.operators.keyed import filter_to_id_range
from rungwise.sources.csv_files import publish_csv, read_published_csv
from rungwise.sources.manifests import ConcurrentWriteError
from rungwise.sources.scratch import get_checkpoint_dir
from rungwise.sources.warehouse import PARTITION_COLUMN, Warehouse
from tests.support import make_df, count_scanned_rows, session_settings, values


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def with_injected_failure(df):
    return df.withColumn("id", raise_error("stopped").cast("long"))


def test_failed_commit_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.commit(warehouse.replacing("a", spark.range(2)), notes={"step": 1})
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.commit(
            warehouse.replacing("a", spark.range(9)),
            warehouse.replacing("b", with_injected_failure(spark.range(1))),
            notes={"step": 2},
        )
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert (list(instance), instance.read("a").count(), instance.notes) == (
            ["a"],
            2,
            {"step": 1},
        )


def test_append_supports_schema_evolution_and_time_travel(spark, warehouse):
    warehouse.commit(warehouse.appending("t", spark.range(1)))
    warehouse.commit(
        warehouse.appending("t", spark.range(1, 2).withColumn("tag", lit("x")))
    )
    assert values(reopen_warehouse(warehouse).read("t"), "id", "tag") == [
        (0, None),
        (1, "x"),
    ]
    assert values(warehouse.as_of(1).read("t"), "id") == [(0,)]
    assert values(warehouse.read_new("t", since=1), "id") == [(1,)]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    def upsert(*rows):
        changes = make_df(spark, "id int, name string", rows)
        warehouse.commit(warehouse.upserting("t", changes, ["id"], "id % 2"))
        return set(warehouse.folders("t"))

    folders_before = upsert((1, "a"), (2, "b"), (3, "c"), (None, "d"))
    folders_after = upsert((1, "new"), (None, "new"))
    assert [folder[-2:] for folder in folders_before & folders_after] == ["=0"]
    assert values(warehouse.read("t"), "id", "name") == [
        (None, "new"),
        (1, "new"),
        (2, "b"),
        (3, "c"),
    ]


def test_replaced_folders_are_listed_but_never_deleted(spark, warehouse):
    warehouse.commit(warehouse.replacing("t", spark.range(1)))
    (original_folder,) = warehouse.folders("t")
    warehouse.commit(warehouse.replacing("t", spark.range(2)))
    assert warehouse.retired_folders() == [f"{warehouse.root}/{original_folder}"]
    assert Path(warehouse.root, original_folder).is_dir()


def test_warehouse_opens_latest_version_and_rejects_stale_writer(warehouse):
    stale_writer = reopen_warehouse(warehouse)
    for version in range(1, 20):
        warehouse.commit(notes={"version": version})
        assert reopen_warehouse(warehouse).notes == {"version": version}
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit()


def test_export_preserves_special_characters_and_row_order_across_files(
    spark, tmp_path
):
    names = [
        None,
        "",
        " ",
        ' a,"b" ',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "\\",
        '\\"',
        "#é♞",
        "null",
        "name",
        '""',
    ]
    df = make_df(
        spark, "name string, n int", [(name, n) for n, name in enumerate(names, 1)]
    )
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        publish_csv(df.repartitionByRange(3, "n").sortWithinPartitions("n"), tmp_path)
    assert values(read_published_csv(spark, tmp_path), "line_no", "name") == list(
        enumerate(names, 1)
    )


def test_export_overwrites_larger_export_only_on_success(spark, tmp_path):
    publish_csv(spark.range(5), tmp_path)
    with pytest.raises(PySparkException, match="stopped"):
        publish_csv(with_injected_failure(spark.range(1)), tmp_path)
    assert read_published_csv(spark, tmp_path).count() == 5

    folder = Path(publish_csv(spark.range(0), tmp_path))
    assert read_published_csv(spark, tmp_path).count() == 0
    assert [file.read_text() for file in folder.glob("*.csv")] == ["id\n"]


def test_standard_csv_reader_sees_only_latest_export_at_fixed_path(spark, tmp_path):
    paths = {publish_csv(spark.range(num_rows), tmp_path) for num_rows in (5, 2)}
    assert paths == {f"{tmp_path}/current"}
    assert spark.read.csv(paths.pop(), header=True).count() == 2
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 2
    )


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        publish_csv(spark.range(1), tmp_path)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_id_range_filter_skips_out_of_range_files(spark, warehouse):
    warehouse.commit(warehouse.replacing("log", spark.range(0, 8_000, numPartitions=8)))
    filtered_df = filter_to_id_range(
        warehouse.read("log"), spark.range(7_500, 7_510), "id"
    )
    assert filtered_df.count() == 10
    assert count_scanned_rows(filtered_df) == 1_000


def test_merge_preserves_partitions_without_parsing_file_paths(
    spark, warehouse, capsys
):
    def make_partitioned_df(*rows):
        return make_df(spark, f"key int, {PARTITION_COLUMN} string", rows)

    warehouse.commit(
        warehouse.replacing(
            "t",
            make_partitioned_df((1, "a"), (2, "a"), (3, "b"), (4, "c")),
            PARTITION_COLUMN,
        )
    )
    merge_write = warehouse.merging(
        "t",
        make_partitioned_df((5, "b"), (6, "new")),
        make_partitioned_df((2, "a")),
        PARTITION_COLUMN,
    )
    merge_write.rows.explain()
    assert "file_path" not in capsys.readouterr().out
    warehouse.commit(merge_write)
    keys_by_partition = [
        values(warehouse.read("t", [partition]), "key")
        for partition in ("a", "b", "c", "new")
    ]
    assert keys_by_partition == [[(1,)], [(3,), (5,)], [(4,)], [(6,)]]
