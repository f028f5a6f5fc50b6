"""Tests for stored tables: compatibility with external readers, time travel and crash recovery."""

from pathlib import Path

import duckdb
import pytest
from civistrata.sources.files import Location
from civistrata.sources.table import Table


def rows(spark, *values):
    return spark.createDataFrame(list(values), "key int, value int, part int").coalesce(
        1
    )


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_table_path_exposes_current_rows_and_all_versions_remain_readable(
    spark, lake, partition_by
):
    table, snapshots = Table(spark, lake.silver), []

    def assert_and_record_snapshot(*expected):
        assert sorted(spark.read.parquet(table.path).collect()) == list(expected)
        snapshots.append(list(expected))

    table.overwrite(rows(spark, (1, 0, 1), (2, 0, None)), partition_by)
    assert_and_record_snapshot((1, 0, 1), (2, 0, None))
    table.append(rows(spark, (3, 0, 1), (4, 0, 2)), partition_by)
    assert_and_record_snapshot((1, 0, 1), (2, 0, None), (3, 0, 1), (4, 0, 2))
    table.overwrite(rows(spark, (5, 0, 2)), partition_by)
    assert_and_record_snapshot((5, 0, 2))
    glob = "part=*/" * len(partition_by) + "*.parquet"
    assert duckdb.sql(f"FROM '{table.path}/{glob}'").fetchall() == [(5, 0, 2)]
    Table(spark, table.path, "orc").overwrite(rows(spark, (6, 0, 2)), partition_by)
    assert spark.read.orc(table.path).collect() == table.read().collect() == [(6, 0, 2)]
    assert [sorted(table.read(version).collect()) for version in (1, 2, 3)] == snapshots
    assert not any(
        "_retired" in folder for folder in table.unused_folders(keep_versions=4)
    )
    assert any("since=1" in folder for folder in table.unused_folders(keep_versions=2))


@pytest.mark.parametrize("partition_by", [[], ["part"]])
@pytest.mark.parametrize("renames_before_the_stop", range(4))
def test_failure_between_renames_does_not_lose_or_duplicate_rows(
    spark, lake, monkeypatch, partition_by, renames_before_the_stop
):
    table = Table(spark, lake.silver)
    old_rows = [(1, 0, 1), (2, 0, 2)]
    new_rows = [(3, 0, 2), (4, 0, 3)]
    table.overwrite(rows(spark, *old_rows), partition_by)
    remaining_renames = iter(range(renames_before_the_stop))
    move_to = Location.move_to

    def move_or_fail(source, target):
        if next(remaining_renames, None) is None:
            raise OSError("stopped")
        move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", move_or_fail)
        table.overwrite(rows(spark, *new_rows), partition_by)
    expected = new_rows if renames_before_the_stop else old_rows
    assert (
        sorted(table.read().collect())
        == sorted(spark.read.parquet(table.path).collect())
        == expected
    )


def test_staged_files_from_aborted_first_write_are_ignored(spark, lake):
    rows(spark, (9, 0, 1)).write.partitionBy("part").parquet(
        f"{lake.silver}/_staged/1-killed"
    )
    table = Table(spark, lake.silver)
    assert not table.exists()
    table.overwrite(rows(spark, (1, 0, 1)), ["part"])
    assert table.read().collect() == [(1, 0, 1)]
    assert Path(lake.silver, "_staged/1-killed") in map(Path, table.unused_folders())
