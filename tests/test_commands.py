"""Commands that follow each other on one lake keep each other's work. All records are made up for the tests."""

from pathlib import Path

import pytest

from civistrata.cli import main
from civistrata.plans.layers.rebuild import layer_tables
from civistrata.plans.maintenance.file_loads import append_new_files, load_summary
from civistrata.sources.export_csv import read_exports
from civistrata.sources.table import Table
from tests.support import list_data_files, make_updates_df, unreadable, update


def export(path, **types_by_key):
    """Write a CSV export with one request per keyword argument, dated January 2024 (May 2023 for the key ``old``)."""
    lines = (
        f"{key},{'2023-05-01' if key == 'old' else '2024-01-01'},,,,{complaint_type}"
        for key, complaint_type in types_by_key.items()
    )
    Path(path).parent.mkdir(exist_ok=True)
    Path(path).write_text("\n".join(["header", *lines]))


def run(lake, *command):
    assert main([*command, "--root", lake.root]) == 0


def run_upsert(spark, lake, batch_name, rows, *options):
    make_updates_df(spark, rows).write.parquet(lake.path(batch_name))
    run(lake, "upsert", lake.path(batch_name), *options)


def read_complaint_types(spark, path):
    return sorted(
        spark.read.parquet(path).select("unique_key", "complaint_type").collect()
    )


def assert_silver_and_gold(spark, lake, **expected_types):
    assert read_complaint_types(spark, lake.silver) == sorted(expected_types.items())
    gold_rows = spark.read.parquet(f"{lake.gold}/top_complaints").collect()
    assert sorted(
        row.complaint_type for row in gold_rows for _ in range(row["count"])
    ) == sorted(expected_types.values())


CHANGES = [update(1, "a", complaint_type="Heat"), update(2, "b", change_type="delete")]


def test_upsert_after_rebuild_replays_changes_only_with_replay_flag(spark, lake):
    export(lake.raw_file, a="Noise", b="Noise")
    run(lake, "rebuild")
    run_upsert(spark, lake, "first", CHANGES)
    export(lake.raw_file, a="Water", b="Rodent")
    run(lake, "rebuild")
    run_upsert(spark, lake, "second", [*CHANGES, update(3, "c")])
    assert_silver_and_gold(spark, lake, a="Water", b="Rodent", c="Noise")
    run_upsert(spark, lake, "third", CHANGES, "--replay")
    assert_silver_and_gold(spark, lake, a="Heat", c="Noise")


def test_backfill_preserves_upserts_and_neither_rewrites_other_partitions(spark, lake):
    export(lake.raw_file, a="Noise", b="Noise", c="Noise", old="Noise")
    run(lake, "rebuild")
    original_files = list_data_files(f"{lake.silver}/year=2023")
    run_upsert(spark, lake, "first", CHANGES)
    export(lake.raw_file, a="Noise", b="Noise", c="Water", old="Water")
    run(lake, "bronze")
    with unreadable(f"{lake.silver}/year=2023"):
        run(lake, "backfill", "2024")
    assert_silver_and_gold(spark, lake, a="Heat", c="Water", old="Noise")
    assert list_data_files(f"{lake.silver}/year=2023") == original_files


def test_rebuild_append_and_watch_load_each_file_once(spark, lake):
    export(lake.raw_file, a="Noise", b="Noise")
    run(lake, "rebuild")
    run_upsert(spark, lake, "first", CHANGES)
    export(f"{lake.raw}/second.csv", b="Water", c="Water")
    run(lake, "watch")
    export(f"{lake.raw}/third [1].csv", d="Rodent")
    run(lake, "append")
    run(lake, "refresh")
    assert_silver_and_gold(spark, lake, a="Heat", c="Water", d="Rodent")

    bronze_rows = read_complaint_types(spark, lake.bronze)
    versions = [table.version() for table in layer_tables(spark, lake).values()]
    for command in ("watch", "append", "refresh"):
        run(lake, command)
    assert (
        len(bronze_rows) == 5
        and [table.version() for table in layer_tables(spark, lake).values()]
        == versions
    )

    run(lake, "rebuild")
    assert len(read_complaint_types(spark, lake.bronze)) == 2
    for command in ("watch", "silver", "gold"):
        run(lake, command)
    assert read_complaint_types(spark, lake.bronze) == bronze_rows
    assert_silver_and_gold(spark, lake, a="Noise", b="Water", c="Water", d="Rodent")


def test_append_runs_in_batches_and_recovers_from_crash_before_load_is_recorded(
    spark, lake
):
    bronze = Table(spark, lake.bronze)
    for name in "abcde":
        export(f"{lake.raw}/{name}.csv", **{name: "Noise"})
    append_new_files(spark, lake.raw, bronze, files_per_step=2)
    assert bronze.version().number > 3
    export(f"{lake.raw}/f.csv", f="Noise")
    bronze.append(read_exports(spark, f"{lake.raw}/f.csv"))
    append_new_files(spark, lake.raw, bronze)
    assert sorted(row[:3] for row in load_summary(bronze).collect()) == [
        (f"{name}.csv", 1, 1) for name in "abcdef"
    ]


@pytest.mark.parametrize("command", ["rebuild", "quarantine"])
def test_strict_mode_fails_when_directory_has_no_data_or_named_file_is_missing(
    spark, lake, command
):
    Path(lake.raw, "inner").mkdir(parents=True)
    Path(lake.raw, "_SUCCESS").touch()
    assert main([command, "--strict", "--root", lake.root, "--raw-file", lake.raw]) == 1
    export(f"{lake.raw}/neighbour.csv", a="Noise")
    assert main([command, "--strict", "--root", lake.root]) == 1
    assert [path.name for path in Path(lake.root).iterdir()] == ["raw"]


def test_file_format_applies_to_all_layers_and_failed_validation_preserves_silver_and_gold(
    spark, lake
):
    export(lake.raw_file, a="Noise")
    run(lake, "rebuild", "--file-format", "orc")
    export(lake.raw_file, a="Noise", old="Heat")
    with pytest.raises(Exception, match="request old does not meet: year > 2023"):
        run(lake, "rebuild", "--require", "year > 2023")
    assert [
        spark.read.orc(table.path).count()
        for table in layer_tables(spark, lake).values()
    ] == [2, 1, 1, 1]
