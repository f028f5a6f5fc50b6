"""End-to-end tests for the medallion layers, from raw file to chart, and for table write guarantees."""

from pathlib import Path

import pytest

from civistrata.cli import main
from civistrata.plans.layers.outcome import BuildStatus
from civistrata.plans.layers.rebuild import rebuild
from civistrata.plans.reports.dashboard import read_chart
from civistrata.sources.line_archive import restore_downloads
from civistrata.sources.portal_csv import read_downloads
from civistrata.sources.table import SchemaMismatchError, Table

# Synthetic (key, creation time, complaint type, borough) rows with duplicates, missing values and an unparseable date.
RECORDS = [
    ("1", "2023-01-05T08:00:00.000", "Noise", "EAST"),
    ("2", "2023-01-06 10:00:00", "Noise", "EAST"),
    ("3", "2023-01-07", "Heat", "WEST"),
    ("4", "2023-02-01", "Noise", ""),
    ("5", "2023-02-02", "Parking", ""),
    ("6", "2023-02-03", "Rodent", ""),
    ("7", "2023-02-04", "Water", "NORTH"),
    ("7", "2023-02-04", "Water", "NORTH"),
    ("8", "2023-02-05", "", "EAST"),
    ("9", "03/05/2024 01:14:15 PM", "Noise", "EAST"),
    ("10", "2024-03-05", "Heat", "SOUTH"),
    ("", "2024-03-06", "Heat", "WEST"),
    ("", "2024-03-06", "Heat", "WEST"),
]


def write_raw_export(lake):
    lines = [
        f"{key},{created},,,,{complaint_type}{',' * 20}{borough}"
        for key, created, complaint_type, borough in RECORDS
    ]
    Path(lake.raw).mkdir()
    Path(lake.raw_file).write_text("\n".join(["header", *lines]))


def test_rebuild_produces_both_charts_and_skips_completed_layers_on_resume(spark, lake):
    write_raw_export(lake)
    assert [outcome.rows for outcome in rebuild(spark, lake, "first")] == [13, 10, 8, 7]
    complaints_df = read_chart(spark, lake.gold, "top_complaints")
    assert complaints_df.columns == ["year_month", "Heat", "Noise", "Parking"]
    assert complaints_df.collect() == [
        ("2023-01", 1, 2, 0),
        ("2023-02", 0, 1, 1),
        ("2024-03", 2, 0, 0),
    ]
    borough_rows = read_chart(spark, lake.gold, "by_borough").collect()
    assert borough_rows == [
        ("2023-01", 2, 0, 0, 0),
        ("2023-02", 0, 1, 0, 0),
        ("2024-03", 0, 0, 1, 1),
    ]
    assert {outcome.status for outcome in rebuild(spark, lake, "first")} == {
        BuildStatus.KEPT
    }


def test_missing_input_writes_nothing(spark, lake):
    assert main(["rebuild", "--root", lake.root]) == 0
    assert main(["rebuild", "--strict", "--root", lake.root]) == 1
    assert not list(Path(lake.root).iterdir())


def test_cli_commands_run_in_sequence_on_same_lake(spark, lake):
    write_raw_export(lake)
    commands = [
        "rebuild",
        "report",
        "preview",
        "backfill 2023",
        "compact",
        "reconcile",
        "analyse spikes",
    ]
    for command in [
        *map(str.split, commands),
        ["sample", lake.path("sample")],
        ["export", "silver", lake.path("out")],
    ]:
        assert main([*command, "--root", lake.root]) == 0
    assert spark.read.parquet(lake.path("out")).count() == 10
    assert main(["quarantine", "--root", lake.root]) == 0
    assert (
        Table(spark, lake.path("quarantine"))
        .read()
        .filter("reason = 'too_few_fields'")
        .count()
        == 13
    )


def test_schema_mismatch_and_failed_write_leave_table_unchanged(spark, lake):
    table = Table(spark, lake.silver)
    table.overwrite(spark.range(5))
    with pytest.raises(SchemaMismatchError):
        table.overwrite(spark.range(3).selectExpr("string(id) AS id"))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id")
        )
    assert table.read().count() == 5
    table.append(spark.range(2))
    assert (table.read(1).count(), table.read().count()) == (5, 7)


def test_portal_csv_maps_columns_by_header_with_multiline_records_and_split_files(
    spark, lake
):
    # Synthetic test data.
    files = {
        "a.csv": 'Descriptor,Unique Key,Created Date\n"one ""x""\n\ntwo",1,04/09/2023 12:05:00 AM\n\n,2,never',
        "b.csv": "Unique Key,Extra\n3,dropped",
    }
    lines = [
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.split("\n"), 1)
    ]
    restore_downloads(
        spark.createDataFrame(lines, "file_name string, line_no long, line string"),
        lake.raw,
        2,
    )
    actual = (
        read_downloads(spark, lake.raw)
        .selectExpr("unique_key", "descriptor", "string(created_date)")
        .collect()
    )
    assert sorted(actual) == [
        ("1", 'one "x"\n\ntwo', "2023-04-09 00:05:00"),
        ("2", None, None),
        ("3", None, None),
    ]
