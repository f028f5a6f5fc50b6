"""Reading raw files line by line. All files, and the damage in them, are made up for the tests."""

from pathlib import Path

from civistrata.plans.layers.bronze import bronze_ingest
from civistrata.plans.layers.rebuild import run_all_layers
from civistrata.plans.maintenance.file_loads import bronze_append_new_files
from civistrata.plans.quality.export_checks import (
    coerce_text_timestamps,
    load_accepted_files,
    load_with_quarantine,
)
from civistrata.schema import REQUEST_COLUMNS
from civistrata.sources.export_csv import read_exports
from civistrata.sources.portal_csv import read_downloads
from civistrata.sources.table import Table
from civistrata.streaming.layers import stream_bronze_ingest
from tests.support import configured, get_physical_plan, save_dataset


def make_line_archive(spark, **files):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def keys(df):
    return sorted(key for (key,) in df.select("unique_key").collect())


def test_loaders_handle_tabs_and_carriage_returns_consistently(spark, tmp_path):
    lines = [
        "",
        "  ",
        "header",
        "\t",
        '"a\rb",2024-01-01',
        " ",
        "c\rd",
        "e\r",
        "\r",
        "header",
    ]
    save_dataset(make_line_archive(spark, one=lines), tmp_path, "export_lines")
    expected = ["\t", "\r", "a\rb", "c\rd", "e\r", "header"]
    assert (
        keys(bronze_ingest(spark, tmp_path))
        == keys(coerce_text_timestamps(spark, tmp_path))
        == expected
    )


def test_read_exports_splits_crlf_files_across_tasks_and_drops_only_headers(
    spark, tmp_path
):
    for name in "ab":
        lines = ["", "header", *(f"{name}{index:03d}" for index in range(300)), ""]
        Path(tmp_path, f"{name}.csv").write_bytes("\r\n".join(lines).encode())
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        requests_df = read_exports(spark, str(tmp_path))
        assert (
            requests_df.rdd.getNumPartitions() > 4
            and "Exchange" not in get_physical_plan(requests_df)
        )
        assert keys(requests_df) == [
            f"{name}{index:03d}" for name in "ab" for index in range(300)
        ]


def test_read_downloads_maps_last_column_regardless_of_column_count(spark, tmp_path):
    Path(tmp_path, "wide.csv").write_text(
        '"Two\nLines"' + "," * 199 + "Unique Key\n" + "x," * 199 + "last,surplus"
    )
    Path(tmp_path, "narrow.csv").write_text("Unique Key,File Name\nfirst,dropped")
    actual_df = read_downloads(spark, str(tmp_path)).select("unique_key", "file_name")
    assert sorted(actual_df.collect()) == [
        ("first", "narrow.csv"),
        ("last", "wide.csv"),
    ]


def test_empty_archive_produces_empty_layers(spark, tmp_path):
    save_dataset(make_line_archive(spark), tmp_path, "export_lines")
    for query in (
        bronze_ingest,
        run_all_layers,
        bronze_append_new_files,
        stream_bronze_ingest,
    ):
        assert query(spark, tmp_path).collect() == []


def test_strict_loads_write_accepted_rows(spark, lake):
    header = ",".join(REQUEST_COLUMNS)
    padding = "," * 43
    lines_df = make_line_archive(
        spark,
        good=[header, f"1,2024-01-01{padding}", f"2,soon{padding}"],
        odd=["other", f"3,{padding}"],
    )
    bronze = Table(spark, lake.bronze)
    quarantine = Table(spark, lake.path("quarantine"))
    load_accepted_files(lines_df, bronze)
    assert keys(bronze.read()) == ["1", "2"]
    counts = load_with_quarantine(lines_df, bronze, quarantine)
    assert (counts.accepted, counts.quarantined) == (2, 1)
    stored_df = bronze.read().selectExpr(
        "unique_key", "year(created_date)", "file_name"
    )
    assert sorted(stored_df.collect()) == [("1", 2024, "good"), ("3", None, "odd")]
    assert quarantine.read().collect() == [
        ("good", 3, f"2,soon{padding}", "bad_timestamp")
    ]
