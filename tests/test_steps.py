"""Tests for job behavior beyond result rows: file I/O, sort order and physical plans."""

import logging
import re

from civistrata.operators.ranking import first_rows
from civistrata.plans.layers.gold import build_gold, gold_table, monthly_counts
from civistrata.plans.layers.samples import write_stratified_sample
from civistrata.plans.layers.silver import build_silver, read_months, to_silver
from civistrata.plans.quality.reconciliation import reconcile
from civistrata.plans.quality.validation import validate
from civistrata.plans.reports.dashboard import (
    top_category_series,
    read_chart,
    top_three_known_boroughs_monthly,
)
from civistrata.plans.reports.rankings import top_complaints_sorted
from civistrata.schema import PERIOD_COLUMNS, REQUEST_COLUMNS
from civistrata.sources.datasets import read_dataset
from civistrata.sources.sample_csv import read_sample
from civistrata.sources.table import Table
from tests.support import get_physical_plan, make_request, make_requests_df, unreadable


def build_silver_table(spark, lake):
    # Synthetic data: one request in each of three months.
    Table(spark, lake.bronze).overwrite(
        make_requests_df(
            spark, [make_request(str(n), f"2024-0{n}-01") for n in (1, 2, 3)]
        )
    )
    build_silver(spark, lake.bronze, lake.silver)
    return Table(spark, lake.silver)


def test_read_months_prunes_partitions(spark, lake):
    build_silver_table(spark, lake)
    with unreadable(f"{lake.silver}/year=2024/month=3"):
        period_df = read_months(spark, lake.silver, (2023, 11), (2024, 2))
        assert sorted(row.unique_key for row in period_df.collect()) == ["1", "2"]
    assert re.search(r"PartitionFilters: \[[^\]]*year", get_physical_plan(period_df))


def test_gold_prunes_columns_and_limits_top_categories_before_shuffle(spark, lake):
    counts_df = monthly_counts(build_silver_table(spark, lake).read(), "borough")
    assert "ReadSchema: struct<borough:string>" in get_physical_plan(counts_df)
    plan = get_physical_plan(top_category_series(counts_df, "borough"))
    assert re.search("WindowGroupLimit.*Partial", plan) and "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(complaint_type)]" in get_physical_plan(
        to_silver(Table(spark, lake.bronze).read(), [])
    )


def test_first_rows_pushes_down_key_upper_bound(spark, data_dir):
    sample_df = first_rows(
        read_dataset(spark, data_dir, "service_requests"), REQUEST_COLUMNS, 1000
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*LessThanOrEqual\(unique_key",
        get_physical_plan(sample_df),
    )


def test_first_rows_handles_ties_and_null_keys_in_one_and_two_stage_merges(spark):
    sorted_rows = [
        ("a", 5),
        *(("b", value) for value in range(9)),
        (None, 1),
        (None, 2),
    ]
    df = spark.createDataFrame(sorted_rows[::-1], "key string, value int").repartition(
        5
    )
    for limit, merge_width in ((3, 256), (3, 2), (11, 2), (20, 256), (0, 256)):
        assert (
            first_rows(df, df.columns, limit, merge_width).collect()
            == sorted_rows[:limit]
        )


def test_sorted_reports_return_rows_in_order(spark, data_dir):
    rows = top_complaints_sorted(spark, data_dir).collect()
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert [row["count"] for row in rows] == sorted(
        (row["count"] for row in rows), reverse=True
    )
    series = top_three_known_boroughs_monthly(spark, data_dir).collect()
    assert series == sorted(series)


def test_missing_or_empty_gold_table_is_logged_and_returns_empty_chart(
    spark, lake, caplog
):
    gold_table(spark, lake.gold, "by_borough").overwrite(
        monthly_counts(to_silver(make_requests_df(spark, [])), "borough")
    )
    with caplog.at_level(logging.WARNING):
        assert [
            read_chart(spark, lake.gold, name).collect()
            for name in ("top_complaints", "by_borough")
        ] == [[], []]
    assert re.search(
        "(?s)top_complaints does not exist.*by_borough has no data", caplog.text
    )


def test_reconciliation_flags_month_with_missing_row(spark, lake):
    silver = build_silver_table(spark, lake)
    build_gold(spark, lake.silver, lake.gold)
    silver.overwrite(silver.read().filter("month <> 2"), PERIOD_COLUMNS)
    assert dict(reconcile(spark, lake).select("month", "balanced").collect()) == {
        1: True,
        2: False,
        3: True,
    }


def test_validation_writes_valid_and_rejected_rows_separately(spark, lake):
    rows = [
        make_request("good", borough="EAST"),
        make_request("bad", borough="EAST", incident_zip="1"),
    ]
    validated = Table(spark, lake.path("validated"))
    rejects = Table(spark, lake.path("rejects"))
    validate(
        make_requests_df(spark, rows),
        spark.createDataFrame([("EAST",)], ["borough"]),
        validated,
        rejects,
    )
    assert validated.read().collect() == make_requests_df(spark, rows[:1]).collect()
    assert rejects.read().select("unique_key", "rules").collect() == [
        ("bad", ["bad_zip"])
    ]


def test_stratified_sample_is_written_as_csv(spark, lake, data_dir):
    sample_df = write_stratified_sample(
        read_dataset(spark, data_dir, "service_requests"), lake.path("sample")
    )
    columns = ("unique_key", "created_date", "latitude")
    written_rows = read_sample(spark, lake.path("sample")).select(*columns).collect()
    assert written_rows and sorted(written_rows, key=repr) == sorted(
        sample_df.select(*columns).collect(), key=repr
    )
