"""Jobs on large tables shuffle whole requests only where they must. All rows are made up for the tests."""

from pathlib import Path

import pytest

from civistrata.functions.times import with_period
from civistrata.operators.sieve import SHUFFLE_LIMIT_SETTING, split_by_bloom_filter
from civistrata.plans.layers import silver
from civistrata.plans.maintenance import upsert, versions
from civistrata.plans.maintenance.compaction import compact
from civistrata.schema import KEY_COLUMN, PERIOD_COLUMNS
from civistrata.sources.datasets import read_dataset
from civistrata.sources.table import Table
from civistrata.streaming.layers import stream_silver_dedup
from tests.support import (
    assert_matches_sql,
    configured,
    list_data_files,
    make_updates_df,
    make_request,
    make_requests_df,
    save_dataset,
    update,
    disable_broadcast_joins,
)

REQUEST_COUNT = 2000
SHUFFLED_ROW_LIMIT = REQUEST_COUNT // 4


def count_shuffled_full_rows(df):
    """Execute ``df`` and count the full request rows written by its shuffle exchanges."""

    def count_in_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        is_full_row_shuffle = (
            node.nodeName() == "Exchange"
            and "resolution_description" in node.schema().json()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_full_row_shuffle
            else 0
        )
        children = node.children()
        return records_written + sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return count_in_subtree(execution.executedPlan())


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write source datasets with a few duplicates, multi-version requests, null keys, null dates and updates."""
    rows = [
        make_request(str(n), f"2024-0{n % 3 + 1}-{n % 28 + 1:02d}", borough="EAST")
        for n in range(REQUEST_COUNT)
    ]
    rows += rows[:5] + [row | {"status": "Closed"} for row in rows[5:10]]
    rows += [
        make_request(str(n), "2023-12-01", resolution_action_updated_date="2024-06-01")
        for n in range(10, 16)
    ]
    rows += [make_request(str(n), "2023-11-01") for n in range(16, 22)]
    rows += [
        make_request("22", "2024-09-01", complaint_type=None),
        make_request("undated", None),
    ]
    rows += [make_request(None), make_request(None), make_request(None, "2024-03-30")]
    updates = [
        update(n, str(n), "2024-02-01", received_at=f"2025-0{n // 4 + 1}-10")
        for n in range(12)
    ]
    updates += [
        update(20, "30", change_type="delete"),
        update(19, "30", received_at="2025-03-01"),
    ]
    updates += [
        update(21, "new"),
        update(22, None),
        update(23, "undated"),
        update(24, "unknown", change_type="delete"),
    ]
    source_dir = tmp_path_factory.mktemp("source")
    save_dataset(make_requests_df(spark, rows), source_dir, "service_requests")
    save_dataset(make_updates_df(spark, updates), source_dir, "request_updates")
    return str(source_dir)


@pytest.fixture
def large(spark):
    """Force the large-table code paths by setting the shuffle limit to zero and disabling broadcast joins."""
    with configured(spark, {SHUFFLE_LIMIT_SETTING: "0"}), disable_broadcast_joins(
        spark
    ):
        yield


@pytest.fixture
def shuffled(spark, large, monkeypatch):
    """Record the number of full request rows shuffled for each table write and checkpoint."""
    counts, dataframe_cls = [], type(spark.range(0))
    commit = Table._commit
    checkpoint = dataframe_cls.checkpoint

    def record_count(df):
        counts.append(count_shuffled_full_rows(df))
        return df

    monkeypatch.setattr(
        Table,
        "_commit",
        lambda table, old, df, *a, **k: commit(table, old, record_count(df), *a, **k),
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: checkpoint(record_count(df))
    )
    return counts


@pytest.fixture
def sorted_writes(spark, large, monkeypatch, tmp_path):
    """Record whether Spark plans a sort for each month-partitioned write, given 1 GB of heap per task."""
    sort_flags = []
    commit = Table._commit
    target = str(tmp_path / "target")
    spark.sql("SELECT '' AS unique_key, 1 AS year, 1 AS month").write.parquet(
        target, partitionBy=list(PERIOD_COLUMNS)
    )
    spark.read.parquet(target).createOrReplaceTempView("by_month")

    def explain_and_commit(table, old, df, *args, **options):
        if old.partition_by:
            [(plan,)] = spark.sql(
                "EXPLAIN INSERT INTO by_month TABLE {rows}",
                rows=df.select(KEY_COLUMN, *PERIOD_COLUMNS),
            ).collect()
            assert "WriteFiles" in plan
            sort_flags.append("Sort [year" in plan)
        commit(table, old, df, *args, **options)

    monkeypatch.setattr(Table, "_commit", explain_and_commit)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    yield sort_flags
    spark.catalog.dropTempView("by_month")


def test_overloaded_bloom_filter_preserves_rows_without_false_negatives(spark, large):
    df = spark.range(60_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 3 = 0").selectExpr("int(key) AS key")
    candidates, unmatched = (
        [key or 0 for (key,) in part.collect()]
        for part in split_by_bloom_filter(df, keys_df)
    )
    assert sorted(candidates + unmatched) == list(range(60_000))
    assert unmatched and all(key % 3 for key in unmatched)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_silver_build_shuffles_only_requests_with_multiple_versions(
    spark, source, lake, shuffled, file_format
):
    Table(spark, lake.bronze, file_format).overwrite(
        read_dataset(spark, source, "service_requests")
    )
    silver.build_silver(spark, lake.bronze, lake.silver, file_format)
    assert_matches_sql(
        spark.read.load(lake.silver, file_format), source, silver.SILVER_SQL
    )
    assert 0 < sum(shuffled) < SHUFFLED_ROW_LIMIT


def test_small_silver_build_writes_one_file_per_partition(spark, source, lake):
    Table(spark, lake.bronze).overwrite(
        read_dataset(spark, source, "service_requests").repartition(4)
    )
    silver.build_silver(spark, lake.bronze, lake.silver)
    assert len(list_data_files(lake.silver)) == len(
        Table(spark, lake.silver).version().since
    )


@pytest.mark.parametrize(("rows_per_file", "files"), [(100, 1), (50, 2)])
def test_compaction_uses_one_task_per_output_file(spark, lake, rows_per_file, files):
    df = spark.range(1300, numPartitions=4).selectExpr(
        "string(id) AS unique_key",
        "int(nullif(id % 13, 0)) AS month",
        "if(id % 13 = 0, NULL, 2024) AS year",
    )
    table = Table(spark, lake.silver)
    table.overwrite(df, PERIOD_COLUMNS, balance=False)
    assert (
        compact(table, rows_per_file).drop(*PERIOD_COLUMNS).collect()
        == [(100, 4, files)] * 13
    )
    assert set(table.read().collect()) == set(df.collect())
    task_ids = {Path(name).name.split("-")[1] for name in list_data_files(table.path)}
    assert len(task_ids) == 13 * files


def test_version_diff_shuffles_each_version_once(spark, source, shuffled):
    diff_df = versions.silver_version_diff(spark, source)
    assert_matches_sql(diff_df, source, versions.VERSION_DIFF_SQL)
    assert (
        sum(shuffled) + count_shuffled_full_rows(diff_df)
        < 2 * REQUEST_COUNT + SHUFFLED_ROW_LIMIT
    )


def test_snapshots_shuffle_only_changes_and_preserve_earlier_versions(
    spark, source, shuffled
):
    assert_matches_sql(
        versions.gold_as_of_versions(spark, source),
        source,
        versions.BOROUGH_COUNTS_AS_OF_SQL,
    )
    assert 0 < sum(shuffled) < SHUFFLED_ROW_LIMIT


def test_streaming_dedup_shuffles_single_version_requests_once(spark, source, shuffled):
    assert_matches_sql(stream_silver_dedup(spark, source), source, silver.SILVER_SQL)
    assert 0 < sum(shuffled) < REQUEST_COUNT + SHUFFLED_ROW_LIMIT


def test_two_upsert_batches_shuffle_only_changes(spark, source, shuffled):
    assert_matches_sql(
        upsert.silver_upsert(spark, source), source, upsert.UPDATED_SILVER_SQL
    )
    assert 0 < sum(shuffled) < SHUFFLED_ROW_LIMIT


def test_dedup_latest_shuffles_only_duplicate_keys(spark, source, large):
    latest_df = silver.dedup_latest(spark, source)
    assert_matches_sql(latest_df, source, silver.LATEST_VERSIONS_SQL)
    assert 0 < count_shuffled_full_rows(latest_df) < SHUFFLED_ROW_LIMIT


def test_deduplicates_null_key_rows_with_signed_zero_nan_and_null_values(spark, large):
    rows = [
        make_request(None, latitude=value)
        for value in (0.0, -0.0, float("nan"), float("nan"), None, None, 1.0)
    ]
    assert sorted(
        row.source_rows
        for row in silver.latest_versions(make_requests_df(spark, rows)).collect()
    ) == [1, 2, 2, 2]


def test_version_diff_writes_without_sorting_and_shuffles_only_changed_requests(
    spark, source, sorted_writes
):
    diff_df = versions.silver_version_diff(spark, source)
    assert 0 < count_shuffled_full_rows(diff_df) < SHUFFLED_ROW_LIMIT
    assert sorted_writes == [False, False]


def test_large_version_diff_detects_shifted_nulls_and_small_changes(spark, lake, large):
    pairs = [
        (
            make_request("moved", cross_street_1="A"),
            make_request("moved", cross_street_2="A"),
        ),
        (
            make_request("split", city="AB", landmark="C"),
            make_request("split", city="A", landmark="BC"),
        ),
        (make_request("later"), make_request("later", "2024-01-01 00:00:00.000001")),
        (make_request(None), make_request(None, status="")),
        (make_request("zero", latitude=0.0), make_request("zero", latitude=-0.0)),
        (
            make_request("nan", latitude=float("nan")),
            make_request("nan", latitude=float("nan")),
        ),
        (make_request("old"), make_request("new")),
    ]
    table = Table(spark, lake.silver)
    for rows in zip(*pairs):
        table.overwrite(
            with_period(make_requests_df(spark, list(rows))), PERIOD_COLUMNS
        )
    assert sorted(
        versions.diff_versions(table, 1, 2).collect(),
        key=lambda row: row[KEY_COLUMN] or "",
    ) == [
        (None, "changed", "status"),
        ("later", "changed", "created_date"),
        ("moved", "changed", "cross_street_1,cross_street_2"),
        ("new", "added", None),
        ("old", "removed", None),
        ("split", "changed", "city,landmark"),
    ]


def test_snapshots_write_without_sorting(spark, source, sorted_writes):
    assert_matches_sql(
        versions.gold_as_of_versions(spark, source),
        source,
        versions.BOROUGH_COUNTS_AS_OF_SQL,
    )
    assert sorted_writes == [False] * (1 + len(versions.SNAPSHOT_DATES))


def test_two_upsert_batches_write_without_sorting(spark, source, sorted_writes):
    assert_matches_sql(
        upsert.silver_upsert(spark, source), source, upsert.UPDATED_SILVER_SQL
    )
    assert sorted_writes == [False] * 3


def test_upsert_preserves_rows_when_partitions_exceed_concurrent_writer_limit(
    spark, source, large
):
    with configured(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        assert_matches_sql(
            upsert.silver_upsert(spark, source), source, upsert.UPDATED_SILVER_SQL
        )
