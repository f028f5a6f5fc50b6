"""Streams with late rows, copies in different batches and stops inside a batch. All rows are made up for the tests."""

import pytest
from pyspark.errors import StreamingQueryException

from civistrata.cli import main
from civistrata.plans.layers.gold import read_gold
from civistrata.sources.table import Table
from civistrata.streaming import backlog, closures, episodes, layers, updates, windows
from tests.support import (
    list_data_files,
    make_updates_df,
    make_request,
    make_requests_df,
    unreadable,
    update,
)


@pytest.fixture
def deliver(spark, lake, monkeypatch):
    """Run a job on a new batch. With ``fail_after``, fail right after that table's commit, then restart the job."""

    def run_batch(job, batch_df, fail_after=None):
        batch_df.coalesce(1).write.mode("append").parquet(lake.path("inbox"))
        stream_df = spark.readStream.schema(batch_df.schema).parquet(lake.path("inbox"))
        commit = Table._commit

        def commit_and_fail(table, *args, **options):
            commit(table, *args, **options)
            if table.path.endswith(fail_after):
                raise OSError("stopped")

        if fail_after:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(Table, "_commit", commit_and_fail)
                job(stream_df, lake).awaitTermination()
        job(stream_df, lake).awaitTermination()

    return run_batch


def read_sorted_rows(spark, lake, table_name, *columns):
    return sorted(
        Table(spark, lake.path(table_name)).read().selectExpr(*columns).collect()
    )


def test_route_updates_ingests_delayed_files_and_deduplicates_across_batches(
    spark, lake, deliver
):
    on_time = update(1, "a")
    late = update(2, "a", received_at="2025-03-01")
    deliver(
        updates.route_updates,
        make_updates_df(spark, [on_time, on_time, late]),
        fail_after="updates_on_time",
    )
    with unreadable(lake.path("updates_late")):
        deliver(
            updates.route_updates,
            make_updates_df(
                spark, [on_time, update(3, None, received_at="2024-06-01")]
            ),
        )
    assert read_sorted_rows(spark, lake, "updates_on_time", "update_id") == [(1,), (3,)]
    assert read_sorted_rows(spark, lake, "updates_late", "update_id") == [(2,)]


def test_state_log_applies_batch_without_reading_history(spark, lake, deliver):
    first_batch_df = make_updates_df(
        spark, [update(5, "a", change_type="delete"), update(6, "b")]
    )
    deliver(
        updates.keep_states_current, first_batch_df, fail_after=updates.STATES_TABLE
    )
    with unreadable(lake.path(updates.STATES_TABLE)):
        deliver(
            updates.keep_states_current,
            make_updates_df(spark, [update(4, "a"), update(6, "b"), update(7, "b")]),
        )
    states_df = (
        updates.get_request_state_log(spark, lake)
        .current()
        .select("unique_key", "update_id", "deleted")
    )
    assert sorted(states_df.collect()) == [("a", 5, True), ("b", 7, False)]


def test_duplicate_batch_does_not_rewrite_silver_partitions(spark, lake, deliver):
    batch_df = make_requests_df(
        spark, [make_request("a"), make_request("b", "2024-02-01")]
    )
    deliver(layers.keep_silver_current, batch_df, fail_after="silver")
    files = list_data_files(lake.silver)
    deliver(layers.keep_silver_current, batch_df)
    assert list_data_files(lake.silver) == files
    deliver(
        layers.keep_silver_current,
        make_requests_df(spark, [make_request("a", "2024-03-01")]),
    )
    assert read_sorted_rows(spark, lake, "silver", "unique_key", "month") == [
        ("a", 3),
        ("b", 2),
    ]


def test_failure_between_gold_commits_does_not_double_count(spark, lake, deliver):
    deliver(
        layers.keep_gold_current,
        make_requests_df(spark, [make_request("a"), make_request("b")]),
        fail_after="counted_requests",
    )
    updated_df = make_requests_df(
        spark, [make_request("a", "2024-02-01"), make_request("b")]
    )
    deliver(layers.keep_gold_current, updated_df, fail_after="top_complaints")
    counts = (
        read_gold(spark, lake.gold).select("gold_table", "month", "count").collect()
    )
    assert sorted(counts) == [
        (name, month, 1)
        for name in ("by_borough", "top_complaints")
        for month in (1, 2)
    ]


def test_window_counts_read_only_affected_partitions(spark, lake, deliver):
    deliver(
        windows.keep_window_counts,
        make_requests_df(
            spark, [make_request("a", "2024-01-15"), make_request("b", "2024-06-15")]
        ),
    )
    with unreadable(lake.path(f"{windows.WINDOWS_TABLE}/year=2024/month=1")):
        june_df = make_requests_df(
            spark, [make_request(key, "2024-06-15") for key in "bc"]
        )
        deliver(windows.keep_window_counts, june_df, fail_after=windows.WINDOWS_TABLE)
    assert (
        read_sorted_rows(spark, lake, windows.WINDOWS_TABLE, "month", "requests")
        == [(1, 1)] * 4 + [(6, 2)] * 4
    )


def test_late_report_merges_episodes_across_months_and_prunes_older_partitions(
    spark, lake, deliver
):
    days = ("2024-01-15", "2024-05-31", "2024-06-02")
    deliver(
        episodes.keep_episodes,
        make_requests_df(spark, [make_request(day, day, bbl="1") for day in days]),
    )
    with unreadable(lake.path(f"{episodes.EPISODES_TABLE}/year=2024/month=1")):
        late_df = make_requests_df(
            spark,
            [make_request(day, day, bbl="1") for day in ("2024-06-01", "2024-06-02")],
        )
        deliver(episodes.keep_episodes, late_df, fail_after=episodes.EPISODES_TABLE)
    actual = read_sorted_rows(
        spark,
        lake,
        episodes.EPISODES_TABLE,
        "day(first_created)",
        "day(last_created)",
        "reports",
    )
    assert actual == [(15, 15, 1), (31, 2, 3)]


def test_closure_matching_spans_months_and_prunes_unaffected_partitions(
    spark, lake, deliver
):
    def make_event(update_id, key, status, day):
        return update(update_id, key, status=status, changed_at=f"2025-{day}")

    first_batch = [
        make_event(1, "a", "Open", "01-05"),
        make_event(2, "a", "Open", "05-30"),
        make_event(9, "b", "Closed", "07-02"),
    ]
    deliver(
        closures.keep_closure_matches,
        make_updates_df(spark, first_batch),
        fail_after=closures.EVENTS_TABLE,
    )
    january_paths = [
        lake.path(f"{name}/year=2025/month=1")
        for name in (closures.EVENTS_TABLE, closures.MATCHES_TABLE)
    ]
    with unreadable(january_paths[0]), unreadable(january_paths[1]):
        june_batch = [
            make_event(3, "a", "Closed", "06-02"),
            make_event(8, "b", "Open", "06-29"),
        ]
        deliver(closures.keep_closure_matches, make_updates_df(spark, june_batch))
    assert read_sorted_rows(
        spark, lake, closures.MATCHES_TABLE, "update_id", "overdue"
    ) == [(1, True), (2, False), (8, False)]


def test_backlog_tracks_closures_reopenings_reassignments_and_deletes(
    spark, lake, deliver, tmp_path
):
    cli_args = [
        "follow",
        "backlog",
        lake.path("inbox"),
        "--root",
        str(tmp_path),
        "--strict",
    ]
    assert main(cli_args) == 1
    first_batch = [
        update(1, "closes"),
        update(2, "moves", agency="A"),
        update(3, "goes"),
        update(4, "stays", agency="A"),
    ]
    first_batch += [
        update(6, "reopens", closed_date="2024-02-01"),
        update(7, "done", closed_date="2024-02-01"),
    ]
    deliver(
        backlog.keep_open_requests,
        make_updates_df(spark, first_batch),
        fail_after=backlog.OPEN_REQUESTS_TABLE,
    )

    second_batch = [
        update(8, "closes", closed_date="2024-02-01"),
        update(9, "moves", "2024-12-30", agency="B"),
        first_batch[3],
    ]
    second_batch += [
        update(10, "goes", change_type="delete"),
        update(11, "reopens", agency="A"),
        update(5, "done"),
    ]
    make_updates_df(spark, second_batch).write.mode("append").parquet(
        lake.path("inbox")
    )
    assert main(cli_args) == 0
    assert read_sorted_rows(spark, lake, backlog.OPEN_REQUESTS_TABLE, "unique_key") == [
        ("moves",),
        ("reopens",),
        ("stays",),
    ]
    backlog_df = backlog.get_current_backlog(spark, lake).select(
        "agency", "age_band", "open_requests"
    )
    assert sorted(backlog_df.collect()) == [("A", "365+", 2), ("B", "0-6", 1)]
