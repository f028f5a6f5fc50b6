"""Service reports and the star, against results worked out by hand. All rows are made up for the tests."""

from datetime import datetime

import pytest

from civistrata.plans.layers import star
from civistrata.plans.places.concentration import measure_concentration
from civistrata.plans.quality.drift import measure_drift
from civistrata.plans.service.fairness import compare_wait_times
from civistrata.plans.service.progress import (
    count_reopenings,
    count_transitions,
    find_bulk_closures,
    trace_handovers,
)
from civistrata.plans.service.workload import aging
from tests.support import (
    assert_matches_sql,
    make_updates_df,
    make_request,
    make_requests_df,
    update,
)


def make_update_history(key, column, *changes):
    """Build change feed rows for one request from (update_id, value, hour) tuples."""
    return [
        update(
            update_id, key, changed_at=f"2025-01-01 {hour:02d}:00", **{column: value}
        )
        for update_id, value, hour in changes
    ]


def test_aging_buckets_use_whole_day_boundaries(spark):
    rows = [
        make_request("six days", "2024-12-25 00:00:01", due_date="2025-01-01"),
        make_request(
            "seven days", "2024-12-25", due_date="2024-12-31", closed_date="2025-01-01"
        ),
        make_request("a year", "2024-01-02"),
        make_request("older", "2020-01-01"),
        make_request("closed", closed_date="2024-12-31"),
        make_request("undated", None),
    ]
    assert sorted(aging(make_requests_df(spark, rows)).drop("agency").collect()) == [
        ("0-6", 1, 0, datetime(2024, 12, 25, 0, 0, 1), 0.25),
        ("365+", 2, 0, datetime(2020, 1, 1), 0.5),
        ("7-29", 1, 1, datetime(2024, 12, 25), 0.25),
    ]


def test_board_wait_times_are_adjusted_for_complaint_type_mix(spark):
    wait_times = [
        ("A", "Noise", 6),
        ("A", "Heat", 2),
        (None, "Noise", 0),
        ("B", "Water", 0),
    ]
    rows = [
        make_request(
            "k",
            closed_date=f"2024-01-01 {hours:02d}:00",
            community_board=board,
            complaint_type=complaint_type,
        )
        for board, complaint_type, hours in wait_times
    ]
    boards_df = spark.createDataFrame(
        [(name, "EAST") for name in "ABC"], ["community_board", "borough"]
    )
    assert sorted(
        compare_wait_times(make_requests_df(spark, rows), boards_df)
        .drop("borough")
        .collect()
    ) == [
        ("A", 2, 4.0, 2.5, 1.6),
        ("B", 1, 0.0, 0.0, None),
        ("C", 0, None, None, None),
    ]


def test_transition_durations_are_measured_between_status_changes(spark):
    rows = make_update_history(
        "a",
        "status",
        (1, "Open", 0),
        (2, "OPEN", 1),
        (3, None, 2),
        (4, "Closed", 5),
        (5, "open", 4),
    )
    rows += make_update_history("b", "status", (6, "Open", 0), (7, "Closed", 1))
    rows += make_update_history("c", "status", (8, "Open", 0), (9, "Lost", 3))
    assert sorted(
        count_transitions(make_updates_df(spark, rows[::-1] + rows)).collect()
    ) == [
        ("closed", "open", 1, 1.0, -1.0, -1.0, -1.0),
        ("open", "closed", 2, 2 / 3, 3.0, 1.0, 5.0),
        ("open", "lost", 1, 1 / 3, 3.0, 3.0, 3.0),
    ]


def test_handovers_count_returns_to_previous_agency(spark):
    rows = make_update_history(
        "a",
        "agency",
        (1, "X", 1),
        (2, "X", 2),
        (3, "Y", 3),
        (4, None, 4),
        (5, "X", 7),
        (6, "X", 9),
    )
    rows += [
        *make_update_history("b", "agency", (7, "X", 0)),
        update(8, "b", agency="Y", change_type="delete"),
    ]
    assert trace_handovers(make_updates_df(spark, rows * 2)).collect() == [
        ("a", "X", "X", "X > Y > X", 2, 1, 6.0)
    ]


def test_reopening_is_attributed_to_closing_agency(spark):
    rows = make_update_history(
        "a",
        "status",
        (1, "Open", 0),
        (2, "Closed", 1),
        (3, "CLOSED", 2),
        (4, "Open", 6),
        (5, "closed", 9),
    )
    rows = [row | {"agency": agency} for row, agency in zip(rows, "ZXZYY")]
    reopenings_df = count_reopenings(make_updates_df(spark, rows), soon_hours=4)
    assert sorted(reopenings_df.collect()) == [
        ("X", 1, 1, 0, 5.0),
        ("Y", 1, 0, 0, None),
    ]


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    agencies_by_month = {
        "2023-01": "AB",
        "2024-01": "BAAB",
        "2023-02": "AB",
        "2024-02": [None],
        "2024-03": "A",
    }
    rows = [
        make_request("k", f"{month}-01", agency=agency)
        for month, agencies in agencies_by_month.items()
        for agency in agencies
    ]
    drift_df = measure_drift(make_requests_df(spark, rows), ["agency"]).drop(
        "column_name"
    )
    assert sorted(drift_df.collect()) == [
        ("2024-01", 4, 0.0, "A", 0.0),
        ("2024-02", 1, 1.0, None, 1.0),
    ]


def test_concentration_with_one_dominant_lot(spark):
    silver_df = spark.createDataFrame(
        [("EAST", 2024, lot) for lot in [*"abcddddd", None]], ["borough", "year", "bbl"]
    )
    assert measure_concentration(silver_df, top_percent=26).collect() == [
        ("EAST", 2024, 4, 8, 0.375, 0.75)
    ]


def test_bulk_closure_session_spans_midnight_and_ends_at_gap(spark):
    closed_dates = {
        "a": "2024-01-02 23:59:55",
        "b": "2024-01-03",
        "c": "2024-01-03 00:00:05",
        "d": "2024-01-03 00:00:10.001",
    }
    rows = [
        update(update_id, key, closed_date=timestamp)
        for update_id, (key, timestamp) in enumerate(closed_dates.items())
    ]
    rows += [
        update(7, "a", "2020-01-01", closed_date=closed_dates["a"]),
        update(8, "e", "2024-02-01", closed_date=closed_dates["b"]),
    ]
    expected = (
        None,
        datetime.fromisoformat(closed_dates["a"]),
        datetime.fromisoformat(closed_dates["c"]),
        3,
        pytest.approx(2),
    )
    assert find_bulk_closures(
        make_updates_df(spark, rows), min_requests=2
    ).collect() == [expected]


def test_star_schema_matches_silver_with_one_surrogate_key_per_natural_key(
    spark, data_dir
):
    facts_df = star.gold_star_schema(spark, data_dir)
    assert_matches_sql(
        facts_df.drop(*(f"{name}_id" for name in star.DIMENSIONS)),
        data_dir,
        star.STAR_VALUES_SQL,
    )
    rows = facts_df.collect()
    for name, columns in star.DIMENSIONS.items():
        surrogate_keys, natural_keys = zip(
            *{
                (row[f"{name}_id"], tuple(row[column] for column in columns))
                for row in rows
            }
        )
        assert (
            len(surrogate_keys)
            == len(set(surrogate_keys) - {None})
            == len(set(natural_keys))
        )


def test_surrogate_keys_are_stable_across_loads(spark, lake):
    initial_rows = [make_request("a", agency="Z"), make_request("b")]
    snapshots = []
    for rows in (
        initial_rows,
        [*initial_rows, make_request("c", agency="A")],
        [*initial_rows, make_request("c", agency="A")],
    ):
        star.load_star(make_requests_df(spark, rows).coalesce(1), lake.gold)
        snapshots.append(sorted(star.read_star(spark, lake.gold).collect()))
    assert snapshots[0] == snapshots[1][:2] and snapshots[1] == snapshots[2]
    assert [row.agency_id for row in snapshots[2]] == [2, 1, 3]
