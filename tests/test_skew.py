"""The paths that only hot groups take, against brute force. All rows are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest

from civistrata.operators.components import with_component
from civistrata.operators.followers import find_first_following_events
from civistrata.operators.running import build_ordered_groups, sum_before
from civistrata.plans.layers.silver import to_silver
from civistrata.plans.places import incidents
from civistrata.plans.places.addresses import resolve_places
from tests.support import assert_matches_sql, make_requests_df, save_dataset


def test_running_sums_continue_across_slices(spark):
    rows = [
        (["hot", "hot", None, f"rare {position % 7}"][position % 4], position)
        for position in range(300)
    ]
    groups = build_ordered_groups(
        spark.createDataFrame(rows, "key string, place int"),
        ["key"],
        ["place"],
        slices=6,
    )
    expected = {
        (key, position, sum(p for k, p in rows[:position] if k == key))
        for key, position in rows
    }
    assert (
        set(groups.with_preceding(total=sum_before("place")).rows.collect()) == expected
    )


def test_connected_components_merge_long_chains_over_multiple_passes(spark):
    edges_df = spark.range(299).filter("id <> 149").selectExpr("id", "id + 1")
    labels = dict(
        with_component(spark.range(301), "id", edges_df, edges_per_task=60).collect()
    )
    assert (
        len({(node // 150, label) for node, label in labels.items()})
        == len(set(labels.values()))
        == 3
    )


def test_finds_first_following_events_in_skewed_time_buckets(spark):
    rng = random.Random(1)
    events = [
        (
            "hot" if event_id % 3 else str(event_id % 20),
            event_id,
            rng.randrange(-50, 50),
        )
        for event_id in range(300)
    ]
    starts, ends = events[::2], events[1::2]
    expected = {}
    for key, event_id, time in starts:
        if following_times := [
            t for k, n, t in ends if k == key and n > event_id and 0 <= t - time <= 20
        ]:
            expected[event_id] = following_times[0]
    event_dfs = (
        spark.createDataFrame(rows, "key string, id long, time long")
        for rows in (starts, ends)
    )
    assert (
        dict(find_first_following_events(*event_dfs, span=20, crowd=3).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (incidents.earlier_reports, incidents.EARLIER_REPORTS_SQL),
        (incidents.group_incidents, incidents.INCIDENTS_SQL),
    ],
    ids=["earlier reports", "incidents"],
)
def test_incident_jobs_match_sql_with_skewed_locations(spark, tmp_path, job, sql):
    rng = random.Random(2)
    rows = [
        {
            "unique_key": str(index),
            "complaint_type": "Noise",
            "created_date": datetime(2024, 1, 1)
            + timedelta(minutes=30 * rng.randrange(80)),
            "latitude": (
                43.0 + index % 2 * rng.uniform(-0.002, 0.002) if index else None
            ),
            "longitude": 9.0 + index % 2 * rng.uniform(-0.002, 0.002),
        }
        for index in range(240)
    ]
    bronze_df = make_requests_df(spark, rows)
    save_dataset(bronze_df, tmp_path, "service_requests")
    assert_matches_sql(job(to_silver(bronze_df), crowd=4), tmp_path, sql)


def test_resolve_places_links_lots_transitively_by_address(spark):
    links = [
        ("1", "A  St"),
        ("2", " a st"),
        ("2", "B"),
        ("3", "b"),
        ("4", ""),
        ("5", " "),
        ("5", None),
        (None, "B"),
    ]
    places_df = resolve_places(
        make_requests_df(
            spark, [{"bbl": lot, "incident_address": address} for lot, address in links]
        )
    )
    assert sorted(places_df.collect()) == [
        *((lot, "1", 3, 2) for lot in "123"),
        ("4", "4", 1, 0),
        ("5", "5", 1, 0),
    ]
