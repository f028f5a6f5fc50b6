"""Tests that queries return the same results on code paths used only for large inputs."""

import pytest

from civistrata.operators.components import EDGES_PER_TASK_SETTING
from civistrata.operators.joins import broadcast_if_small
from civistrata.plans.layers import samples
from civistrata.plans.maintenance import upsert
from civistrata.plans.places import addresses, incidents, maps
from civistrata.plans.quality import export_checks, outliers, postal_codes, repairs
from civistrata.plans.service import closing_times
from tests.support import (
    assert_matches_sql,
    configured,
    get_physical_plan,
    disable_broadcast_joins,
)

JOIN_CASES = [
    (samples.stratified_dev_sample, samples.STRATIFIED_SAMPLE_SQL),
    (upsert.silver_upsert, upsert.UPDATED_SILVER_SQL),
    (incidents.incident_clusters, incidents.INCIDENTS_SQL),
    (export_checks.coerce_text_timestamps, export_checks.RECOVERED_DATES_SQL),
    (outliers.misplaced_requests, outliers.MISPLACED_SQL),
    (postal_codes.zip_code_repair, postal_codes.REPAIRED_CODES_SQL),
    (repairs.borough_fill_from_zip, repairs.FILLED_BOROUGHS_SQL),
    (
        closing_times.resolution_time_percentiles,
        closing_times.RESOLUTION_PERCENTILES_SQL,
    ),
]


@pytest.mark.parametrize(
    ("query", "sql"), JOIN_CASES, ids=[query.__name__ for query, _ in JOIN_CASES]
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, data_dir, query, sql
):
    with disable_broadcast_joins(spark):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(
    "query",
    [addresses.place_resolution, maps.hotspot_regions, incidents.incident_clusters],
)
def test_multi_pass_connected_components_match_default_results(spark, data_dir, query):
    expected = sorted(query(spark, data_dir).collect(), key=repr)
    with configured(spark, {EDGES_PER_TASK_SETTING: "10"}), disable_broadcast_joins(
        spark
    ):
        assert sorted(query(spark, data_dir).collect(), key=repr) == expected


def test_skew_join_splits_hot_key_when_too_large_to_broadcast(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    with disable_broadcast_joins(spark), configured(spark, skew_join_settings):
        joined_df = skewed_df.join(
            broadcast_if_small(skewed_df.groupBy("key").count()), "key"
        )
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)
