"""Tests for sketches against exact results, and for models against held-out data or data with a known structure."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, expr, when

from civistrata.plans.layers.gold import compute_gold
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.plans.models import forecast, intake, street_clusters, type_imputation
from civistrata.plans.places.depots import place_depots
from civistrata.plans.reports import sketches
from civistrata.plans.service import closing_times
from civistrata.session import checkpoint_to_shared_dir
from tests.support import make_request, make_requests_df, run_sql


def test_approx_distinct_addresses_within_tolerance_per_month_year_and_overall(
    spark, data_dir
):
    sql = """SELECT complaint_type, period, count(DISTINCT incident_address) FROM (
                 SELECT *, unnest([strftime(created_date, '%Y-%m'), strftime(created_date, '%Y'), 'all']) AS period
                 FROM service_requests
                 WHERE complaint_type IS NOT NULL AND created_date IS NOT NULL AND incident_address IS NOT NULL)
             GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in run_sql(data_dir, sql).fetchall()}
    estimates = {
        row[:2]: row[2]
        for row in sketches.approx_distinct_addresses(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[group] - count) <= max(2, 0.05 * count)
        for group, count in exact.items()
    )


def test_finds_all_heavy_hitter_lots(spark, large_data_dir):
    sql = (
        "SELECT bbl, count(*) FROM service_requests WHERE bbl IS NOT NULL GROUP BY ALL"
    )
    exact = dict(run_sql(large_data_dir, sql).fetchall())
    error_bound = sum(exact.values()) / 1000
    estimates = dict(
        sketches.approx_heavy_lots(spark, large_data_dir).drop("total_rows").collect()
    )
    assert {
        lot for lot, count in exact.items() if count >= 2 * error_bound
    } <= estimates.keys()
    assert all(
        exact[lot] >= error_bound >= abs(count - exact[lot])
        for lot, count in estimates.items()
    )


def test_null_lots_produce_no_heavy_hitters(spark):
    assert (
        sketches.find_heavy_hitter_lots(
            make_requests_df(spark, [make_request("made up for the test")])
        ).collect()
        == []
    )


def test_approx_quantiles_within_rank_error_bound(spark, data_dir):
    sql = f"SELECT borough, year, list(hours ORDER BY hours) FROM ({closing_times.RESOLUTION_HOURS_SQL}) GROUP BY ALL"
    exact = {
        (borough, year): hours
        for borough, year, hours in run_sql(data_dir, sql).fetchall()
    }
    for (
        borough,
        year,
        percentile,
        size,
        hours,
    ) in closing_times.approx_resolution_quantiles(spark, data_dir).collect():
        low = math.floor((percentile - 0.5) * size / 100)
        high = math.ceil((percentile + 0.5) * size / 100)
        assert (
            exact[borough, year][max(low, 1) - 1] - 1e-9
            <= hours
            <= exact[borough, year][min(high, size) - 1] + 1e-9
        )


@pytest.fixture(scope="module")
def truth(large_data_dir):
    """Compute the reference silver table in DuckDB and split it by date into training and holdout sets."""
    silver_pdf = run_sql(large_data_dir, SILVER_SQL).df()
    silver_pdf["hours"] = (
        silver_pdf.closed_date - silver_pdf.created_date
    ).dt.total_seconds() / 3600
    is_training = silver_pdf.created_date < "2024-01-01"
    return silver_pdf[is_training], silver_pdf[~is_training]


def collect_by_key(df, column):
    return dict(df.select("unique_key", column).collect())


def test_resolution_time_model_beats_agency_median_baseline(
    spark, large_data_dir, truth
):
    training, holdout = (split[split.hours >= 0] for split in truth)
    predicted = holdout.unique_key.map(
        collect_by_key(
            intake.resolution_time_model(spark, large_data_dir), "predicted_hours"
        )
    )
    medians = holdout.agency.map(training.groupby("agency").hours.median()).fillna(
        training.hours.median()
    )
    model_error, baseline_error = (
        (np.log1p(prediction) - np.log1p(holdout.hours)).abs().mean()
        for prediction in (predicted, medians)
    )
    assert predicted.notna().all() and model_error <= 0.9 * baseline_error


def test_overdue_risk_model_meets_minimum_auc(spark, large_data_dir):
    scored_pdf = intake.overdue_risk_model(spark, large_data_dir).toPandas()
    n_overdue = scored_pdf.missed.sum()
    n_on_time = (~scored_pdf.missed).sum()
    assert (
        scored_pdf.risk.rank()[scored_pdf.missed].sum()
        - n_overdue * (n_overdue + 1) / 2
    ) / (n_overdue * n_on_time) >= 0.68


def test_resolution_time_model_fits_decade_long_durations(spark):
    # Synthetic test data.
    rows = [
        make_request(str(n), f"{2019 + n}-01-01", closed_date=f"{2029 + n}-01-01")
        for n in range(6)
    ]
    [row] = intake.predict_closing_hours(
        make_requests_df(spark, rows)
    ).predictions.collect()
    assert row.predicted_hours == pytest.approx(row.actual_hours, rel=0.01)


def test_imputation_beats_agency_mode_baseline(spark, large_data_dir, truth):
    training, holdout = (
        split.dropna(subset="unique_key").fillna({"agency": ""}) for split in truth
    )
    predicted = collect_by_key(
        type_imputation.complaint_type_imputation(spark, large_data_dir),
        "predicted_type",
    )
    agency_modes = training.groupby("agency").complaint_type.agg(
        lambda types: types.mode()[0]
    )
    predictions = holdout.unique_key.map(predicted), holdout.agency.map(agency_modes)
    error_counts = [
        (prediction != holdout.complaint_type).sum() for prediction in predictions
    ]
    assert error_counts[0] <= 0.8 * error_counts[1]


def test_holdout_labels_do_not_leak_into_models(spark, data_dir):
    silver_df = checkpoint_to_shared_dir(compute_silver(spark, data_dir))
    is_holdout = col("year") >= 2024
    delayed_closed_date = when(
        is_holdout & expr("closed_date >= created_date"),
        expr("closed_date + INTERVAL 99 DAYS"),
    )
    delayed_df = silver_df.withColumn(
        "closed_date", coalesce(delayed_closed_date, "closed_date")
    )
    for model, column in (
        (intake.predict_closing_hours, "predicted_hours"),
        (intake.predict_overdue_risk, "risk"),
    ):
        assert collect_by_key(model(delayed_df).predictions, column) == pytest.approx(
            collect_by_key(model(silver_df).predictions, column)
        )

    relabelled_df = silver_df.withColumn(
        "complaint_type", when(is_holdout, "Other").otherwise(col("complaint_type"))
    )
    before, after = (
        type_imputation.impute_types(df).predictions
        for df in (silver_df, relabelled_df)
    )
    assert collect_by_key(before, "predicted_type") == collect_by_key(
        after, "predicted_type"
    )

    gold_df = compute_gold(spark, data_dir, "complaint_type")
    before, after = (
        forecast.forecast_counts(df).drop("count").collect()
        for df in (gold_df, gold_df.where(~is_holdout))
    )
    assert sorted(before) == sorted(after)


@pytest.mark.parametrize("stray_years", [[], [1900], [2015]])
def test_forecast_beats_monthly_mean_baseline_despite_outlier_dates(
    spark, large_data_dir, stray_years
):
    gold_df = compute_gold(spark, large_data_dir, "complaint_type")
    totals = dict(
        gold_df.where("year = 2023").groupBy("complaint_type").sum("count").collect()
    )
    outlier_rows = [
        (complaint_type, year, 1, 1)
        for year in stray_years
        for complaint_type in (max(totals, key=totals.get), "Long gone")
    ]
    rows = forecast.forecast_counts(
        gold_df.union(spark.createDataFrame(outlier_rows, gold_df.schema))
    ).collect()
    baseline_error = sum(
        abs(totals.get(complaint_type, 0) / 12 - count)
        for complaint_type, _, count, _ in rows
    )
    assert (
        sum(abs(prediction - count) for _, _, count, prediction in rows)
        <= 0.85 * baseline_error
    )


def test_street_clusters_explain_over_a_third_of_variance(spark, large_data_dir):
    streets_pdf = (
        street_clusters.street_mix_clusters(spark, large_data_dir)
        .toPandas()
        .set_index("street_name")
    )
    counts = (
        run_sql(large_data_dir, SILVER_SQL)
        .df()
        .groupby(["street_name", "agency"])
        .size()
        .unstack(fill_value=0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0).loc[streets_pdf.index]
    squared_distances = (
        (profiles - profiles.groupby(streets_pdf.cluster).transform("mean")) ** 2
    ).sum(axis=1)
    assert squared_distances.to_numpy() == pytest.approx(
        streets_pdf.squared_distance.to_numpy(), abs=1e-9
    )
    assert (
        squared_distances.sum()
        <= 0.65 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_depots_converge_to_centroids_of_assigned_requests(spark):
    schema = "community_board string, boundary array<struct<longitude: double, latitude: double>>"
    boards_df = spark.createDataFrame(
        [("a", [(0.0, 0.0), (2.0, 2.0)]), ("b", [(8.0, 8.0), (10.0, 10.0)])], schema
    )
    points_df = spark.createDataFrame(
        [(1.0, 1.0), (3.0, 2.0), (50.0, 1.0), (None, 1.0)], ["latitude", "longitude"]
    )
    assert place_depots(points_df, boards_df).collect() == [
        ("a", 2.0, 1.5, 2),
        ("b", 9.0, 9.0, 0),
    ]
