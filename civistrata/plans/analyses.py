"""Registry of analyses that depend only on the silver table, keyed by output table name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civistrata.plans.layers.gold import monthly_counts
from civistrata.plans.layers.lake import Lake
from civistrata.plans.layers.outcome import (
    SOURCE_VERSION,
    BuildResult,
    report_missing,
    report_table,
    version_number,
)
from civistrata.plans.models import forecast, note_topics, street_clusters
from civistrata.plans.places import concentration, corners, incidents, lots, maps
from civistrata.plans.quality import outliers, postal_codes, repairs, wording
from civistrata.plans.reports import cube, rankings, trends
from civistrata.plans.service import closing_times, repeats, workload
from civistrata.sources.table import Table


def _monthly_counts_by_type(silver_df: DataFrame) -> DataFrame:
    return monthly_counts(silver_df, "complaint_type")


ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "league_table": lambda silver_df: rankings.yearly_rankings(
        _monthly_counts_by_type(silver_df), "complaint_type"
    ),
    "monthly_change": lambda silver_df: trends.compare_months(
        _monthly_counts_by_type(silver_df)
    ),
    "forecast": lambda silver_df: forecast.forecast_counts(
        _monthly_counts_by_type(silver_df)
    ),
    "cube": cube.count_cube,
    "spikes": trends.flag_spikes,
    "weekly_profile": trends.weekly_profile,
    "spellings": wording.canonical_spellings,
    "templates": wording.count_templates,
    "repaired_coordinates": repairs.repair_coordinates,
    "repaired_postal_codes": postal_codes.repair_postal_codes,
    "misrouted": outliers.find_misrouted,
    "misplaced": outliers.find_misplaced,
    "closing_times": closing_times.exact_percentiles,
    "compliance": workload.compliance,
    "backlog": workload.backlog,
    "backlog_aging": workload.aging,
    "survival": workload.survival,
    "repeats": repeats.count_repeats,
    "lot_leaders": lots.lot_leaders,
    "chronic_lots": lots.monthly_streaks,
    "type_affinities": lots.type_affinities,
    "lot_concentration": concentration.measure_concentration,
    "corners": corners.count_corners,
    "map_grid": maps.grid_counts,
    "hotspots": maps.find_hotspots,
    "earlier_reports": incidents.earlier_reports,
    "incidents": incidents.group_incidents,
    "street_clusters": street_clusters.cluster_streets,
    "note_topics": note_topics.monthly_topics,
}


def run_analysis(spark: SparkSession, lake: Lake, name: str) -> BuildResult:
    """Run the named analysis on the current silver table and overwrite ``analyses/NAME`` in the lake."""
    silver_table = Table(spark, lake.silver)
    output_table = Table(spark, lake.path(f"analyses/{name}"), lake.file_format)
    if not silver_table.exists():
        return report_missing(name, lake.silver)
    version = version_number(silver_table)
    output_table.overwrite(
        ANALYSES[name](silver_table.read(version)), notes={SOURCE_VERSION: version}
    )
    return report_table(name, output_table)
