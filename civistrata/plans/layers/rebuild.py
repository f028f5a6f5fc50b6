"""Full rebuild: raw files to bronze, bronze to silver, silver to gold."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from civistrata.plans.layers.bronze import BRONZE_SQL, build_bronze
from civistrata.plans.layers.gold import (
    GOLD_TABLES,
    STACKED_COUNTS_SQL,
    build_gold,
    gold_table,
    read_gold,
)
from civistrata.plans.layers.lake import Lake, create_lake_with_exports
from civistrata.plans.layers.outcome import (
    SOURCE_VERSION,
    BuildResult,
    BuildStatus,
    report_table,
    version_number,
)
from civistrata.plans.layers.silver import SILVER_FROM_SQL, build_silver
from civistrata.sources.table import Table

RUN_METADATA_KEY = "run"


def layer_tables(spark: SparkSession, lake: Lake) -> dict[str, Table]:
    """Return the lake's four tables keyed by layer name, in build order."""
    gold_tables = {name: gold_table(spark, lake.gold, name) for name in GOLD_TABLES}
    return {
        "bronze": Table(spark, lake.bronze),
        "silver": Table(spark, lake.silver),
        **gold_tables,
    }


def rebuild(
    spark: SparkSession,
    lake: Lake,
    run_id: str | None = None,
    csv_options: Mapping[str, str] | None = None,
    constraint: str | None = None,
) -> list[BuildResult]:
    """Build each layer from the stored upstream layer, and return each table's build status and row count.

    Passing a ``run_id``, such as the scheduled date, makes the rebuild resumable: a retry with the same ID skips the
    tables that the interrupted attempt completed and builds the rest. For ``constraint``, see ``build_silver``.
    """
    tables = layer_tables(spark, lake)

    def can_skip(layer: str, source_layer: str) -> bool:
        version = version_number(tables[source_layer])
        return (
            run_id is not None
            and version is not None
            and tables[layer].note(SOURCE_VERSION) == version
        )

    def report_skipped(layer: str) -> BuildResult:
        return report_table(layer, tables[layer], BuildStatus.KEPT)

    if run_id is not None and tables["bronze"].note(RUN_METADATA_KEY) == run_id:
        bronze_result = report_skipped("bronze")
    else:
        bronze_result = build_bronze(
            spark,
            lake.raw_file,
            lake.bronze,
            csv_options,
            {RUN_METADATA_KEY: run_id},
            lake.file_format,
        )
    if can_skip("silver", "bronze"):
        silver_result = report_skipped("silver")
    else:
        silver_result = build_silver(
            spark, lake.bronze, lake.silver, lake.file_format, constraint
        )
    skipped_names = [name for name in GOLD_TABLES if can_skip(name, "silver")]
    pending_names = [name for name in GOLD_TABLES if name not in skipped_names]
    gold_results = build_gold(
        spark, lake.silver, lake.gold, pending_names, lake.file_format
    )
    return [
        bronze_result,
        silver_result,
        *map(report_skipped, skipped_names),
        *gold_results,
    ]


def run_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full rebuild from the archived export files and return the union of both gold tables."""
    lake = create_lake_with_exports(spark, data_dir)
    rebuild(spark, lake)
    return read_gold(spark, lake.gold)


EXPORT_LAYERS_SQL = (
    f"bronze AS ({BRONZE_SQL}), silver AS ({SILVER_FROM_SQL.format(bronze='bronze')})"
)

REBUILT_GOLD_SQL = (
    f"WITH {EXPORT_LAYERS_SQL} {STACKED_COUNTS_SQL.format(silver='silver')}"
)
