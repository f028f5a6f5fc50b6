"""Approximate aggregations using mergeable sketches, for queries whose exact results need unbounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from civistrata.functions.times import with_period, year_month
from civistrata.schema import PERIOD_COLUMNS
from civistrata.session import new_work_dir
from civistrata.sources.datasets import read_dataset
from civistrata.sources.table import Table

# 2**13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
HLL_LOG_REGISTERS = 13
# Per-task sketches are merged in this many groups before the final merge.
MERGE_GROUPS = 256


def build_address_sketches(bronze: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of incident addresses per complaint type and month."""
    # Hash first to keep rows narrow and to count the empty string, which the sketch would otherwise skip.
    return (
        with_period(
            bronze.dropna(subset=["complaint_type", "created_date", "incident_address"])
        )
        .select(
            "complaint_type",
            *PERIOD_COLUMNS,
            xxhash64("incident_address").alias("address"),
        )
        .groupBy("complaint_type", *PERIOD_COLUMNS)
        .agg(hll_sketch_agg("address", HLL_LOG_REGISTERS).alias("sketch"))
    )


def estimate_distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``addresses`` per complaint type and ``period``: each month, each year and ``all``."""
    periods = array(year_month(), substring_index(year_month(), "-", 1), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("complaint_type", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses"))
    )


def find_heavy_hitter_lots(bronze: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find heavy-hitter tax lots in a single pass with bounded memory.

    Given N rows with a non-null lot, every lot with at least ``2 * tolerance * N`` rows is reported and none with
    fewer than ``tolerance * N``. The frequent-items sketch is sized to keep its error below half that gap.
    """
    max_items_tracked = math.ceil(8 / tolerance)
    top_k = math.ceil(1 / tolerance)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        bronze.filter("bbl IS NOT NULL")
        .select("bbl", (spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(bbl, {max_items_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would fail with no sketches to combine.
        .groupBy(lit(True))
        .agg(expr(top_k_expr).alias("lots"), F.sum("rows").alias("total_rows"))
        .select(inline("lots").alias("bbl", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= 1.5 * tolerance * col("total_rows"))
    )


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate the distinct address count per complaint type."""
    sketch_table = Table(spark, new_work_dir(spark, "address-sketches"))
    sketch_table.overwrite(
        build_address_sketches(read_dataset(spark, data_dir, "service_requests"))
    )
    return estimate_distinct_addresses(sketch_table.read())


def approx_heavy_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tax lots that account for more than about 1 in 700 bronze rows with a non-null lot."""
    return find_heavy_hitter_lots(read_dataset(spark, data_dir, "service_requests"))
