"""Star schema over silver for BI tools: one fact table, and dimensions whose surrogate keys are stable across loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from civistrata.operators.joins import join_null_safe, with_join_hint
from civistrata.operators.running import with_row_index
from civistrata.plans.layers.silver import SILVER_SQL, compute_silver
from civistrata.schema import KEY_COLUMN
from civistrata.session import materialize_as_parquet, new_work_dir
from civistrata.sources.table import Table

FACT_COLUMNS = (KEY_COLUMN, "created_date", "closed_date", "status")
DIMENSIONS = {
    "agency": ("agency", "agency_name"),
    "complaint": ("complaint_type", "descriptor"),
    "place": ("borough", "community_board", "incident_zip", "bbl"),
}
DIMENSION_COLUMNS = tuple(name for columns in DIMENSIONS.values() for name in columns)


def _extend_dimension(table: Table, id_column: str, attributes_df: DataFrame) -> None:
    """Append new attribute combinations with surrogate keys following the current maximum. Matching is null-safe."""
    new_df, max_id = attributes_df.distinct(), 0
    if table.exists():
        new_df = join_null_safe(
            new_df, table.read(), attributes_df.columns, "left_anti"
        )
        [(max_id,)] = table.read().agg(zeroifnull(F.max(id_column))).collect()
    inserts_df = with_row_index(new_df, attributes_df.columns, id_column).withColumn(
        id_column, col(id_column) + max_id + 1
    )
    if not table.exists() or not inserts_df.isEmpty():
        table.append(inserts_df.select(id_column, *attributes_df.columns))


def load_star(silver_df: DataFrame, path: str) -> None:
    """Append new dimension rows to the ``dim_NAME`` tables under ``path``, then overwrite ``fact_requests``.

    Dimensions are append-only, so existing facts stay valid if a load is interrupted. ``silver_df`` is read four times.
    """
    spark = silver_df.sparkSession
    facts_df = silver_df.select(*FACT_COLUMNS, *DIMENSION_COLUMNS)
    for name, columns in DIMENSIONS.items():
        dimension_table = Table(spark, f"{path}/dim_{name}")
        _extend_dimension(dimension_table, f"{name}_id", silver_df.select(*columns))
        facts_df = join_null_safe(
            facts_df, with_join_hint(dimension_table.read()), columns
        ).drop(*columns)
    Table(spark, f"{path}/fact_requests").overwrite(facts_df)


def read_star(spark: SparkSession, path: str) -> DataFrame:
    """Join the fact table to its dimensions, placing each dimension's attributes after its surrogate key."""
    joined_df = Table(spark, f"{path}/fact_requests").read()
    output_columns = list(FACT_COLUMNS)
    for name, columns in DIMENSIONS.items():
        joined_df = joined_df.join(
            with_join_hint(Table(spark, f"{path}/dim_{name}").read()), f"{name}_id"
        )
        output_columns += [f"{name}_id", *columns]
    return joined_df.select(*output_columns)


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined star schema after two loads: requests created before 2024, then all of silver."""
    silver_df = materialize_as_parquet(
        compute_silver(spark, data_dir, *FACT_COLUMNS[1:], *DIMENSION_COLUMNS), "silver"
    )
    path = new_work_dir(spark, "star")
    for batch_df in (silver_df.filter("year < 2024"), silver_df):
        load_star(batch_df, path)
    return read_star(spark, path)


STAR_VALUES_SQL = (
    f"SELECT {', '.join(FACT_COLUMNS + DIMENSION_COLUMNS)} FROM ({SILVER_SQL})"
)
