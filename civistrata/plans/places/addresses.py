"""Entity resolution that groups tax lots into places by shared address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, lower

from civistrata.functions.text import collapse_whitespace
from civistrata.operators.components import with_component
from civistrata.operators.joins import broadcast_if_small
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset


def resolve_places(requests: DataFrame) -> DataFrame:
    """Return each lot's ``place_id`` (the minimum ``bbl`` in its place) and the place's lot and address counts.

    A place is a connected component of lots linked by shared addresses, ignoring case and extra whitespace. Each lot
    is linked only to the minimum ``bbl`` of each of its addresses, so an address on many lots adds one edge per lot.
    """
    raw_addresses = (
        requests.filter("bbl IS NOT NULL").select("bbl", "incident_address").distinct()
    )
    lot_addresses = checkpoint_to_shared_dir(
        raw_addresses.select(
            "bbl", collapse_whitespace(lower("incident_address")).alias("address")
        )
    )
    min_lots = checkpoint_to_shared_dir(
        lot_addresses.filter("address <> ''")
        .groupBy("address")
        .agg(F.min("bbl").alias("anchor"))
    )
    edges = (
        lot_addresses.filter("address <> ''")
        .join(min_lots, "address")
        .select("bbl", "anchor")
    )

    # Attribute each address to its minimum bbl to avoid double counting.
    lots = (
        lot_addresses.select("bbl", lit(0).alias("anchored"))
        .union(min_lots.select("anchor", lit(1)))
        .groupBy("bbl")
        .agg(F.sum("anchored").alias("anchored"))
    )
    lots = checkpoint_to_shared_dir(with_component(lots, "bbl", edges))
    places = lots.groupBy("component").agg(
        F.min("bbl").alias("place_id"),
        count("*").alias("lots"),
        F.sum("anchored").alias("addresses"),
    )
    return lots.join(broadcast_if_small(places), "component").select(
        "bbl", "place_id", "lots", "addresses"
    )


def place_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every tax lot in bronze to a place."""
    return resolve_places(read_dataset(spark, data_dir, "service_requests"))
