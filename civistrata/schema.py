"""Service request schema and the sort order used to select a request's latest version."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 45 fields of the raw export, in file order.
REQUEST_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "incident_address",
    "street_name",
    "cross_street_1",
    "cross_street_2",
    "intersection_street_1",
    "intersection_street_2",
    "address_type",
    "city",
    "landmark",
    "facility_type",
    "status",
    "due_date",
    "resolution_description",
    "resolution_action_updated_date",
    "community_board",
    "bbl",
    "borough",
    "x_coordinate_state_plane",
    "y_coordinate_state_plane",
    "open_data_channel_type",
    "park_facility_name",
    "park_borough",
    "vehicle_type",
    "taxi_company_borough",
    "taxi_pick_up_location",
    "bridge_highway_name",
    "bridge_highway_direction",
    "road_ramp",
    "bridge_highway_segment",
    "latitude",
    "longitude",
    "location_city",
    "location",
    "location_address",
    "location_zip",
    "location_state",
)
TIMESTAMP_COLUMNS = (
    "created_date",
    "closed_date",
    "due_date",
    "resolution_action_updated_date",
)
NUMBER_COLUMNS = ("latitude", "longitude")
TEXT_COLUMNS = tuple(
    name for name in REQUEST_COLUMNS if name not in TIMESTAMP_COLUMNS + NUMBER_COLUMNS
)

KEY_COLUMN = "unique_key"
PERIOD_COLUMNS = ("year", "month")

# The latest version of a request sorts highest by these columns, with nulls lowest.
# The trailing columns are only tiebreakers that make deduplication deterministic.
VERSION_COLUMNS = (
    "resolution_action_updated_date",
    "created_date",
    "complaint_type",
    "borough",
)
VERSION_ORDER = VERSION_COLUMNS + tuple(
    name for name in REQUEST_COLUMNS if name not in (KEY_COLUMN, *VERSION_COLUMNS)
)


def _get_column_type(name: str) -> DataType:
    if name in TIMESTAMP_COLUMNS:
        return TimestampNTZType()
    return DoubleType() if name in NUMBER_COLUMNS else StringType()


REQUEST_SCHEMA = StructType(
    [StructField(name, _get_column_type(name)) for name in REQUEST_COLUMNS]
)

# All-string schema for raw files, before timestamps and numbers are parsed.
REQUEST_TEXT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in REQUEST_COLUMNS]
)
