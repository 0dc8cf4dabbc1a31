"""Schemas and key columns of the library's input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT, INSTANT = StringType(), TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Columns of the on-time record, in the field order of the delivered CSV files.
FLIGHT_TYPES = {
    "quarter": INT,
    "month": INT,
    "day_of_week": INT,
    "fl_date": TEXT,
    "airline_id": LONG,
    "carrier": TEXT,
    "tail_num": TEXT,
    "fl_num": LONG,
    "origin_airport_id": LONG,
    "origin": TEXT,
    "dest_airport_id": LONG,
    "dest": TEXT,
    "crs_dep_time": INT,
    "dep_time": INT,
    "taxi_out": DOUBLE,
    "wheels_off": INT,
    "wheels_on": INT,
    "taxi_in": DOUBLE,
    "crs_arr_time": INT,
    "arr_time": INT,
    "distance": DOUBLE,
}
FLIGHT_COLUMNS = list(FLIGHT_TYPES)
FLIGHT_SCHEMA = build_schema(**FLIGHT_TYPES)

# Natural key of a flight. The source data may contain several records per key.
FLIGHT_KEY = ["fl_date", "airline_id", "fl_num", "origin_airport_id"]
# The same key for joins and windows. Spark sorts fastest with the highest-cardinality column first.
FLIGHT_SORT_KEY = ["fl_num", "origin_airport_id", "airline_id", "fl_date"]
ROUTE_KEY = ["origin_airport_id", "dest_airport_id"]

SCHEDULED_TIMES = ["crs_dep_time", "crs_arr_time"]
DEPARTURE_TIMES = ["crs_dep_time", "dep_time"]
GATE_TIMES = [*DEPARTURE_TIMES, "crs_arr_time", "arr_time"]
CLOCK_COLUMNS = [
    "crs_dep_time",
    "dep_time",
    "wheels_off",
    "wheels_on",
    "crs_arr_time",
    "arr_time",
]

MESSAGE_TYPES = {
    "message_id": LONG,
    "event_kind": TEXT,
    "event_time": INSTANT,
    "sent_at": INSTANT,
    **FLIGHT_TYPES,
}
LOOKUP_SCHEMA = build_schema(code=LONG, description=TEXT)

TABLE_SCHEMAS = {
    "flights": FLIGHT_SCHEMA,
    "flight_lines": build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "flight_feed": build_schema(**MESSAGE_TYPES),
    "flight_amendments": build_schema(
        amendment_id=LONG, change_type=TEXT, filed_at=INSTANT, **FLIGHT_TYPES
    ),
    "weekday_codes": LOOKUP_SCHEMA,
    "month_codes": LOOKUP_SCHEMA,
    "quarter_codes": LOOKUP_SCHEMA,
    "airline_codes": LOOKUP_SCHEMA,
    "airport_codes": build_schema(code=LONG, description=TEXT, utc_offset_minutes=INT),
}
