"""Apply amendments (late-arriving upserts and deletes) by flight key."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, max_by, struct, unix_micros

from airside.distributed.ordered import GroupWindows, apply_over_ordered_groups
from airside.distributed.skew import join_many_to_one
from airside.schema import FLIGHT_KEY, FLIGHT_SORT_KEY

UPSERT, DELETE = "upsert", "delete"


def filter_valid_change_types(amendments: DataFrame) -> DataFrame:
    return amendments.filter(col("change_type").isin(UPSERT, DELETE))


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the most recently filed amendment per flight, breaking ties by highest ID."""
    non_key_columns = [name for name in amendments.columns if name not in FLIGHT_KEY]
    latest = max_by(struct(*non_key_columns), struct("filed_at", "amendment_id"))
    latest_per_flight = (
        filter_valid_change_types(amendments)
        .groupBy(FLIGHT_SORT_KEY)
        .agg(latest.alias("winner"))
    )
    return latest_per_flight.select(*FLIGHT_KEY, "winner.*")


def filter_unamended_flights(flights: DataFrame, amendments: DataFrame) -> DataFrame:
    """Return the flights with no matching amendment."""
    amended_keys = filter_valid_change_types(amendments).select(FLIGHT_KEY).distinct()
    return join_many_to_one(flights, amended_keys, FLIGHT_SORT_KEY, "left_anti").select(
        flights.columns
    )


def apply_amendments(flights: DataFrame, amendments: DataFrame) -> DataFrame:
    """Apply each flight's latest amendment, which deletes or replaces all records with its key."""
    upserts = get_latest_amendments(amendments).filter(col("change_type") == UPSERT)
    return filter_unamended_flights(flights, amendments).unionByName(
        upserts.select(flights.columns)
    )


def build_flight_versions(flights: DataFrame, amendments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    Original records have a null ``valid_from`` and current versions a null ``valid_to``. A version
    is ``ended_by`` its flight's next upsert or delete, ordered by filing time and then by ID.
    """
    changes = filter_valid_change_types(amendments)
    version_end = F.min(struct("filed_at", "amendment_id", "change_type")).alias("end")
    first_changes = changes.groupBy(FLIGHT_SORT_KEY).agg(version_end)
    originals = join_many_to_one(flights, first_changes, FLIGHT_SORT_KEY, "left")

    # In descending order, the change that ends a version is the previous row.
    descending_keys = {
        "earliness": bitwise_not(unix_micros("filed_at")),
        "lowness": bitwise_not("amendment_id"),
    }

    def with_version_end(df: DataFrame, windows: GroupWindows) -> DataFrame:
        lagged = windows.with_previous(df, "filed_at", "amendment_id", "change_type")
        return lagged.withColumnRenamed("previous", "end")

    history = changes.withColumns(descending_keys)
    history = apply_over_ordered_groups(
        history, FLIGHT_SORT_KEY, list(descending_keys), with_version_end
    )
    upserts = history.filter(col("change_type") == UPSERT)
    return originals.unionByName(upserts, allowMissingColumns=True).select(
        *flights.columns,
        "amendment_id",
        col("filed_at").alias("valid_from"),
        col("end.filed_at").alias("valid_to"),
        col("end.change_type").alias("ended_by"),
    )


def get_flights_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the flights. A naive ``as_of`` is treated as UTC."""
    timestamp = lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc))
    start = col("valid_from")
    end = col("valid_to")
    is_active = (start.isNull() | (start <= timestamp)) & (
        end.isNull() | (timestamp < end)
    )
    return versions.filter(is_active).drop("valid_from", "valid_to", "ended_by")
