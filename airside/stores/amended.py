"""Keep stored flights and published metrics up to date with amendments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from airside.distributed.broadcast import broadcast_if_small, is_small
from airside.functions.dates import flight_month
from airside.functions.lateness import is_late
from airside.operators.amendments import (
    DELETE,
    UPSERT,
    filter_valid_change_types,
    filter_unamended_flights,
    get_latest_amendments,
)
from airside.schema import (
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHT_TYPES,
    INSTANT,
    LONG,
    TEXT,
    build_schema,
)
from airside.sources.scratch import materialize
from airside.sources.stored_table import StoredTable


class AmendedFlights:
    """A merge-on-read flights table that accepts out-of-order and repeated amendment batches.

    Even a small batch affects nearly every monthly partition. Batches are therefore stored
    separately, at a cost that depends only on their size, and merged with the flights at read
    time. ``compact`` rewrites the affected partitions once for many batches.

    An amended flight is stored as its latest amendment. Deletes are kept as tombstones, so an
    older, late-arriving upsert cannot restore a deleted flight.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            **FLIGHT_TYPES,
            amendment_id=LONG,
            change_type=TEXT,
            filed_at=INSTANT,
            flight_month=TEXT,
        )
        self.table = StoredTable(spark, f"{path}/flights", schema, "flight_month")
        self.batches = StoredTable(spark, f"{path}/amendments", schema)

    def start_with(self, flights: DataFrame) -> None:
        """Load the originally reported flights once. Call this before applying any amendments."""
        null_columns = dict.fromkeys(
            ["amendment_id", "change_type", "filed_at"], lit(None)
        )
        self.table.append(
            flights.withColumns({**null_columns, "flight_month": flight_month()}),
            "flights",
        )

    def apply(self, amendments: DataFrame, batch_name: str) -> None:
        """Apply a batch atomically, skipping it if ``batch_name`` has already been applied."""
        changes = filter_valid_change_types(amendments).withColumn(
            "flight_month", flight_month()
        )
        self.batches.append(changes, f"batch:{batch_name}")

    def needs_compacting(self) -> bool:
        """Return whether pending amendments are too large to broadcast, forcing a shuffle on read."""
        return not is_small(self.batches.read_inputs(self._pending()))

    def compact(self) -> None:
        """Merge pending batches into the monthly partitions without changing query results."""
        if pending := self._pending():
            self.table.merge(self.batches.read_inputs(pending), self._amended, *pending)

    def read(self) -> DataFrame:
        """Return the current flights. ``amendment_id`` is null for unamended flights."""
        pending = self._pending()
        flights = self.table.read()
        if pending:
            flights = self._amended(flights, self.batches.read_inputs(pending))
        is_deleted = col("change_type").eqNullSafe(DELETE)
        return flights.filter(~is_deleted).select(*FLIGHT_COLUMNS, "amendment_id")

    def _pending(self) -> list[str]:
        return sorted(self.batches.inputs() - self.table.inputs())

    @staticmethod
    def _amended(existing: DataFrame, changes: DataFrame) -> DataFrame:
        is_original = col("amendment_id").isNull()
        latest_changes = get_latest_amendments(
            existing.filter(~is_original).unionByName(changes)
        )
        return filter_unamended_flights(
            existing.filter(is_original), changes
        ).unionByName(latest_changes)


class DailyLateness:
    """Total and late flight counts per airline and day, with an audit log of restatements."""

    GROUP = ["airline_id", "fl_date"]

    def __init__(self, spark: SparkSession, path: str):
        key_types = {"airline_id": LONG, "fl_date": TEXT}
        summary_schema = build_schema(**key_types, flight_count=LONG, late_count=LONG)
        restatement_schema = build_schema(
            **key_types,
            flights_before=LONG,
            flights_after=LONG,
            late_before=LONG,
            late_after=LONG,
        )
        self.summary = StoredTable(spark, f"{path}/summary", summary_schema)
        self.restatements = StoredTable(
            spark, f"{path}/restatements", restatement_schema
        )

    def publish(self, flights: DataFrame) -> None:
        """Write the counts for the originally reported flights. Repeated calls are no-ops."""
        self.summary.append(
            self._figures(flights.withColumn("late", is_late())), "flights"
        )

    def restate(
        self, flights: DataFrame, amendments: DataFrame, name: str
    ) -> DataFrame:
        """Update the counts to reflect all amendments so far and return those that changed.

        Only days with an amendment are recomputed. Changes are logged before they are applied, so
        a rerun with the same name completes the update and returns the same changes.
        """
        self._apply_recorded()
        name = f"restatement:{name}"
        if name not in self.restatements.inputs():
            self.restatements.append(self._changes(flights, amendments), name)
            self._apply_recorded()
        return self.restatements.read_inputs([name])

    def _figures(self, flights: DataFrame) -> DataFrame:
        return flights.groupBy(self.GROUP).agg(
            count("*").alias("flight_count"), count_if("late").alias("late_count")
        )

    def _changes(self, flights: DataFrame, amendments: DataFrame) -> DataFrame:
        late_flag = is_late().alias("late")
        changes = amendments.select(
            *FLIGHT_KEY, "change_type", "filed_at", "amendment_id", late_flag
        )
        latest_changes = materialize(get_latest_amendments(changes), "winners")
        affected_days = broadcast_if_small(
            materialize(latest_changes.select(self.GROUP).distinct(), "days")
        )
        affected_flights = flights.select(*FLIGHT_KEY, late_flag).join(
            affected_days, self.GROUP, "left_semi"
        )
        upserts = latest_changes.filter(col("change_type") == UPSERT).select(
            *FLIGHT_KEY, "late"
        )

        before = self.summary.read().join(affected_days, self.GROUP, "left_semi")
        after = self._figures(
            filter_unamended_flights(affected_flights, latest_changes).unionByName(
                upserts
            )
        )
        comparison = before.toDF(*self.GROUP, "flights_before", "late_before").join(
            after.toDF(*self.GROUP, "flights_after", "late_after"), self.GROUP, "full"
        )
        return comparison.fillna(0).filter(
            "flights_before != flights_after OR late_before != late_after"
        )

    def _apply_recorded(self) -> None:
        def merge_counts(existing: DataFrame, changes: DataFrame) -> DataFrame:
            restated = changes.filter(col("flights_after") > 0).select(
                *self.GROUP, "flights_after", "late_after"
            )
            return existing.join(changes, self.GROUP, "left_anti").union(restated)

        for name in self.restatements.inputs() - self.summary.inputs():
            self.summary.merge(
                self.restatements.read_inputs([name]), merge_counts, name
            )
