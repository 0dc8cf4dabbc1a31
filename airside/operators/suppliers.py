"""Quality checks on supplier data: tail numbers, carrier codes, delivered files and the event feed."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    log,
    regexp_extract,
    right,
    sequence,
    struct,
    transform,
    trim,
    upper,
    when,
)

from airside.distributed.skew import join_many_to_one
from airside.functions.dates import MICROS_PER_MINUTE, with_flight_date
from airside.functions.feed import sending_lag, sent_late
from airside.functions.lateness import DELAY_BANDS, arrival_delay, delay_band
from airside.sources.scratch import materialize

OUTCOMES = ["cancelled", "diverted", "unreadable", *DELAY_BANDS]

# A tail number counts as truncated only if the full one is at least this many times as frequent.
TRUNCATION_FREQUENCY_RATIO = 20

# Matches a registration at the start of a string: up to ten letters, digits and hyphens.
_REGISTRATION_PATTERN = r"\A *([A-Za-z0-9-]{1,10})(?:[^A-Za-z0-9-]|\z)"
_STEM_KEY = ["airline_id", "stem"]


def tail_number_repairs(flights: DataFrame) -> DataFrame:
    """Map each malformed tail number to its unique match in the same airline's fleet.

    Pairing and the aircraft reports match tail numbers exactly, so they miss flights with malformed
    ones. ``damage`` is 'cut', 'case', 'blank' or 'remark'. A prefix or suffix counts as truncated
    ('cut') only if it is far rarer than the full number; otherwise it is a separate aircraft.
    A truncated number that matches several aircraft is not repaired.
    """
    raw_tail = col("tail_num")
    normalized_tail = col("stem")
    full_tail = col("whole")
    tail_variants = materialize(
        flights.groupBy("airline_id", "tail_num")
        .agg(count("*").alias("flight_count"))
        .withColumn("stem", upper(regexp_extract(raw_tail, _REGISTRATION_PATTERN, 1))),
        "spellings",
    ).filter(normalized_tail != "")
    normalized_counts = tail_variants.groupBy("airline_id", "stem").agg(
        F.sum("flight_count").alias("flown"),
        bool_or(raw_tail == normalized_tail).alias("well_formed"),
    )
    # Generate every prefix and suffix of each observed well-formed number, including the full value.
    lengths = sequence(lit(1), length(full_tail))
    affixes = flatten(
        transform(lengths, lambda n: array(left(full_tail, n), right(full_tail, n)))
    )
    well_formed_tails = (
        normalized_counts.filter("well_formed")
        .drop("well_formed")
        .toDF("airline_id", "whole", "of_whole")
    )
    exploded_affixes = well_formed_tails.withColumn(
        "stem", explode(array_distinct(affixes))
    )
    # Spark's size estimate ignores the explode, so without the hint it would broadcast the far larger side.
    affix_matches = materialize(
        exploded_affixes.join(normalized_counts.hint("shuffle_hash"), _STEM_KEY),
        "parts",
    )
    is_truncated = F.max("of_whole") >= TRUNCATION_FREQUENCY_RATIO * F.max("flown")
    truncation_flags = (
        affix_matches.filter("well_formed")
        .groupBy(_STEM_KEY)
        .agg(is_truncated.alias("is_cut"))
    )
    fleet = truncation_flags.filter(~col("is_cut")).select(
        "airline_id", normalized_tail.alias("whole")
    )
    unique_match = when((count("*") == 1) & is_truncated, F.min(full_tail))
    canonical_tail = when(
        bool_or(full_tail == normalized_tail), normalized_tail
    ).otherwise(unique_match)
    tail_mapping = (
        affix_matches.join(fleet, ["airline_id", "whole"])
        .groupBy(_STEM_KEY)
        .agg(canonical_tail.alias("repaired_tail_num"))
    )
    error_type = (
        when(normalized_tail != col("repaired_tail_num"), "cut")
        .when(length(raw_tail) == length(normalized_tail), "case")
        .when(length(trim(raw_tail)) == length(normalized_tail), "blank")
        .otherwise("remark")
    )
    return (
        join_many_to_one(tail_variants, tail_mapping, _STEM_KEY, "inner")
        .filter(raw_tail != col("repaired_tail_num"))
        .select(
            "airline_id",
            raw_tail,
            "repaired_tail_num",
            error_type.alias("damage"),
            "flight_count",
        )
    )


def with_repaired_tails(flights: DataFrame) -> DataFrame:
    """Apply the corrections from ``tail_number_repairs`` to ``tail_num``."""
    aircraft_key = ["airline_id", "tail_num"]
    repairs = tail_number_repairs(flights).select(*aircraft_key, "repaired_tail_num")
    return (
        join_many_to_one(flights, materialize(repairs, "repairs"), aircraft_key, "left")
        .withColumn("tail_num", coalesce("repaired_tail_num", "tail_num"))
        .select(flights.columns)
    )


def carrier_code_history(flights: DataFrame) -> DataFrame:
    """Return the carrier codes that each airline has used, with their date ranges.

    Codes can change or be shared, so grouping by ``carrier`` splits some airlines and merges others.
    """
    code_usage = (
        with_flight_date(flights.filter(col("carrier").isNotNull()))
        .groupBy("airline_id", "carrier")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            count("*").alias("flight_count"),
        )
    )
    last_flight_date = F.max("last_date").over(Window.partitionBy("airline_id"))
    airline_count = count("*").over(Window.partitionBy("carrier"))
    return code_usage.withColumns(
        {
            "is_current": col("last_date") == last_flight_date,
            "is_shared": airline_count > 1,
        }
    )


def delivery_drift(delivered_flights: DataFrame, history: DataFrame) -> DataFrame:
    """Measure drift in the flight outcome distribution of each ``file_name`` against the history.

    A well-formed file can still contain bad data, such as swapped columns or shifted times.
    ``drift`` is the population stability index (PSI); values above 0.25 usually need investigation.
    """
    baseline = _compute_outcome_shares(history).first()
    psi_terms = [
        (col(name) - baseline[name]) * log(col(name) / baseline[name])
        for name in OUTCOMES
    ]
    top_contributor = greatest(
        *(
            struct(
                term.alias("term"),
                lit(name).alias("most_changed"),
                col(name).alias("file_share"),
                lit(baseline[name]).alias("history_share"),
            )
            for name, term in zip(OUTCOMES, psi_terms)
        )
    )
    return (
        _compute_outcome_shares(delivered_flights, "file_name")
        .withColumns({"drift": reduce(add, psi_terms), "largest": top_contributor})
        .select("file_name", "flight_count", "drift", "largest.*")
        .drop("term")
    )


def compute_feed_health(feed: DataFrame) -> DataFrame:
    """Compute message lag and redelivery metrics per airline and event kind."""
    grouped_messages = feed.groupBy(
        "message_id", "airline_id", "event_kind", "event_time", "sent_at"
    )
    lag_minutes = sending_lag() / MICROS_PER_MINUTE
    return (
        grouped_messages.count()
        .groupBy("airline_id", "event_kind")
        .agg(
            count("*").alias("message_count"),
            F.sum(col("count") - 1).alias("redelivery_count"),
            count_if(lag_minutes < 0).alias("sent_early_count"),
            count_if(sent_late()).alias("sent_late_count"),
            avg(lag_minutes).alias("mean_lag_minutes"),
            F.max(lag_minutes).alias("max_lag_minutes"),
        )
    )


def _classify_outcome() -> Column:
    return (
        when(col("dep_time").isNull(), "cancelled")
        .when(col("arr_time").isNull(), "diverted")
        .otherwise(coalesce(delay_band("delay"), lit("unreadable")))
    )


def _compute_outcome_shares(flights: DataFrame, *keys: str) -> DataFrame:
    """Compute each outcome's share per group, with additive smoothing of 0.5 to avoid zero shares."""
    flight_count = count("*")
    shares = [
        (
            (count_if(col("outcome") == name) + 0.5)
            / (flight_count + len(OUTCOMES) / 2)
        ).alias(name)
        for name in OUTCOMES
    ]
    classified_flights = flights.withColumn("delay", arrival_delay()).withColumn(
        "outcome", _classify_outcome()
    )
    return classified_flights.groupBy(*keys).agg(
        flight_count.alias("flight_count"), *shares
    )
