"""Margins of error and month-over-month decomposition of airline late rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_samp,
    explode,
    greatest,
    lit,
    sqrt,
    substring,
    var_samp,
    when,
    zeroifnull,
)

from airside.functions.arithmetic import rate
from airside.functions.dates import with_flight_date, month_number
from airside.functions.lateness import lateness_counts
from airside.operators.punctuality import evaluate_lateness
from airside.schema import ROUTE_KEY

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def compute_lateness_margins(flights: DataFrame) -> DataFrame:
    """Compute each airline's late rate and 95% ``margin`` of error (null with one day of data).

    Standard errors are clustered by day because bad weather delays many flights at once.
    ``naive_margin`` assumes independent flights and is included for comparison.
    """
    daily_counts = (
        evaluate_lateness(with_flight_date(flights))
        .groupBy("airline_id", "flight_date")
        .agg(*lateness_counts())
    )
    late = col("late_count")
    evaluated = col("judged_count")
    day_count = count("*")
    late_rate = rate(F.sum(late), F.sum(evaluated))
    covariance = covar_samp(late, evaluated)
    # Variance of the daily residual: actual late count minus that expected at the overall rate.
    variance = (
        var_samp(late) - 2 * late_rate * covariance + late_rate**2 * var_samp(evaluated)
    )
    std_error = sqrt(greatest(variance, lit(0.0)) * day_count) / F.sum(evaluated)
    return daily_counts.groupBy("airline_id").agg(
        day_count.alias("day_count"),
        F.sum(evaluated).alias("judged_count"),
        late_rate.alias("late_rate"),
        when(day_count > 1, _Z_95 * std_error).alias("margin"),
        (_Z_95 * sqrt(late_rate * (1 - late_rate) / F.sum(evaluated))).alias(
            "naive_margin"
        ),
    )


def decompose_lateness_changes(flights: DataFrame) -> DataFrame:
    """Decompose each airline's month-over-month late rate change into performance and mix effects.

    ``performance_effect`` is the change on the routes flown in both months, each weighted by its
    mean share of the flights. ``mix_effect`` is the remainder, due to changes in the route mix.
    """
    month = substring("fl_date", 1, 7).alias("flight_month")
    monthly_counts = (
        evaluate_lateness(with_flight_date(flights))
        .groupBy("airline_id", month, *ROUTE_KEY)
        .agg(*lateness_counts())
    )
    is_current_month = col("months_ago") == 0

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.sum(when(condition, col(count_col)))

    # Explode each row into its own month and the next to avoid a self-join.
    route_counts = (
        monthly_counts.withColumn("months_ago", explode(lit([0, 1])))
        .withColumn("month_no", month_number("flight_month") + col("months_ago"))
        .groupBy("airline_id", "month_no", *ROUTE_KEY)
        .agg(
            F.max(when(is_current_month, col("flight_month"))).alias("flight_month"),
            sum_if(is_current_month, "judged_count").alias("judged"),
            sum_if(is_current_month, "late_count").alias("late"),
            sum_if(~is_current_month, "judged_count").alias("judged_before"),
            sum_if(~is_current_month, "late_count").alias("late_before"),
        )
    )
    route_change = zeroifnull(
        rate("late", "judged") - rate("late_before", "judged_before")
    )
    change_at_current_mix, change_at_previous_mix = (
        rate(F.sum(route_change * col(name)), F.sum(name))
        for name in ("judged", "judged_before")
    )
    total_change = col("late_rate") - col("previous_rate")
    return (
        route_counts.groupBy("airline_id", "month_no")
        .agg(
            F.max("flight_month").alias("flight_month"),
            rate(F.sum("late"), F.sum("judged")).alias("late_rate"),
            rate(F.sum("late_before"), F.sum("judged_before")).alias("previous_rate"),
            ((change_at_current_mix + change_at_previous_mix) / 2).alias(
                "performance_effect"
            ),
        )
        .filter(total_change.isNotNull())
        .withColumn("mix_effect", total_change - col("performance_effect"))
        .drop("month_no")
    )
