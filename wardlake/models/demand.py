"""Forecast daily appointment demand per department.

Demand is modeled as the product of a level, a day-of-week pattern and the prior year's seasonal change. Counts for
small departments are noisy, so their level and pattern are shrunk towards the hospital-wide estimates.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.care.visits import filter_dated_appointments, with_department
from wardlake.functions.measures import sum_counts, zero_if_null
from wardlake.operators.aggregates import count_distinct_ids
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract

log = logging.getLogger(__name__)

FORECAST_STARTS = date(2024, 11, 4)

# All periods are whole weeks to avoid day-of-week bias.
HORIZON_DAYS = 28
RECENT_DAYS = 56
YEAR_DAYS = 364

# The appointment count at which observed data gets the same weight as the hospital-wide prior.
SHRINKAGE_PRIOR_WEIGHT = 300


def daily_demand(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Count distinct appointments per department and date, regardless of status."""
    visits = with_department(
        filter_dated_appointments(appointments).select(
            "appointment_id", "doctor_id", "appointment_date"
        ),
        doctors,
    )
    return count_distinct_ids(
        visits, ["department", "appointment_date"], "appointment_id", "demand"
    )


def forecast_demand(demand: DataFrame, start_date: date) -> DataFrame:
    """Return a daily ``forecast`` per department for the four weeks from ``start_date``, using only earlier data.

    ``baseline`` is a naive forecast: the department's daily mean over the previous four weeks.
    """
    days_ago = F.datediff(F.lit(start_date), "appointment_date")

    def sum_demand(min_days_ago: int, max_days_ago: int) -> Column:
        return sum_counts("demand", days_ago.between(min_days_ago, max_days_ago))

    weekday_cols = [f"weekday_{offset}" for offset in range(7)]
    count_exprs = {
        "last_weeks": sum_demand(1, HORIZON_DAYS),
        "recent": sum_demand(1, RECENT_DAYS),
        "year": sum_demand(1, YEAR_DAYS),
        "recent_a_year_ago": sum_demand(YEAR_DAYS + 1, YEAR_DAYS + RECENT_DAYS),
        "horizon_a_year_ago": sum_demand(YEAR_DAYS - HORIZON_DAYS + 1, YEAR_DAYS),
        "before_that": sum_demand(
            YEAR_DAYS + RECENT_DAYS + 1, YEAR_DAYS + 2 * RECENT_DAYS
        ),
    } | {
        name: sum_counts(
            "demand", (days_ago <= YEAR_DAYS) & (F.pmod(-days_ago, F.lit(7)) == offset)
        )
        for offset, name in enumerate(weekday_cols)
    }
    department_counts = (
        demand.filter(days_ago > 0)
        .groupBy("department")
        .agg(*(c.alias(n) for n, c in count_exprs.items()))
    )
    totals = department_counts.agg(
        *(sum_counts(name).alias(name) for name in count_exprs)
    ).first()

    # If the history starts only a year ago, its ramp-up would look like seasonality. Dampen last year's change
    # according to how close the preceding weeks already were to the same volume.
    seasonal_weight = min(totals.before_that / (totals.recent_a_year_ago + 1), 1)
    horizon_rate = totals.horizon_a_year_ago * RECENT_DAYS / HORIZON_DAYS
    seasonal_factor = (
        (horizon_rate + SHRINKAGE_PRIOR_WEIGHT)
        / (totals.recent_a_year_ago + SHRINKAGE_PRIOR_WEIGHT)
    ) ** seasonal_weight

    expected = F.col("year") * (totals.recent / max(totals.year, 1))
    level = (
        expected
        * (F.col("recent") + SHRINKAGE_PRIOR_WEIGHT)
        / (expected + SHRINKAGE_PRIOR_WEIGHT)
        / RECENT_DAYS
    )
    weekday_shares = [
        (F.col(name) + SHRINKAGE_PRIOR_WEIGHT * (totals[name] + 1) / (totals.year + 7))
        / (F.col("year") + SHRINKAGE_PRIOR_WEIGHT)
        for name in weekday_cols
    ]
    day = F.col("day")
    return department_counts.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1)))
    ).select(
        "department",
        F.date_add(F.lit(start_date), day).alias("forecast_date"),
        (
            level
            * seasonal_factor
            * 7
            * F.get(F.array(*weekday_shares), F.pmod(day, F.lit(7)))
        ).alias("forecast"),
        (F.col("last_weeks") / HORIZON_DAYS).alias("baseline"),
    )


def backtest_demand(
    appointments: DataFrame, doctors: DataFrame, start_date: date = FORECAST_STARTS
) -> DataFrame:
    """Return the forecast from ``start_date`` with the ``actual`` demand, and log the forecast and baseline errors."""
    demand = materialize(daily_demand(appointments, doctors))
    actuals = demand.withColumnRenamed("appointment_date", "forecast_date")
    comparison = materialize(
        forecast_demand(demand, start_date)
        .join(actuals, ["department", "forecast_date"], "left")
        .select(
            "department",
            "forecast_date",
            zero_if_null("demand").alias("actual"),
            "forecast",
            "baseline",
        )
    )
    errors = comparison.agg(
        *(
            F.sum(F.abs(F.col(name) - F.col("actual")))
            for name in ("forecast", "baseline")
        )
    ).first()
    log.info("summed absolute error of the forecast: %s; of the baseline: %s", *errors)
    return comparison.drop("baseline")


def appointment_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily appointments per department for the four weeks from 4 November 2024."""
    silver = open_extract(spark, data_dir).silver
    return backtest_demand(silver.values("appointments"), silver.values("doctors"))
