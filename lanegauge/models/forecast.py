"""Seven-day parcel volume forecast per city."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from lanegauge.functions.rates import safe_divide
from lanegauge.reports.trends import daily_totals
from lanegauge.sources.scratch import materialize

_CITY = "destination_city"
_DAYS_PER_WEEK = 7
# Cap on the weekly growth rate; steeper fitted trends are treated as noise.
_MAX_GROWTH_RATE = 0.05
# Weekly volume at which city and network weekday seasonality are weighted equally.
_SEASONALITY_PRIOR_VOLUME = 20_000.0


def city_volume_forecast(
    metrics: DataFrame, cutoff_date: date, decay: float = 0.7
) -> DataFrame:
    """Return forecast and actual volume per city for the seven days after ``cutoff_date``.

    The forecast is the product of the city's weekly level, its weekday share and network growth.
    The level is exponentially weighted by a factor of ``decay`` per week. Weekday shares of small
    cities are noisy, so they are shrunk toward the network's. Data after the cutoff is used only
    for ``actual_volume``.
    """
    daily = materialize(
        daily_totals(metrics, _CITY).select(
            _CITY, datediff(lit(cutoff_date), "report_day").alias("age"), "phin"
        )
    ).selectExpr(
        "*",
        f"age div {_DAYS_PER_WEEK} AS week",
        f"pmod(-age - 1, {_DAYS_PER_WEEK}) AS slot",
    )
    is_history = col("age") >= 0
    slot = col("slot")
    volume = col("phin")
    weighted_volume = when(
        is_history, greatest(volume, lit(0.0)) * F.pow(lit(decay), "week")
    )

    def sum_by_weekday(value: Column) -> Column:
        totals = (F.sum(when(slot == day, value)) for day in range(_DAYS_PER_WEEK))
        return array(*(coalesce(total, lit(0.0)) for total in totals))

    history_aggs = [
        F.sum(weighted_volume).alias("level"),
        sum_by_weekday(weighted_volume).alias("pattern"),
    ]
    actuals = sum_by_weekday(
        when(col("age").between(-_DAYS_PER_WEEK, -1), volume)
    ).alias("actuals")
    cities = (
        daily.groupBy(_CITY)
        .agg(*history_aggs, actuals)
        .filter(col("level").isNotNull())
    )
    network = daily.agg(struct(*history_aggs)).scalar()
    scale = _next_week_scale(daily.filter(is_history), decay).scalar()

    level = col("level")
    city_weight = level * scale / (level * scale + _SEASONALITY_PRIOR_VOLUME)
    prior = level * coalesce(
        safe_divide(network["pattern"][slot], network["level"]), lit(0.0)
    )
    forecast = scale * (city_weight * col("pattern")[slot] + (1 - city_weight) * prior)
    return cities.select(
        "*", posexplode("actuals").alias("slot", "actual_volume")
    ).select(
        _CITY,
        date_add(lit(cutoff_date), slot + 1).alias("forecast_day"),
        "actual_volume",
        forecast.alias("forecast_volume"),
    )


def _next_week_scale(history: DataFrame, decay: float) -> DataFrame:
    """Compute the factor that scales an exponentially weighted volume sum to next week's volume.

    The factor normalises by the total weight of the weeks with data, then extrapolates a linear
    trend fitted to the network's weekly totals with the same weights.
    """
    weekly = (
        history.groupBy("week")
        .agg(F.sum("phin").alias("volume"))
        .withColumn("weight", F.pow(lit(decay), "week"))
    )

    def weighted_mean(value: Column) -> Column:
        return safe_divide(F.sum(col("weight") * value), F.sum("weight"))

    week, volume = col("week"), col("volume")
    # The week index increases into the past, so negate the slope to get growth over time.
    covariance = weighted_mean(week * volume) - weighted_mean(week) * weighted_mean(
        volume
    )
    slope = -safe_divide(
        covariance, weighted_mean(week * week) - weighted_mean(week) ** 2
    )
    growth = coalesce(safe_divide(slope, weighted_mean(volume)), lit(0.0))
    clamped_growth = least(
        greatest(growth, lit(-_MAX_GROWTH_RATE)), lit(_MAX_GROWTH_RATE)
    )
    trend_factor = greatest(1 + clamped_growth * (weighted_mean(week) + 1), lit(0.0))
    return weekly.agg(
        coalesce(trend_factor / greatest(F.sum("weight"), lit(1.0)), lit(0.0))
    )
