"""Forecast the number of rows landed per hour.

Hourly volume is modelled as a weekly level times an hour-of-week seasonal factor. The level is a linear
trend fitted to the weekly means, with recent weeks weighted more heavily. Ingestion stalls barely affect
a weekly mean because the backlog lands soon after. The seasonal factors use a trimmed mean that excludes
each hour's lowest and highest week.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.instants import HOUR, period_start
from rosterflow.functions.numbers import floor_div, sum_if
from rosterflow.reports.quality import compute_hourly_volume
from rosterflow.storage import materialize

HOURS_PER_WEEK = 168

_WEEKLY_DECAY = 0.75
_MIN_WEEKS_FOR_TREND = 3
_MIN_WEEKS_FOR_TRIMMING = 4


def forecast_week(landed: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast the 168 hours starting at ``cutoff``, using only rows landed before it.

    ``cutoff`` must be on an hour boundary. Each forecast row also includes the actual count and, as a
    baseline, the count for the same hour of the previous week.
    """
    cutoff_hour = int(cutoff.timestamp()) // HOUR
    hour_offset = F.col("hour") - cutoff_hour
    hourly = compute_hourly_volume(landed).select(
        floor_div(hour_offset, HOURS_PER_WEEK).alias("week"),
        F.pmod(hour_offset, F.lit(HOURS_PER_WEEK)).alias("slot"),
        "rows",
    )
    hourly = materialize(hourly, "hourly-volume")
    history = _fill_missing_hours(hourly.where(F.col("week") < 0))

    observed = hourly.groupBy("slot").agg(
        sum_if(F.col("week") == 0, "rows").alias("actual_rows"),
        sum_if(F.col("week") == -1, "rows").alias("week_before_rows"),
    )
    slots = landed.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF("slot")
    slot_stats = slots.join(observed, "slot", "left").join(
        _compute_seasonal_factors(history), "slot", "left"
    )
    return slot_stats.fillna(
        {"actual_rows": 0, "week_before_rows": 0, "factor": 1.0}
    ).select(
        period_start(F.col("slot") + cutoff_hour, HOUR).alias("hour_start"),
        "actual_rows",
        "week_before_rows",
        (F.col("factor") * _forecast_level(history)).alias("forecast_rows"),
    )


def _fill_missing_hours(history: DataFrame) -> DataFrame:
    """Zero-fill missing hours between the first observed hour and the cutoff."""
    start = history.select(
        F.min(F.col("week") * HOURS_PER_WEEK + F.col("slot")).alias("start")
    )
    weeks = start.withColumn(
        "week",
        F.explode(F.sequence(floor_div(F.col("start"), HOURS_PER_WEEK), F.lit(-1))),
    )
    first_slot = F.greatest(F.col("start") - F.col("week") * HOURS_PER_WEEK, F.lit(0))
    hours = weeks.select(
        "week",
        F.explode(F.sequence(first_slot, F.lit(HOURS_PER_WEEK - 1))).alias("slot"),
    )
    return hours.join(history, ["week", "slot"], "left").fillna({"rows": 0})


def _compute_seasonal_factors(history: DataFrame) -> DataFrame:
    ratios = history.withColumn(
        "ratio", F.try_divide("rows", F.avg("rows").over(Window.partitionBy("week")))
    )
    week_count = F.count("ratio")
    trimmed_mean = F.greatest(
        F.sum("ratio") - F.min("ratio") - F.max("ratio"), F.lit(0.0)
    ) / (week_count - 2)
    factor = F.when(week_count >= _MIN_WEEKS_FOR_TRIMMING, trimmed_mean).otherwise(
        F.avg("ratio")
    )
    return ratios.groupBy("slot").agg(factor.alias("factor"))


def _forecast_level(history: DataFrame) -> Column:
    """Forecast the mean rows per hour in week 0 using weighted least squares."""
    week, level = F.col("week"), F.col("level")
    weight = F.count("*") * F.pow(F.lit(_WEEKLY_DECAY), -week)
    weekly_levels = history.groupBy("week").agg(
        F.avg("rows").alias("level"), weight.alias("weight")
    )

    def wavg(value: Column) -> Column:
        return F.sum(value * F.col("weight")) / F.sum("weight")

    slope = (wavg(week * level) - wavg(week) * wavg(level)) / (
        wavg(week * week) - wavg(week) * wavg(week)
    )
    trend = F.when(F.count("*") >= _MIN_WEEKS_FOR_TREND, slope).otherwise(0.0)
    return weekly_levels.select(
        F.greatest(wavg(level) - trend * wavg(week), F.lit(0.0))
    ).scalar()
