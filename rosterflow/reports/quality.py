"""Data quality reports on the landed table: column statistics, rule violations, drift and volume anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rosterflow.functions.hashing import hash_text_columns
from rosterflow.functions.instants import HOUR, period_index, period_start, utc_date
from rosterflow.functions.numbers import sum_if
from rosterflow.functions.profile import (
    any_field_matches,
    has_one_at_sign,
    is_plausible_age,
)
from rosterflow.schemas import (
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    LOSSLESS_SCHEMA,
    PROFILE_FIELDS,
    STRING,
    STRING_FIELDS,
)
from rosterflow.storage import materialize

_DAYS_PER_WEEK = 7

# All fields are unpivoted into three value columns, one per type family, so one aggregation can count them.
_SLOT_TYPES = {"text": STRING, "whole": LONG, "real": DOUBLE}
_SLOT_BY_TYPE = {STRING: "text", INT: "whole", TIMESTAMP: "whole", DOUBLE: "real"}


def compute_column_stats(landed: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts, top value frequency and length range per profile field.

    All statistics are derived from per-field value counts computed in a single scan.
    """

    def to_value_struct(field_index: int, field: StructField) -> Column:
        value = (
            F.unix_micros(field.name)
            if field.dataType == TIMESTAMP
            else F.col(field.name)
        )
        slots = dict.fromkeys(_SLOT_TYPES, F.lit(None)) | {
            _SLOT_BY_TYPE[field.dataType]: value
        }
        typed_slots = (
            slots[slot].cast(data_type).alias(slot)
            for slot, data_type in _SLOT_TYPES.items()
        )
        return F.struct(F.lit(field_index).alias("field_no"), *typed_slots)

    unpivoted = landed.select(
        F.inline(
            F.array(
                *(
                    to_value_struct(field_index, field)
                    for field_index, field in enumerate(LOSSLESS_SCHEMA)
                )
            )
        )
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("rows"))
    all_fields = landed.sparkSession.range(
        len(LOSSLESS_SCHEMA), numPartitions=1
    ).select(F.col("id").cast("int").alias("field_no"), F.lit(0).alias("rows"))

    field_name = F.lit(list(PROFILE_FIELDS))[F.col("field_no")]
    is_null = F.col("text").isNull() & F.col("whole").isNull() & F.col("real").isNull()
    by_field = value_counts.unionByName(all_fields, allowMissingColumns=True).groupBy(
        "field_no"
    )
    return by_field.agg(
        field_name.alias("field_name"),
        F.sum("rows").alias("total_rows"),
        sum_if(is_null, "rows").alias("null_rows"),
        F.count_if(~is_null).alias("distinct_values"),
        F.max(F.when(is_null, 0).otherwise(F.col("rows"))).alias("top_value_rows"),
        F.when(
            field_name.isin(*STRING_FIELDS), sum_if(F.trim("text") == "", "rows")
        ).alias("blank_rows"),
        F.min(F.length("text")).alias("min_length"),
        F.max(F.length("text")).alias("max_length"),
    ).drop("field_no")


def find_violations(landed: DataFrame) -> DataFrame:
    """Return one row per ``record_id`` and data quality rule that it violates."""
    email = F.col("email")
    rules = {
        "missing_field": any_field_matches(lambda field: field.isNull()),
        "bad_email": ~has_one_at_sign(email) | email.contains(" "),
        "bad_age": ~is_plausible_age(),
        "bad_coordinates": ~F.col("latitude").between(-90, 90)
        | ~F.col("longitude").between(-180, 180),
        "future_registration": F.col("registered_date") > F.col("landed_at"),
    }
    rule_results = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    violations = landed.select(
        "record_id", F.explode(rule_results).alias("rule_name")
    ).dropna()

    # Hash the text columns to avoid shuffling them. Joining on ID rather than content avoids skew from large duplicate groups.
    non_string_fields = [name for name in PROFILE_FIELDS if name not in STRING_FIELDS]
    by_content = landed.groupBy(
        "landed_at", *non_string_fields, hash_text_columns(STRING_FIELDS)
    )
    canonical_ids = by_content.agg(F.min("record_id").alias("record_id"))
    duplicates = landed.select("record_id").join(
        canonical_ids, "record_id", "left_anti"
    )
    return violations.union(duplicates.withColumn("rule_name", F.lit("repeated_row")))


def measure_distribution_drift(
    landed: DataFrame, fields: tuple[str, ...] = ("nation", "gender", "age")
) -> DataFrame:
    """Compute the total variation distance between each day's value distribution and the previous seven days'."""
    with_day = landed.select(
        utc_date("landed_at").alias("day"),
        *(F.col(name).cast("string") for name in fields)
    )
    unpivoted = with_day.unpivot("day", list(fields), "field_name", "value")
    daily_counts = materialize(
        unpivoted.groupBy("day", "field_name", "value").count(), "daily-mix"
    )

    group_keys = ["landed_date", "field_name"]
    is_current_day = F.col("later") == 0
    with_day_offsets = daily_counts.withColumn(
        "later", F.explode(F.lit(list(range(_DAYS_PER_WEEK + 1))))
    )
    value_counts = with_day_offsets.groupBy(
        F.date_add("day", "later").alias("landed_date"), "field_name", "value"
    ).agg(
        sum_if(is_current_day, "count").alias("on_day"),
        sum_if(~is_current_day, "count").alias("in_baseline"),
    )
    totals = value_counts.groupBy(*group_keys).agg(
        F.sum("on_day").alias("day_rows"), F.sum("in_baseline").alias("baseline_rows")
    )
    comparable_counts = value_counts.join(
        totals.where((F.col("day_rows") > 0) & (F.col("baseline_rows") > 0)), group_keys
    )

    share_difference = F.abs(
        F.col("on_day") / F.col("day_rows")
        - F.col("in_baseline") / F.col("baseline_rows")
    )
    return comparable_counts.groupBy(*group_keys, "day_rows", "baseline_rows").agg(
        F.least(F.sum(share_difference) / 2, F.lit(1.0)).alias("drift"),
        F.count_if(F.col("in_baseline") == 0).alias("new_values"),
    )


def compute_hourly_volume(landed: DataFrame) -> DataFrame:
    """Count the ``rows`` landed per ``hour`` (hours since the epoch), omitting empty hours."""
    return landed.groupBy(period_index("landed_at", HOUR).alias("hour")).agg(
        F.count("*").alias("rows")
    )


def detect_volume_anomalies(landed: DataFrame, factor: int = 3) -> DataFrame:
    """Flag hours whose row count is more than ``factor`` times above or below the baseline.

    The baseline is the median count for the same hour of day over the previous seven days.
    """
    hourly_counts = compute_hourly_volume(landed)
    hour_range = hourly_counts.select(
        (F.min("hour") + 24 * _DAYS_PER_WEEK).alias("first"),
        F.max("hour").alias("last"),
    )
    hour_range = hour_range.where(F.col("first") <= F.col("last"))
    day_starts = hour_range.withColumn(
        "start", F.explode(F.sequence("first", "last", F.lit(24)))
    )
    hour_spine = day_starts.select(
        F.explode(F.sequence("start", F.least(F.col("start") + 23, "last"))).alias(
            "hour"
        )
    )

    with_day_offsets = hourly_counts.withColumn(
        "later", F.explode(F.lit(list(range(_DAYS_PER_WEEK + 1))))
    )
    previous_counts = F.sort_array(
        F.collect_list(F.when(F.col("later") > 0, F.col("rows"))), asc=False
    )
    counts = with_day_offsets.groupBy(
        (F.col("hour") + 24 * F.col("later")).alias("hour")
    ).agg(
        sum_if(F.col("later") == 0, "rows").alias("landed_rows"),
        F.get(previous_counts, _DAYS_PER_WEEK // 2).alias("usual_rows"),
    )

    row_count = F.col("landed_rows")
    baseline = F.col("usual_rows")
    alert = F.when(factor * row_count < baseline, "low").when(
        (baseline > 0) & (row_count > factor * baseline), "high"
    )
    filled_counts = hour_spine.join(counts, "hour", "left").fillna(0)
    return filled_counts.select(
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        row_count,
        baseline,
        alert.alias("alert"),
    )
