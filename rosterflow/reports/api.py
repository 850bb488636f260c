"""Reports on profile API availability and latency, and on ingest schedule adherence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.instants import (
    HOUR,
    MINUTE,
    millis_between,
    period_index,
    period_start,
)
from rosterflow.functions.numbers import sum_if
from rosterflow.operators.joins import LookupTable
from rosterflow.operators.ordered import (
    OrderedGroups,
    preceding_max,
    lag_row,
    running_sum,
)
from rosterflow.operators.responses import parse
from rosterflow.storage import materialize

# Request Timeout, Too Early and Too Many Requests: transient client errors where a retry may succeed.
_RETRYABLE_CLIENT_ERRORS = (408, 425, 429)


def compute_hourly_health(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the success rate and exact median and p95 latency per endpoint and request hour.

    Quantiles come from a histogram with one row per distinct latency in milliseconds, which avoids
    sorting every call in a high-traffic hour.
    """
    group_keys = ["url", "hour"]
    latency_ms = F.when(
        F.col("status").isNotNull(), millis_between("requested_at", "received_at")
    )
    calls = _join_responses(requests, responses).withColumns(
        {"hour": period_index("requested_at", HOUR), "wait": latency_ms}
    )
    histogram = calls.groupBy(*group_keys, "wait").agg(
        F.count("*").alias("requests"),
        F.count("wait").alias("answered"),
        F.count_if(F.col("status") == 200).alias("ok"),
    )
    hour_window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("answered").over(hour_window.orderBy("wait")),
            "total": F.sum("answered").over(hour_window),
        }
    )

    def quantile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("total") * percent, F.col("wait"))
        )

    hourly_stats = cumulative_counts.groupBy(*group_keys).agg(
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        F.sum("requests").alias("requests"),
        F.sum("answered").alias("answered"),
        F.sum("ok").alias("ok"),
        (F.sum("ok") / F.sum("requests")).alias("ok_share"),
        quantile(50).alias("median_wait_ms"),
        quantile(95).alias("p95_wait_ms"),
    )
    return hourly_stats.drop("hour")


def detect_outages(
    requests: DataFrame, responses: DataFrame, slot_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Detect periods in which most calls failed, and count the affected ingest runs.

    An outage is a sequence of time slots with a failure rate above 50%. A healthy slot ends it; an empty one doesn't.
    """
    calls = _join_responses(requests, responses).withColumn(
        "slot", period_index("requested_at", slot_seconds)
    )
    slot_run_counts = calls.groupBy("slot", "run_id").agg(
        F.count("*").alias("requests"),
        F.count_if(~F.col("status").eqNullSafe(200)).alias("failed"),
    )
    slot_run_counts = materialize(slot_run_counts, "calls-per-slot")

    # Gaps and islands: failing slots in the same outage share a running count of healthy slots.
    slots = slot_run_counts.groupBy("slot").agg(
        (F.sum("failed") * 2 <= F.sum("requests")).alias("is_good")
    )
    with_outage_id = (
        OrderedGroups.of(slots, [], ["slot"])
        .add(outage=running_sum(F.col("is_good").cast("int")))
        .rows()
    )
    failing_slots = materialize(
        with_outage_id.where(~F.col("is_good")).select("slot", "outage"), "bad-slots"
    )

    outage_slot_counts = LookupTable(failing_slots, ["slot"]).join(
        slot_run_counts, "inner"
    )
    run_counts = outage_slot_counts.groupBy("outage", "run_id").agg(
        F.sum("requests").alias("requests"), F.sum("failed").alias("failed")
    )
    totals = run_counts.groupBy("outage").agg(
        F.sum("requests").alias("requests"),
        F.sum("failed").alias("failed"),
        sum_if(F.col("failed") > 0, F.lit(1)).alias("runs_hit"),
    )
    periods = failing_slots.groupBy("outage").agg(
        period_start(F.min("slot"), slot_seconds).alias("outage_start"),
        period_start(F.max("slot") + 1, slot_seconds).alias("outage_end"),
        F.count("*").alias("bad_slots"),
    )
    return periods.join(totals, "outage").drop("outage")


def find_retryable_calls(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return calls that failed with a transient ``cause``, as a requests table to fetch into a new directory.

    The causes are ``never_stored``, ``no_reply``, ``bad_body``, ``server_error`` and ``try_later``. Permanent
    errors and well-formed responses with no results are excluded, since a retry would fail again.
    """
    status, reason = F.col("status"), F.col("reason")
    parsed_responses = (
        parse(responses)
        .select("request_id", "status", "reason", F.lit(True).alias("is_stored"))
        .distinct()
    )
    cause = (
        F.when(F.col("is_stored").isNull(), "never_stored")
        .when(reason.isin("no_reply", "bad_body"), reason)
        .when(status.between(500, 599), "server_error")
        .when(status.isin(*_RETRYABLE_CLIENT_ERRORS), "try_later")
    )
    calls = requests.join(parsed_responses, "request_id", "left")
    return calls.select(
        "request_id", "url", "run_id", "status", cause.alias("cause")
    ).dropna(subset="cause")


def audit_run_schedule(
    requests: DataFrame, interval_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Check each ingest run, measured from its first call to its last, for overlaps and missed intervals.

    ``overlap_ms`` is how long earlier runs continued after this one started. ``missed_before`` is the
    number of scheduled intervals since the previous run in which no run started.
    """
    runs = requests.groupBy("run_id").agg(
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
        F.count("*").alias("calls"),
    )
    ordered_runs = OrderedGroups.of(
        materialize(runs, "runs"), [], ["started_at", "run_id"]
    )
    with_previous = ordered_runs.add(
        before=lag_row("started_at"), busy_until=preceding_max(F.col("ended_at"))
    ).rows()
    slot, previous_slot = (
        period_index(start_column, interval_seconds)
        for start_column in ("started_at", "before.started_at")
    )
    return with_previous.select(
        *runs.columns,
        F.greatest(millis_between("started_at", "busy_until"), F.lit(0)).alias(
            "overlap_ms"
        ),
        F.greatest(slot - previous_slot - 1, F.lit(0)).alias("missed_before"),
    )


def _join_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each request to the ``status`` and ``received_at`` of its response."""
    deduplicated = responses.groupBy("request_id").agg(
        *(F.max(name).alias(name) for name in ("status", "received_at"))
    )
    return requests.join(deduplicated, "request_id", "left")
