"""Reports on the health of the API, the topic and the landed table."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators.messages import decode_fields
from rosterflow.reports import api, delivery, drift, exposure, quality, sketches, topic
from rosterflow.sources.tables import TableReader


def api_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly success rate and response latency per endpoint."""
    tables = TableReader(spark, data_dir)
    return api.compute_hourly_health(tables["fetch_requests"], tables["api_responses"])


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which most API requests failed, and report the affected runs."""
    tables = TableReader(spark, data_dir)
    return api.detect_outages(tables["fetch_requests"], tables["api_responses"])


def calls_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls with potentially transient failures as a table of requests to retry."""
    tables = TableReader(spark, data_dir)
    return api.find_retryable_calls(
        tables["fetch_requests"], tables.for_parsing("api_responses")
    )


def ingest_run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingestion run's overlap with earlier runs and the scheduled runs missed before it."""
    return api.audit_run_schedule(TableReader(spark, data_dir)["fetch_requests"])


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in the API responses, and when each was first seen."""
    return drift.summarize_response_leaves(
        TableReader(spark, data_dir).for_parsing("api_responses")
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful deliveries by topic partition and failed deliveries by error."""
    return delivery.summary(TableReader(spark, data_dir)["delivery_receipts"])


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find acknowledged messages missing from the topic, and topic messages that were never acknowledged."""
    tables = TableReader(spark, data_dir)
    return delivery.reconcile_receipts(
        tables["delivery_receipts"], tables["topic_messages"]
    )


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery latency per topic and producer."""
    return delivery.estimate_latency_quantiles(
        TableReader(spark, data_dir)["delivery_receipts"]
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing from the log."""
    return topic.find_offset_gaps(TableReader(spark, data_dir)["topic_messages"])


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily volume, peak throughput and skew for each topic partition."""
    return topic.measure_partition_load(TableReader(spark, data_dir)["topic_messages"])


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages to help choose a watermark."""
    return topic.measure_lateness(TableReader(spark, data_dir)["topic_messages"])


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages delivered more than once, per topic and day."""
    return topic.count_redeliveries(TableReader(spark, data_dir)["topic_messages"])


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys and types that producers send, including those dropped during landing."""
    return drift.summarize_message_keys(
        TableReader(spark, data_dir).for_parsing("topic_messages")
    )


def declared_schema_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per field that were sent but land as null under the declared or the lossless schema."""
    return drift.count_schema_losses(TableReader(spark, data_dir).profile_messages())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each landed column for nulls, blanks, distinct values, skew and lengths."""
    return quality.compute_column_stats(TableReader(spark, data_dir)["landed_profiles"])


def validate_landed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the basic data quality rules in the landed table."""
    return quality.find_violations(TableReader(spark, data_dir)["landed_profiles"])


def daily_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the nation, gender and age distributions against the preceding week."""
    return quality.measure_distribution_drift(
        TableReader(spark, data_dir)["landed_profiles"]
    )


def landing_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drops and spikes in hourly landing volume, compared with the same hour on earlier days."""
    return quality.detect_volume_anomalies(
        TableReader(spark, data_dir)["landed_profiles"]
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames, emails and phone numbers that appear in at least 1% of rows."""
    return sketches.find_frequent_values(
        TableReader(spark, data_dir)["landed_profiles"]
    )


def postcode_hash_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many landed postcode hashes can be reversed using a list of known postcodes."""
    tables = TableReader(spark, data_dir)
    return exposure.measure_postcode_hash_exposure(
        tables["landed_profiles"], tables["postal_places"]
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many accounts could be re-identified from city, gender and age."""
    return exposure.measure_reidentification_risk(
        TableReader(spark, data_dir)["landed_profiles"]
    )


def erasure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that still match each erasure request in the landed table, the legacy table and the topic log."""
    tables = TableReader(spark, data_dir)
    messages = decode_fields(
        tables.for_parsing("topic_messages"), ["username", "email"], keep=()
    )
    stores = {
        "landed": tables["landed_profiles"],
        "legacy": tables["legacy_profiles"],
        "topic": messages,
    }
    return exposure.count_rows_per_erasure(tables["erasure_requests"], stores)
