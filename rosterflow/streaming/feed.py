"""End-to-end feed pipelines: from the API to the topic, and from stored responses to the table."""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.errors import CountMismatchError
from rosterflow.maintenance.publishing import CLOCK_SKEW, reconcile_deliveries
from rosterflow.schemas import RESPONSE_SCHEMA
from rosterflow.sinks.files import FileTable
from rosterflow.sources.brokers import DEFAULT_TOPIC, Broker
from rosterflow.sources.files import stream_files
from rosterflow.sources.http import Endpoint, FetchLimits, fetch_and_store, http_get
from rosterflow.streaming.ingest import Ingest
from rosterflow.streaming.landing import landed_rows

logger = logging.getLogger(__name__)


def fetch_and_ingest(
    requests_df: DataFrame,
    ingest: Ingest,
    endpoint: Endpoint = http_get,
    limits: FetchLimits = FetchLimits(),
) -> DataFrame:
    """Call the API, publish the responses, and return each request's outcome reconciled against the topic."""
    responses_path = f"{ingest.folder}/responses"
    responses_df = fetch_and_store(requests_df, responses_path, endpoint, limits).join(
        requests_df, "request_id", "left_semi"
    )
    ingest.run(stream_files(ingest.spark, responses_path, RESPONSE_SCHEMA))

    # A message can't predate its response, so there is no need to scan earlier parts of the topic.
    (first_response_seconds,) = responses_df.select(
        F.unix_seconds(F.coalesce(F.min("received_at"), F.now()))
    ).first()
    since = datetime.fromtimestamp(first_response_seconds, timezone.utc) - CLOCK_SKEW
    return reconcile_deliveries(
        responses_df,
        ingest.broker.read(ingest.spark, [ingest.topic], since, with_headers=True),
    )


@dataclass(frozen=True)
class Feed:
    """Runs the ingest and landing stages. The feed must be the only producer for its topic."""

    responses_path: str
    ingest_folder: str
    broker: Broker
    table: FileTable
    schema: StructType
    topic: str = DEFAULT_TOPIC

    def run(self, spark: SparkSession) -> DataFrame:
        """Publish new responses, land new messages, reconcile the counts and return the table.

        Counts are cumulative across runs, so if a run stops between the two stages, the next one
        catches up.
        """
        ingest = Ingest(spark, self.ingest_folder, self.broker, self.topic)
        ingest.run(stream_files(spark, self.responses_path, RESPONSE_SCHEMA))
        landed_df = self.table.catch_up(
            landed_rows(self.broker.subscribe(spark, [self.topic]), self.schema)
        )

        totals = ingest.totals()
        landed_count = landed_df.count()
        count_diff = landed_count - totals.published
        if count_diff < 0 or (count_diff > 0 and not self.broker.may_redeliver):
            raise CountMismatchError(
                f"{totals.published} messages were published but {landed_count} rows landed"
            )
        if count_diff:
            logger.warning("%d messages were delivered more than once", count_diff)
        logger.info("%s, landed=%d", totals, landed_count)
        return landed_df
