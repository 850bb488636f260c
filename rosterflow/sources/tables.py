"""Read the feed's tables from a folder where each is stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow import schemas
from rosterflow.sources.brokers import DEFAULT_TOPIC, FolderBroker
from rosterflow.sources.files import repartition_small_file, stream_files

SCHEMAS: dict[str, StructType] = {
    "fetch_requests": schemas.REQUEST_SCHEMA,
    "api_responses": schemas.RESPONSE_SCHEMA,
    "topic_messages": schemas.ENVELOPE_SCHEMA,
    "delivery_receipts": schemas.RECEIPT_SCHEMA,
    "landed_profiles": schemas.LANDED_SCHEMA,
    "legacy_profiles": schemas.DECLARED_SCHEMA,
    "erasure_requests": schemas.ERASURE_REQUEST_SCHEMA,
    "countries": schemas.COUNTRY_SCHEMA,
    "postal_places": schemas.POSTAL_PLACE_SCHEMA,
}


@dataclass(frozen=True)
class TableReader:
    """Reads the tables in :data:`SCHEMAS` with their declared schemas. Each table is a file or a folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def for_parsing(self, name: str) -> DataFrame:
        """Read a table with enough partitions for a batch job that parses all of its JSON."""
        return repartition_small_file(self[name], self.path(name))

    def stream(self, name: str) -> DataFrame:
        return stream_files(self.spark, self.path(name), SCHEMAS[name])

    @property
    def broker(self) -> FolderBroker:
        """A broker backed by the exported ``topic_messages`` log."""
        return FolderBroker(self.path("topic_messages"))

    def profile_stream(self) -> DataFrame:
        """Read the main profile topic as a streaming DataFrame."""
        return self.broker.subscribe(self.spark, [DEFAULT_TOPIC])

    def profile_messages(self) -> DataFrame:
        """Read the main profile topic as a batch DataFrame."""
        return self.for_parsing("topic_messages").where(F.col("topic") == DEFAULT_TOPIC)
