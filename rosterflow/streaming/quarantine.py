"""A landing job that accepts only complete profiles and quarantines all other messages for reprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rosterflow.operators.cleaning import judge, recover_records
from rosterflow.schemas import (
    BINARY,
    ENVELOPE_SCHEMA,
    TIMESTAMP,
    INT,
    LOSSLESS_SCHEMA,
    POSITION_COLUMNS,
    POSITIONED_PROFILE_SCHEMA,
    PROFILE_FIELDS,
    STRING,
    select_fields,
    make_struct,
    with_fields,
)
from rosterflow.sinks.commits import AppendTable
from rosterflow.sinks.files import FileTable

_ROUTED_SCHEMA = with_fields(
    POSITIONED_PROFILE_SCHEMA,
    msg_time=TIMESTAMP,
    msg_value=BINARY,
    verdict=STRING,
    bad_fields=STRING,
    destination=STRING,
)
_RECOVERED_SCHEMA = StructType(
    [
        *select_fields(ENVELOPE_SCHEMA, POSITION_COLUMNS),
        *make_struct(element_no=INT),
        *LOSSLESS_SCHEMA,
    ]
)


class QuarantineRoutingLanding:
    """Routes each message to the ``destination=profiles`` or ``destination=quarantine`` partition.

    One file sink writes both, so each message is parsed once and the two outputs are committed atomically:
    a crash can't leave a message in both or in neither.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.sink = FileTable.under(folder, partition_by=["destination"])
        self.rescued = AppendTable(spark, f"{folder}/rescued", _RECOVERED_SCHEMA)

    def start(
        self, messages_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        is_complete = F.col("verdict") == "landed"
        routed_df = judge(
            messages_df.select(*POSITION_COLUMNS, "msg_time", "msg_value")
        ).withColumns(
            {
                **{name: F.when(is_complete, F.col(name)) for name in PROFILE_FIELDS},
                "msg_value": F.when(~is_complete, F.col("msg_value")),
                "destination": F.when(is_complete, "profiles").otherwise("quarantine"),
            }
        )
        return self.sink.start(routed_df, interval)

    def read(self) -> DataFrame:
        """Return all complete profiles, including those recovered from quarantine."""
        valid_df = (
            self._routed()
            .where(F.col("destination") == "profiles")
            .withColumn("element_no", F.lit(0))
        )
        return valid_df.select(*_RECOVERED_SCHEMA.names).unionByName(
            self.rescued.read()
        )

    def quarantine(self) -> DataFrame:
        """Return the messages still in quarantine, with their raw payload and validation result."""
        quarantined_df = self._routed().where(F.col("destination") == "quarantine")
        unrecovered_df = quarantined_df.join(
            self.rescued.read(), list(POSITION_COLUMNS), "left_anti"
        )
        return unrecovered_df.select(
            *POSITION_COLUMNS, "msg_time", "msg_value", "verdict", "bad_fields"
        )

    def verdicts(self) -> DataFrame:
        """Return the validation result for every message across both outputs."""
        return self._routed().select(*POSITION_COLUMNS, "verdict", "bad_fields")

    def replay(self) -> DataFrame:
        """Decode quarantined messages leniently, append the recovered records, and return all recovered so far.

        Appending a record also excludes its message from the quarantine, so replay is idempotent.
        """
        self.rescued.append(recover_records(self.quarantine()))
        return self.rescued.read()

    def _routed(self) -> DataFrame:
        return self.sink.read(self.spark, _ROUTED_SCHEMA)
