"""Per-account results updated incrementally from the topic.

Late messages are never dropped, so a state store would have to retain every account indefinitely and
would shuffle all messages for a hot key to one task. These jobs pre-aggregate each batch and keep
their state in tables instead. Results are independent of arrival order and batch boundaries.
"""

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.functions.instants import MINUTE, period_index
from rosterflow.functions.profile import has_account
from rosterflow.operators import accounts
from rosterflow.operators.joins import LookupTable
from rosterflow.operators.messages import decode, decode_fields
from rosterflow.operators.ordered import OrderedGroups, lag_row
from rosterflow.schemas import (
    ENVELOPE_SCHEMA,
    TIMESTAMP,
    INT,
    LONG,
    LOSSLESS_SCHEMA,
    POSITION_COLUMNS,
    STRING,
    select_fields,
    make_struct,
    with_fields,
)
from rosterflow.sinks.commits import COMPACTION_INTERVAL, AppendTable, make_upsert_merge
from rosterflow.sinks.history import HistoryIndex, IndexKey, SortedRuns
from rosterflow.storage import discarding_scratch, materialize
from rosterflow.streaming.job import IncrementalMergeJob, TableLoader

_MESSAGE_ORDER = ("msg_time", *POSITION_COLUMNS)


class _AccountResult(IncrementalMergeJob):
    keys = ("username",)


class CurrentProfiles(_AccountResult):
    """Maintains the latest record per account, seeded from the landed history and updated from the topic."""

    schema = with_fields(
        LOSSLESS_SCHEMA,
        updated_at=TIMESTAMP,
        origin=STRING,
        msg_partition=INT,
        msg_offset=LONG,
    )

    def create_from(self, landed_df: DataFrame) -> None:
        """Initialize the table with each account's latest landed row. Subsequent calls are no-ops."""
        fields = [name for name in LOSSLESS_SCHEMA.names if name != "username"]
        latest_df = accounts.current(landed_df, *fields, "landed_at").withColumnRenamed(
            "landed_at", "updated_at"
        )
        null_position = {
            name: F.lit(None).cast(self.schema[name].dataType)
            for name in POSITION_COLUMNS
        }
        self.result.start_with(
            latest_df.withColumns({"origin": F.lit("landed"), **null_position})
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        profiles = decode(stream_df, keep=_MESSAGE_ORDER).where(has_account())
        return profiles.withColumnRenamed("msg_time", "updated_at").withColumn(
            "origin", F.lit("topic")
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        # Landed rows have a null partition and offset, which sort first, so messages take precedence on timestamp ties.
        record = F.struct(*(name for name in self.schema.names if name != "username"))
        latest_record = F.max_by(record, F.struct("updated_at", *POSITION_COLUMNS))
        return (
            partials_df.groupBy("username")
            .agg(latest_record.alias("newest"))
            .select("username", "newest.*")
        )

    def read(self) -> DataFrame:
        return super().read().drop(*POSITION_COLUMNS)


class NewAccounts(_AccountResult):
    """Tracks accounts on the topic that are absent from a landed table, each with its first message.

    ``load_landed`` returns that table, which must not be populated from the same messages. It is read as of job start.
    Its usernames are stored as a sorted run, once per set of input files, and each batch looks up only its own keys.
    """

    schema = make_struct(
        username=STRING,
        first_seen=TIMESTAMP,
        email=STRING,
        nation=STRING,
        messages=LONG,
        msg_partition=INT,
        msg_offset=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_landed: TableLoader,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, folder, fold_every)
        self.load_landed = load_landed
        self._known = SortedRuns(
            spark, f"{folder}/known", make_struct(username=STRING), IndexKey("username")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        profiles = decode_fields(
            stream_df, ["username", "email", "nation"], keep=_MESSAGE_ORDER
        ).where(has_account())
        return profiles.withColumnRenamed("msg_time", "first_seen").withColumn(
            "messages", F.lit(1)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with discarding_scratch():
            batch_accounts = materialize(self.merge(batch_df), "seen-accounts")
            known_accounts = self._known.matching(batch_accounts, [self._known_run])
            self.result.merge_in(
                batch_accounts.join(known_accounts, "username", "left_anti"), batch_id
            )

    @cached_property
    def _known_run(self) -> int:
        landed_df = self.load_landed()
        snapshot_key = "\n".join(sorted(landed_df.inputFiles())) or uuid.uuid4().hex
        run_id = int.from_bytes(hashlib.sha256(snapshot_key.encode()).digest()[:7])
        self._known.write(
            landed_df.where(has_account()).select("username").distinct(), run_id
        )
        return run_id

    def merge(self, partials_df: DataFrame) -> DataFrame:
        first_message = F.min(
            F.struct("first_seen", *POSITION_COLUMNS, "email", "nation")
        )
        merged_df = partials_df.groupBy("username").agg(
            first_message.alias("first"), F.sum("messages").alias("messages")
        )
        return merged_df.select("username", "first.*", "messages")

    def read(self) -> DataFrame:
        return super().read().drop(*POSITION_COLUMNS)


class AccountBursts(_AccountResult):
    """Sessionizes each account's messages into bursts with no gap longer than ``gap_seconds``."""

    schema = make_struct(
        username=STRING, burst_start=TIMESTAMP, burst_end=TIMESTAMP, messages=LONG
    )
    gap_seconds = 30 * MINUTE

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_fields(stream_df, ["username"], keep=["msg_time"]).where(
            has_account()
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Messages in the same time bucket of gap_seconds always belong to one burst. Pre-aggregating them
        # limits the window below to 48 rows per account per day, regardless of message volume.
        time_buckets = batch_df.groupBy(
            "username", period_index("msg_time", self.gap_seconds)
        ).agg(
            F.min("msg_time").alias("burst_start"),
            F.max("msg_time").alias("burst_end"),
            F.count("*").alias("messages"),
        )
        self.result.merge_in(self.merge(time_buckets), batch_id)

    def merge(self, partials_df: DataFrame) -> DataFrame:
        account_window = Window.partitionBy("username").orderBy("burst_start")
        max_previous_end = F.max("burst_end").over(
            account_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            F.unix_micros("burst_start") - F.unix_micros(max_previous_end)
            > self.gap_seconds * 1_000_000
        )
        flagged_df = partials_df.withColumn("after_gap", exceeds_gap)
        numbered_df = flagged_df.withColumn(
            "burst_no", F.count_if("after_gap").over(account_window)
        )
        return numbered_df.groupBy("username", "burst_no").agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("messages").alias("messages"),
        )


class ContactChanges(_AccountResult):
    """Maintains a change log of each account's email and phone, ordered by message time.

    A late message can add a change and alter or cancel the next one, so ``sightings`` retains every observation
    of both fields. Each batch is sorted together with the potentially adjacent observations, and upserts
    only entries that are new or have a new predecessor. A cancelled entry has equal old and new values.
    """

    fields = ("email", "phone")
    schema = StructType(
        [
            *select_fields(ENVELOPE_SCHEMA, POSITION_COLUMNS),
            *make_struct(
                field_name=STRING,
                username=STRING,
                changed_at=TIMESTAMP,
                old_value=STRING,
                new_value=STRING,
            ),
        ]
    )

    def __init__(
        self, spark: SparkSession, folder: str, fold_every: int = COMPACTION_INTERVAL
    ):
        super().__init__(spark, folder, fold_every)
        observation_schema = StructType(
            [
                *select_fields(ENVELOPE_SCHEMA, _MESSAGE_ORDER),
                *select_fields(LOSSLESS_SCHEMA, ["username", *self.fields]),
            ]
        )
        self.sightings = AppendTable(spark, f"{folder}/sightings", observation_schema)
        self._history = HistoryIndex(
            self.sightings,
            f"{folder}/index",
            observation_schema.names,
            IndexKey("username"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_fields(
            stream_df, ["username", *self.fields], keep=_MESSAGE_ORDER
        ).where(has_account())

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sightings.append(batch_df, batch_id)
        new_df = self.sightings.read_batch(batch_id)
        with discarding_scratch():
            values_df = self._values(new_df).withColumn("is_new", F.lit(True))
            if batch_id > 0:
                history_df = materialize(
                    self._neighbours(new_df, self._history.matching(new_df, batch_id)),
                    "sightings",
                )
                values_df = values_df.unionByName(
                    history_df.withColumn("is_new", F.lit(False))
                )
            self.result.merge_in(self._changed_entries(values_df), batch_id)

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return make_upsert_merge([*POSITION_COLUMNS, "field_name"])(partials_df).where(
            F.col("old_value") != F.col("new_value")
        )

    def _values(self, observations: DataFrame) -> DataFrame:
        """Unpivot to one row per observation and non-null field."""
        id_columns = [name for name in observations.columns if name not in self.fields]
        return observations.unpivot(
            id_columns, list(self.fields), "field_name", "new_value"
        ).dropna(subset="new_value")

    def _neighbours(self, new_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Return historical values at or after each account's earliest new message, plus each field's preceding value."""
        affected_accounts = LookupTable(
            new_df.groupBy("username").agg(F.min("msg_time").alias("since")),
            ["username"],
        )
        values_df = self._values(affected_accounts.join(history_df, "inner"))
        position_if_recent = F.when(
            F.col("msg_time") >= F.col("since"), F.struct(*POSITION_COLUMNS)
        )
        groups = values_df.groupBy("username", "field_name", position_if_recent)
        latest_value = F.max(F.struct(*_MESSAGE_ORDER, "new_value"))
        return groups.agg(latest_value.alias("last")).select(
            "username", "field_name", "last.*"
        )

    def _changed_entries(self, values_df: DataFrame) -> DataFrame:
        ordered_groups = OrderedGroups.of(
            values_df, ["username", "field_name"], _MESSAGE_ORDER
        )
        lagged_df = ordered_groups.add(before=lag_row("new_value", "is_new")).rows()
        is_change = F.col("before.new_value") != F.col("new_value")
        changed_df = lagged_df.where(
            F.when(F.col("is_new"), is_change).otherwise(F.col("before.is_new"))
        )
        return changed_df.withColumns(
            {"changed_at": F.col("msg_time"), "old_value": F.col("before.new_value")}
        )
