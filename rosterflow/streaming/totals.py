"""Streaming aggregations over the topic, updated incrementally as messages arrive."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.functions.instants import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    utc_date,
)
from rosterflow.operators.messages import decode_fields, with_readable_flag
from rosterflow.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    ENVELOPE_SCHEMA,
    TIMESTAMP,
    INT,
    LONG,
    POSITION_COLUMNS,
    STRING,
    select_fields,
    make_struct,
)
from rosterflow.sinks.commits import COMPACTION_INTERVAL, AppendTable, make_upsert_merge
from rosterflow.sinks.history import HistoryIndex, IndexKey
from rosterflow.storage import literal_row
from rosterflow.streaming.job import IncrementalMergeJob, StreamJob


class _StatefulAggregation(IncrementalMergeJob):
    """A streaming aggregation with few enough groups to keep in Spark's state store indefinitely."""

    output_mode = "update"

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return make_upsert_merge(self.keys)(partials_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.result.merge_in(batch_df, batch_id):
            _replay_batch_for_state(batch_df)


class NationTotals(_StatefulAggregation):
    """Computes message counts and age statistics per nation and gender."""

    keys = ("nation", "gender")
    schema = make_struct(
        nation=STRING,
        gender=STRING,
        messages=LONG,
        with_age=LONG,
        min_age=INT,
        max_age=INT,
        mean_age=DOUBLE,
        last_msg_time=TIMESTAMP,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        profiles_df = decode_fields(stream_df, [*self.keys, "age"], keep=["msg_time"])
        return profiles_df.groupBy(*self.keys).agg(
            F.count("*").alias("messages"),
            F.count("age").alias("with_age"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.avg("age").alias("mean_age"),
            F.max("msg_time").alias("last_msg_time"),
        )


class MalformedMessageAlerts(_StatefulAggregation):
    """Computes the malformed message rate over a one-hour sliding window and flags rates above 10%.

    There is no watermark, so late messages are counted. The state grows by 96 small rows a day.
    """

    keys = ("window_start",)
    schema = make_struct(
        window_start=TIMESTAMP,
        messages=LONG,
        unreadable=LONG,
        unreadable_share=DOUBLE,
        alert=BOOLEAN,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window_groups = with_readable_flag(stream_df, keep=["msg_time"]).groupBy(
            F.window("msg_time", "1 hour", "15 minutes")
        )
        counts_df = window_groups.agg(
            F.count("*").alias("messages"),
            F.count_if(~F.col("readable")).alias("unreadable"),
        )
        message_count = F.col("messages")
        malformed_count = F.col("unreadable")
        return counts_df.select(
            F.col("window.start").alias("window_start"),
            message_count,
            malformed_count,
            (malformed_count / message_count).alias("unreadable_share"),
            (malformed_count * 10 > message_count).alias("alert"),
        )


class WindowCounts(IncrementalMergeJob):
    """Counts messages and exact distinct usernames per nation in five-minute windows, including arbitrarily late data.

    The ``members`` table tracks the usernames seen in each window. A batch counts only the usernames
    that are new to that window and nation, so the partial results are additive.
    """

    schema = make_struct(
        window_start=TIMESTAMP, nation=STRING, messages=LONG, usernames=LONG
    )
    keys = ("window_start",)
    window_seconds = 5 * MINUTE

    def __init__(
        self, spark: SparkSession, folder: str, fold_every: int = COMPACTION_INTERVAL
    ):
        super().__init__(spark, folder, fold_every)
        members_schema = make_struct(
            window_start=TIMESTAMP,
            nation=STRING,
            username=STRING,
            messages=LONG,
            is_new=BOOLEAN,
            msg_date=DATE,
        )
        self.members = AppendTable(
            spark, f"{folder}/members", members_schema, partition_by=["msg_date"]
        )
        lookup_columns = ["window_start", "nation", "username", "msg_date"]
        self._history = HistoryIndex(
            self.members,
            f"{folder}/index",
            lookup_columns,
            IndexKey("window_start", is_instant=True),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window_start = period_start(
            period_index("msg_time", self.window_seconds), self.window_seconds
        )
        profiles_df = decode_fields(
            stream_df, ["nation", "username"], keep=["msg_time"]
        )
        return profiles_df.select(
            window_start.alias("window_start"),
            "nation",
            "username",
            utc_date(window_start).alias("msg_date"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        occurrences_df = batch_df.withColumns(
            {"messages": F.lit(1), "is_new": F.lit(True)}
        )
        if batch_id > 0:
            history_df = self._history.matching(batch_df, batch_id)
            occurrences_df = occurrences_df.unionByName(
                history_df.withColumns({"messages": F.lit(0), "is_new": F.lit(False)})
            )
        members_df = occurrences_df.groupBy(*batch_df.columns).agg(
            F.sum("messages").alias("messages"), F.bool_and("is_new").alias("is_new")
        )
        self.members.append(members_df.where(F.col("messages") > 0), batch_id)

        is_new_username = F.col("is_new") & F.col("username").isNotNull()
        committed_df = self.members.read_batch(batch_id).withColumn(
            "usernames", is_new_username.cast("bigint")
        )
        self.result.merge_in(self.merge(committed_df), batch_id)

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("window_start", "nation").agg(
            F.sum("messages").alias("messages"), F.sum("usernames").alias("usernames")
        )


class FinalizedWindowCounts(StreamJob):
    """Computes hourly counts per nation, appended once when the window closes and never updated.

    A window closes, and its state is evicted, once a message more than ``delay`` past its end has been
    seen. Spark silently drops messages for closed windows, so the raw messages are unioned
    with the counts, and those that are late under the same watermark are stored separately.

    One message from a producer with clock skew would close all windows up to its timestamp. Messages more
    than ``max_clock_skew`` ahead of the cluster clock are therefore also stored separately and never advance the watermark.
    """

    _COUNT = make_struct(window_start=TIMESTAMP, nation=STRING, messages=LONG)
    _MESSAGE = select_fields(
        ENVELOPE_SCHEMA, [*POSITION_COLUMNS, "msg_time", "msg_value"]
    )
    # The watermark before and after each batch, in epoch milliseconds.
    _WATERMARKS = make_struct(before=LONG, after=LONG)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delay: str = "2 hours",
        max_clock_skew: str = "10 minutes",
    ):
        super().__init__(spark, folder)
        self.delay = delay
        self.lead = max_clock_skew
        schema = StructType([*self._COUNT, *self._MESSAGE, *make_struct(kind=STRING)])
        self.table = AppendTable(
            spark, f"{folder}/table", schema, partition_by=["kind"]
        )
        self._watermarks = AppendTable(spark, f"{folder}/watermarks", self._WATERMARKS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_future = F.unix_millis("msg_time") > F.unix_millis(
            F.current_timestamp()
        ) + _duration_to_millis(self.lead)
        valid_time_df = decode_fields(
            stream_df.where(~is_future), ["nation"], keep=["msg_time"]
        )
        window_groups = valid_time_df.withWatermark("msg_time", self.delay).groupBy(
            F.window("msg_time", "1 hour"), "nation"
        )
        counts_df = (
            window_groups.count()
            .select("window.start", "nation", "count")
            .toDF(*self._COUNT.names)
        )
        messages_df = stream_df.select(
            *self._MESSAGE.names,
            F.when(is_future, "future").otherwise("late").alias("kind"),
        )
        return counts_df.withColumn("kind", F.lit("closed")).unionByName(
            messages_df, allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark filters late rows using the watermark the previous batch ran with, which starts at the epoch.
        previous_watermark, current_watermark = self._watermarks.read_batch(
            batch_id - 1
        ).first() or (0, 0)
        is_late = (
            period_index("msg_time", HOUR) + 1
        ) * HOUR * 1000 <= previous_watermark
        is_late_candidate = F.col("kind") == "late"
        observation = Observation()
        batch_watermark = F.max(
            F.when(
                is_late_candidate,
                F.unix_millis("msg_time") - _duration_to_millis(self.delay),
            )
        )
        observed_df = batch_df.observe(
            observation,
            F.greatest(batch_watermark, F.lit(current_watermark)).alias("after"),
        )
        if not self.table.append(
            observed_df.where(~is_late_candidate | is_late), batch_id
        ):
            _replay_batch_for_state(observed_df)
        self._watermarks.append(
            literal_row(
                self.spark,
                self._WATERMARKS,
                before=current_watermark,
                **observation.get,
            ),
            batch_id,
        )

    def has_output(self) -> bool:
        return self.table.has_commits()

    def read(self) -> DataFrame:
        """Return the counts for closed windows."""
        return (
            self.table.read()
            .where(F.col("kind") == "closed")
            .select(*self._COUNT.names)
        )

    def late_messages(self) -> DataFrame:
        """Return the messages that arrived after their window closed, with their raw payload."""
        return (
            self.table.read()
            .where(F.col("kind") == "late")
            .select(*self._MESSAGE.names)
        )

    def set_aside(self) -> DataFrame:
        """Return every message excluded from the counts, with its raw payload and the ``reason``: late or future."""
        excluded_df = self.table.read().where(F.col("kind") != "closed")
        return excluded_df.select(*self._MESSAGE.names, F.col("kind").alias("reason"))

    def with_late_counts(self) -> DataFrame:
        """Return the counts for closed windows, each with the number of ``late_messages`` it excludes."""
        late_df = decode_fields(
            self.late_messages(), ["nation"], keep=["msg_time"]
        ).select(
            period_start(period_index("msg_time", HOUR), HOUR).alias("window_start"),
            "nation",
        )
        combined_df = self.read().unionByName(late_df, allowMissingColumns=True)
        return combined_df.groupBy("window_start", "nation").agg(
            F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
            F.count_if(F.col("messages").isNull()).alias("late_messages"),
        )


def _duration_to_millis(duration: str) -> Column:
    return F.unix_millis(
        F.timestamp_seconds(F.lit(0)) + F.lit(duration).cast("interval")
    )


def _replay_batch_for_state(batch_df: DataFrame) -> None:
    """Write an already committed batch to the noop sink, because Spark updates state only when the batch is executed."""
    batch_df.write.format("noop").mode("append").save()
