"""The full production landing pipeline on one subscription: filter, deduplicate, quarantine, clean, enrich and aggregate."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.errors import CountMismatchError
from rosterflow.functions.hashing import sha256
from rosterflow.functions.instants import utc_date
from rosterflow.operators.cleaning import clean_profiles, judge
from rosterflow.operators.enrichment import enrich_profiles
from rosterflow.operators.erasure import ErasureList
from rosterflow.operators.messages import decode_fields
from rosterflow.schemas import (
    BINARY,
    DATE,
    TIMESTAMP,
    LONG,
    POSITION_COLUMNS,
    POSITIONED_PROFILE_SCHEMA,
    STRING,
    make_struct,
    with_fields,
)
from rosterflow.sinks.commits import COMPACTION_INTERVAL, AppendTable
from rosterflow.sinks.history import HistoryIndex, IndexKey
from rosterflow.sources.tables import TableReader
from rosterflow.storage import discarding_scratch, materialize
from rosterflow.streaming.job import IncrementalMergeJob

_CURATED_SCHEMA = with_fields(
    POSITIONED_PROFILE_SCHEMA,
    country_code=STRING,
    world_region=STRING,
    postal_city=STRING,
    msg_time=TIMESTAMP,
)
_LAYERS_SCHEMA = with_fields(
    _CURATED_SCHEMA,
    digest=BINARY,
    msg_value=BINARY,
    verdict=STRING,
    messages=LONG,
    fate=STRING,
    msg_date=DATE,
)
_DEDUP_KEYS = ["msg_time", "digest"]


class CuratedLanding(IncrementalMergeJob):
    """Assigns each message the first matching outcome (``fate``) and maintains a summary by date, outcome and world region.

    A message is ``blocked`` if it matches an erasure request, ``redelivered`` if it duplicates another's timestamp and payload,
    ``quarantined`` unless it is a complete profile, and otherwise ``curated``. Only counts are stored for the first two.
    The layers are the ``fate=.../msg_date=...`` partitions of one table, so a batch commits to all of them atomically.
    ``tables`` supplies the erasure requests, countries and postal places, which are reloaded for every batch.
    """

    schema = make_struct(
        msg_date=DATE,
        fate=STRING,
        world_region=STRING,
        messages=LONG,
        accounts=LONG,
        with_town=LONG,
    )
    keys = ("msg_date", "fate", "world_region")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: TableReader,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, folder, fold_every)
        self.tables = tables
        self.layers = AppendTable(
            spark, f"{folder}/layers", _LAYERS_SCHEMA, partition_by=["fate", "msg_date"]
        )
        self._members = AppendTable(
            spark,
            f"{folder}/members",
            make_struct(msg_date=DATE, world_region=STRING, member=STRING),
        )
        self._sends = HistoryIndex(
            self.layers,
            f"{folder}/send-index",
            _DEDUP_KEYS,
            IndexKey("msg_time", is_instant=True),
        )
        self._counted = HistoryIndex(
            self._members, f"{folder}/member-index", ["member"], IndexKey("member")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_fields(
            stream_df,
            ["username", "email"],
            keep=[*POSITION_COLUMNS, "msg_time", "msg_value"],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.layers.has_batch(batch_id):
            with discarding_scratch():
                self.layers.append(
                    self._in_layers(self._judged_sends(batch_df, batch_id)), batch_id
                )
        committed_df = self.layers.read_batch(batch_id)

        member_key = F.to_json(F.struct("msg_date", "world_region", "username")).alias(
            "member"
        )
        members_df = (
            committed_df.where(F.isnotnull("username"))
            .select("msg_date", "world_region", member_key)
            .distinct()
        )
        if batch_id > 0:
            members_df = members_df.join(
                self._counted.matching(members_df, batch_id), "member", "left_anti"
            )
        self._members.append(members_df, batch_id)
        new_members_df = self._members.read_batch(batch_id).withColumns(
            {"fate": F.lit("curated"), "accounts": F.lit(1)}
        )
        self.result.merge_in(
            self.merge(
                _with_count_columns(committed_df).unionByName(
                    new_members_df, allowMissingColumns=True
                )
            ),
            batch_id,
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        )
        return partials_df.groupBy(*self.keys).agg(*sum_exprs)

    def curated(self) -> DataFrame:
        """Return the cleaned and enriched profiles."""
        return (
            self.layers.read()
            .where(F.col("fate") == "curated")
            .select(*_CURATED_SCHEMA.names, "msg_date")
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages with their partition, offset, raw payload and validation result."""
        quarantined_df = self.layers.read().where(F.col("fate") == "quarantined")
        return quarantined_df.select(
            *POSITION_COLUMNS, "msg_time", "msg_value", "verdict"
        )

    def verify(self) -> None:
        """Recompute the counts from the layers and raise if they differ from the stored summary."""
        account_count = F.when(F.col("fate") == "curated", F.count_distinct("username"))
        recomputed_df = (
            _with_count_columns(self.layers.read())
            .groupBy(*self.keys)
            .agg(F.sum("messages"), account_count, F.sum("with_town"))
        )
        unmatched_df = (
            self.read()
            .union(recomputed_df)
            .groupBy(*self.schema.names)
            .count()
            .where(F.col("count") != 2)
        )
        if row := unmatched_df.drop("count").first():
            raise CountMismatchError(
                f"the summary and the layers disagree, for example in {row}"
            )

    def _judged_sends(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate, validate and materialize the batch, counting each message's ``copies``. Blocked payloads are dropped first."""
        tagged_df = ErasureList.of(self.tables["erasure_requests"]).tag(
            batch_df, "is_blocked"
        )
        redacted_df = tagged_df.withColumn(
            "msg_value", F.when(~F.col("is_blocked"), F.col("msg_value"))
        )
        digest = F.coalesce(sha256("msg_value"), F.lit(b"")).alias("digest")
        first_message = F.min(F.struct(*POSITION_COLUMNS, "msg_value")).alias("first")
        deduped_df = redacted_df.groupBy("msg_time", digest, "is_blocked").agg(
            first_message, F.count("*").alias("copies")
        )
        history_df = self._sends.matching(batch_df, batch_id).withColumn(
            "is_old", F.lit(True)
        )
        is_new = (F.isnull("is_old") & ~F.col("is_blocked")).alias("is_new")
        flagged_df = deduped_df.join(history_df, _DEDUP_KEYS, "left").select(
            *_DEDUP_KEYS, "first.*", "copies", "is_blocked", is_new
        )
        return materialize(judge(flagged_df), "sends").withColumn(
            "msg_date", utc_date("msg_time")
        )

    def _in_layers(self, validated_df: DataFrame) -> DataFrame:
        new_df = validated_df.where("is_new").withColumn("messages", F.lit(1))
        is_complete = F.col("verdict") == "landed"
        profiles_df = clean_profiles(
            new_df.where(is_complete).drop("msg_value", "verdict"), keep_empty=True
        )
        curated_df = enrich_profiles(
            profiles_df, self.tables["countries"], self.tables["postal_places"]
        )
        quarantined_df = new_df.where(~is_complete).select(
            *POSITION_COLUMNS,
            *_DEDUP_KEYS,
            "msg_value",
            "verdict",
            "messages",
            "msg_date",
        )

        outcome = (
            F.when(F.col("is_blocked"), "blocked")
            .otherwise("redelivered")
            .alias("fate")
        )
        dropped_count = F.sum(F.col("copies") - F.col("is_new").cast("int")).alias(
            "messages"
        )
        layer_dfs = [
            curated_df.withColumn("fate", F.lit("curated")),
            quarantined_df.withColumn("fate", F.lit("quarantined")),
            validated_df.groupBy("msg_date", outcome)
            .agg(dropped_count)
            .where(F.col("messages") > 0),
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), layer_dfs
        )


def _with_count_columns(layers_df: DataFrame) -> DataFrame:
    is_curated = F.col("fate") == "curated"
    has_postal_city = F.when(is_curated, F.isnotnull("postal_city").cast("long"))
    return layers_df.withColumns(
        {"accounts": F.when(is_curated, 0), "with_town": has_postal_city}
    )
