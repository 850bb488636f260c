"""Rank accounts by anomaly score.

Each account is described by a few coarse features, such as the character classes in its name, or its
nation combined with its geographic region. The model is the frequency of every feature value, and an account's
score is the sum of its values' surprisals (Goldstein and Dengel, "Histogram-based Outlier Score", 2012).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.geo import grid_index, has_valid_coordinates
from rosterflow.functions.instants import utc_date
from rosterflow.operators import accounts
from rosterflow.operators.joins import LookupTable
from rosterflow.operators.ordered import OrderedGroups, running_sum
from rosterflow.schemas import PROFILE_FIELDS
from rosterflow.storage import materialize

_SHAPED_FIELDS = ("full_name", "address", "city", "email", "phone", "zip", "picture")
_CHARACTER_CLASS_PATTERNS = (
    r"[0-9]",
    r"\p{L}",
    r"@",
    r"[\p{Cntrl}\u00a0\ufffd\\\"]",
    r"\A | \z",
)


def score_account_anomalies(landed: DataFrame) -> DataFrame:
    """Return each account's anomaly ``score`` in bits, 1-based ``rank`` and most anomalous feature.

    A value's surprisal is the negative log of the fraction of accounts whose value is at least as rare. A
    uniformly distributed feature therefore adds nothing to the score, regardless of its cardinality.
    """
    feature_names = list(_build_feature_columns())
    feature_values = materialize(extract_feature_values(landed), "account-traits")
    sorted_surprisals = F.sort_array(F.collect_list(F.struct("trait", "bits")))
    surprisal_lookup = LookupTable(
        materialize(_compute_surprisal(feature_values), "trait-surprises"),
        ["trait", "value"],
    )
    account_surprisals = (
        surprisal_lookup.join(feature_values)
        .groupBy("username")
        .agg(sorted_surprisals["bits"].alias("bits"))
    )
    top_feature_index = (F.array_position("bits", F.array_max("bits")) - 1).cast("int")
    scores = account_surprisals.select(
        "username",
        (-sum(F.col("bits")[i] for i in range(len(feature_names)))).alias(
            "ordinariness"
        ),
        F.when(F.array_max("bits") > 0, F.lit(feature_names)[top_feature_index]).alias(
            "most_unusual"
        ),
    )
    ordered_scores = OrderedGroups.of(
        materialize(scores, "account-scores"), [], ["ordinariness", "username"]
    )
    return (
        ordered_scores.add(rank=running_sum(F.lit(1)))
        .rows()
        .select(
            "rank", "username", F.abs("ordinariness").alias("score"), "most_unusual"
        )
    )


def extract_feature_values(landed: DataFrame) -> DataFrame:
    """Return one row per account and feature, with the feature index (``trait``) and its exact ``value`` as JSON."""
    latest_records = accounts.current(
        landed, *(name for name in PROFILE_FIELDS if name != "username"), "landed_at"
    )
    feature_values = F.array(
        *(F.to_json(F.array(feature)) for feature in _build_feature_columns().values())
    )
    return latest_records.select(
        "username", F.posexplode(feature_values).alias("trait", "value")
    )


def _build_feature_columns() -> dict[str, Column]:
    region = F.when(
        has_valid_coordinates(),
        F.struct(grid_index("latitude", 30), grid_index("longitude", 30)),
    )
    is_origin = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    is_future_dated = F.col("registered_date") > F.col("landed_at")
    return {
        **{name: _text_shape(F.col(name)) for name in _SHAPED_FIELDS},
        "gender": F.col("gender"),
        "age": F.floor(F.col("age") / 5),
        "registered_date": F.when(is_future_dated, 9999).otherwise(
            F.year(utc_date("registered_date"))
        ),
        "location": F.struct("nation", region, is_origin),
    }


def _text_shape(text: Column) -> Column:
    """Return a struct of the text's log-scale length bucket and a flag for each character class."""
    return F.struct(
        F.floor(F.log(4.0, F.length(text) + 1)),
        *(text.rlike(pattern) for pattern in _CHARACTER_CLASS_PATTERNS)
    )


def _compute_surprisal(feature_values: DataFrame) -> DataFrame:
    """Compute the surprisal of every feature value in ``bits``.

    Window partitions stay small: one row per distinct count, or at most sqrt(2 * accounts) rows per feature.
    """
    value_counts = feature_values.groupBy("trait", "value").count()
    accounts_by_frequency = value_counts.groupBy("trait", "count").agg(
        F.sum("count").alias("accounts")
    )
    feature_window = Window.partitionBy("trait")
    cumulative_count = F.sum("accounts").over(feature_window.orderBy("count"))
    surprisals = accounts_by_frequency.select(
        "trait",
        "count",
        F.log2(F.sum("accounts").over(feature_window) / cumulative_count).alias("bits"),
    )
    return value_counts.join(surprisals, ["trait", "count"]).drop("count")
