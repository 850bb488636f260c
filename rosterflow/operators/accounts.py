"""Build per-account views of the append-only landed table.

An account is identified by a non-null, non-empty username. Its rows are ordered by ``landed_at``, then
``record_id``. All operators here use partial aggregation before the shuffle or sliced windows, so they
tolerate arbitrary skew across accounts.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.geo import has_valid_coordinates
from rosterflow.functions.profile import (
    list_matching_fields,
    has_account,
    landing_order,
    null_if_blank,
)
from rosterflow.operators.ordered import (
    OrderedGroups,
    lead_row,
    lag_row,
    count_following_rows,
    running_sum,
)
from rosterflow.schemas import PROFILE_FIELDS, STRING_FIELDS

TRACKED_FIELDS = ("address", "city", "nation", "email", "phone")


def latest_value(value: Column, among: Column | None = None) -> Column:
    """Aggregate function: return ``value`` from the group's latest row, optionally filtering by ``among`` first."""
    return F.max_by(
        value, landing_order() if among is None else F.when(among, landing_order())
    )


def aggregate_by_account(landed: DataFrame, **aggregates: Column) -> DataFrame:
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return landed.where(has_account()).groupBy("username").agg(*agg_exprs)


def group_in_landing_order(landed: DataFrame, columns: Sequence[str]) -> OrderedGroups:
    records = landed.where(has_account()).select(
        "username", "landed_at", "record_id", *columns
    )
    return OrderedGroups.of(records, ["username"], ["landed_at", "record_id"])


def current(landed: DataFrame, *columns: str) -> DataFrame:
    """Return ``username`` and the given columns from each account's latest row."""
    return aggregate_by_account(landed, row=latest_value(F.struct(*columns))).select(
        "username", "row.*"
    )


def get_current_locations(landed: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`current`, but include the coordinates and keep only accounts where they are valid."""
    return current(landed, "latitude", "longitude", *columns).where(
        has_valid_coordinates()
    )


def current_profiles(landed: DataFrame) -> DataFrame:
    """Return each account's full latest row, first landing time and row count."""
    value_columns = [name for name in landed.columns if name != "username"]
    accounts = aggregate_by_account(
        landed,
        row=latest_value(F.struct(*value_columns)),
        first_landed_at=F.min("landed_at"),
        row_count=F.count("*"),
    )
    return accounts.select("*", "row.*").select(
        *landed.columns, "first_landed_at", "row_count"
    )


def best_known_profiles(landed: DataFrame) -> DataFrame:
    """Return the latest non-null, non-blank value of each field per account. Coordinates are selected as a pair."""
    coordinates = ("latitude", "longitude")
    aggregates = {}
    for name in PROFILE_FIELDS:
        if name not in ("username", *coordinates):
            non_blank = (
                null_if_blank(F.col(name)) if name in STRING_FIELDS else F.col(name)
            )
            aggregates[name] = latest_value(F.col(name), among=non_blank.isNotNull())
    location = latest_value(
        F.struct(*coordinates),
        among=F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
    )
    return (
        aggregate_by_account(landed, place=location, **aggregates)
        .select("*", "place.*")
        .select(*PROFILE_FIELDS)
    )


def get_changes_since(landed: DataFrame, last_export: datetime) -> DataFrame:
    """Return accounts added since ``last_export`` or whose current profile differs from their profile at that time."""
    state = F.struct("record_id", *PROFILE_FIELDS)
    states = aggregate_by_account(
        landed,
        old=latest_value(state, among=F.col("landed_at") < last_export),
        new=latest_value(state),
    )
    old, new = F.col("old"), F.col("new")
    changed_fields = list_matching_fields(lambda name: ~old[name].eqNullSafe(new[name]))
    return states.where(old.isNull() | (changed_fields != "")).select(
        "username",
        F.when(old.isNull(), "added").otherwise("changed").alias("change_type"),
        old["record_id"].alias("old_record_id"),
        new["record_id"].alias("new_record_id"),
        F.when(old.isNotNull(), changed_fields).alias("changed_fields"),
    )


def history(
    landed: DataFrame, tracked_fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Build SCD Type 2 history: one row per version of an account's ``tracked_fields``, with its validity period."""
    groups = group_in_landing_order(landed, tracked_fields).add(
        before=lag_row(*tracked_fields), rows_after=count_following_rows()
    )
    version_starts = groups.where(
        ~F.col("before").eqNullSafe(F.struct(*tracked_fields))
    )
    versions = version_starts.add(
        version_no=running_sum(F.lit(1)), next=lead_row("landed_at", "rows_after")
    )
    return versions.rows().select(
        "username",
        "version_no",
        *tracked_fields,
        F.col("landed_at").alias("valid_from"),
        F.col("next.landed_at").alias("valid_to"),
        (F.col("rows_after") - F.coalesce("next.rows_after", F.lit(-1))).alias(
            "row_count"
        ),
    )
