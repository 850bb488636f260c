"""Approximate metrics computed from mergeable, bounded-size sketches."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.instants import utc_date
from rosterflow.functions.profile import has_account

# Standard error is 0.8% with 2^14 HyperLogLog registers and 0.4% with 2^16 theta sketch entries.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 16

# A frequent-items sketch of this size has a count error below 0.05% of the row count.
_MAX_ITEMS_TRACKED = 6000


def build_daily_account_sketches(landed_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of accounts per ``landed_date``, each at most 16 KB."""
    by_date = landed_df.where(has_account()).groupBy(
        utc_date("landed_at").alias("landed_date")
    )
    return by_date.agg(F.hll_sketch_agg("username", _HLL_LG_CONFIG_K).alias("sketch"))


def estimate_active_accounts(
    sketches_df: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct accounts over trailing windows ending on each date, using only the daily sketches."""

    def estimate_window(days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(F.col("later") < days, F.col("sketch")))
        return F.hll_sketch_estimate(merged_sketch).alias(f"accounts_{days}d")

    exploded_df = sketches_df.withColumn(
        "later", F.explode(F.lit(list(range(max(window_days)))))
    )
    by_date = exploded_df.groupBy(
        F.date_add("landed_date", "later").alias("landed_date")
    )
    estimates_df = by_date.agg(
        *map(estimate_window, window_days), (F.min("later") == 0).alias("has_rows")
    )
    return estimates_df.where("has_rows").drop("has_rows")


def find_frequent_values(
    landed_df: DataFrame,
    fields: Sequence[str] = ("username", "email", "phone"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of a field's non-null rows.

    Counts are approximate, so less frequent values may be included, but none below half of ``min_share``.
    """
    share_threshold = 0.75 * min_share
    k = int(1 / share_threshold) + 1
    values_df = landed_df.unpivot([], list(fields), "field_name", "value").dropna()
    top_k = F.call_function(
        "approx_top_k", F.col("value"), F.lit(k), F.lit(max(_MAX_ITEMS_TRACKED, 40 * k))
    )
    summary_df = values_df.groupBy("field_name").agg(
        F.count("*").alias("filled_rows"), top_k.alias("top")
    )
    items_df = summary_df.select(
        "field_name",
        F.inline("top").alias("field_value", "estimated_rows"),
        "filled_rows",
    )
    return items_df.where(
        F.col("estimated_rows") >= share_threshold * F.col("filled_rows")
    )


def estimate_account_overlap(sources: Mapping[str, DataFrame]) -> DataFrame:
    """For each pair of sources, estimate the distinct accounts in each source, their union and their intersection."""
    tagged_dfs = (
        df.select(F.lit(name).alias("source"), "username")
        for name, df in sources.items()
    )
    accounts_df = reduce(DataFrame.union, tagged_dfs).where(has_account())
    username_cols = {
        name: F.when(F.col("source") == name, F.col("username")) for name in sources
    }
    sketches_df = accounts_df.select(
        *(
            F.theta_sketch_agg(username, _THETA_LG_NOM_ENTRIES).alias(name)
            for name, username in username_cols.items()
        )
    )

    def build_overlap_struct(a: str, b: str) -> Column:
        return F.struct(
            F.lit(a).alias("source_a"),
            F.lit(b).alias("source_b"),
            F.theta_sketch_estimate(a).alias("accounts_a"),
            F.theta_sketch_estimate(b).alias("accounts_b"),
            F.theta_sketch_estimate(F.theta_union(a, b, _THETA_LG_NOM_ENTRIES)).alias(
                "in_either"
            ),
            F.theta_sketch_estimate(F.theta_intersection(a, b)).alias("in_both"),
        )

    return sketches_df.select(
        F.inline(
            F.array(
                *(
                    build_overlap_struct(a, b)
                    for a, b in combinations(sorted(sources), 2)
                )
            )
        )
    )
