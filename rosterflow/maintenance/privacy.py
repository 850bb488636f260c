"""Privacy jobs for personal data: erasure, retention and masked export."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.errors import IncompleteErasureError
from rosterflow.functions.geo import grid_index, has_valid_coordinates
from rosterflow.functions.hashing import hmac_pads, hmac_sha256
from rosterflow.functions.instants import utc_date, utc_month
from rosterflow.functions.profile import age_band
from rosterflow.operators.accounts import latest_value, aggregate_by_account
from rosterflow.operators.erasure import ErasureList
from rosterflow.sinks.commits import replace_table

MASKING_KEY_ENV_VAR = "ROSTERFLOW_MASKING_KEY"
MIN_KEY_BYTES = 16


def erase(landed: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Write the table without the people who requested erasure and return it.

    A row is removed if a request matches it or any other row of its account. The new version is committed
    only after verifying that none of its rows match a request. The operator must then delete the input and
    older versions.
    """
    erasure_list = ErasureList.of(requests)

    def validate_erasure(written_df: DataFrame) -> None:
        if erasure_list.names_any(written_df):
            raise IncompleteErasureError(
                f"an erasure request still names a row written to {path}"
            )

    retained_df = erasure_list.widened_to_accounts(landed).remove_from(landed)
    return replace_table(retained_df, path, check=validate_erasure)


def expire(landed: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Write the table without rows landed before ``cutoff``, always retaining each account's latest record."""
    is_expired = F.col("landed_at") < cutoff
    accounts = aggregate_by_account(
        landed, row=latest_value(F.when(is_expired, F.struct(*landed.columns)))
    )
    expired_latest_records = accounts.where(F.col("row").isNotNull()).select("row.*")
    retained_df = landed.where(~is_expired).unionByName(expired_latest_records)
    return replace_table(retained_df, path)


def count_removed_rows_by_day(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare row counts per landing date before and after a table rewrite."""
    landed_date = utc_date("landed_at").alias("landed_date")
    combined_df = before_df.select(landed_date, F.lit(False).alias("kept")).union(
        after_df.select(landed_date, F.lit(True))
    )
    counts = combined_df.groupBy("landed_date").agg(
        F.count_if(~F.col("kept")).alias("rows_before"),
        F.count_if("kept").alias("rows_kept"),
    )
    return counts.withColumn("rows_removed", F.col("rows_before") - F.col("rows_kept"))


def mask(landed: DataFrame, key: bytes) -> DataFrame:
    """Drop direct identifiers, pseudonymize usernames with HMAC, and generalize age and location.

    The key is passed as data rather than as a literal to keep it out of query plans and event logs.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the masking key needs at least {MIN_KEY_BYTES} bytes")
    pads_df = landed.sparkSession.createDataFrame(
        pa.table({"pads": [list(hmac_pads(key))]})
    )
    return landed.withColumn("pads", pads_df.scalar()).select(
        "record_id",
        hmac_sha256(F.col("username"), F.col("pads")[0], F.col("pads")[1]).alias(
            "pseudonym"
        ),
        "gender",
        "nation",
        age_band().alias("age_band"),
        utc_month("registered_date").alias("registered_month"),
        F.when(has_valid_coordinates(), grid_index("latitude", 1)).alias("lat_cell"),
        F.when(has_valid_coordinates(), grid_index("longitude", 1)).alias("lon_cell"),
    )
