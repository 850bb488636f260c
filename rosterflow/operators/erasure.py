"""Match profiles against erasure requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.profile import email_key, null_if_blank
from rosterflow.operators.joins import LookupTable
from rosterflow.storage import materialize

_EMAIL_KEY_COL = "_email_key"


@dataclass(frozen=True)
class ErasureList:
    """The usernames and emails to be erased.

    Usernames are matched exactly. Email matching ignores case and leading or trailing spaces. Blank
    values never match.
    """

    usernames: LookupTable
    emails: LookupTable

    @classmethod
    def of(cls, requests: DataFrame) -> "ErasureList":
        return cls(
            LookupTable(
                _values(requests, null_if_blank(F.col("username")), "username"),
                ["username"],
            ),
            LookupTable(
                _values(requests, email_key(F.col("email")), _EMAIL_KEY_COL),
                [_EMAIL_KEY_COL],
            ),
        )

    def widened_to_accounts(self, profiles: DataFrame) -> "ErasureList":
        """Return a new list that also includes every account that has used a listed email in ``profiles``."""
        email_matches = self.emails.join(
            _with_email_key(profiles.select("username", "email")), "left_semi"
        )
        combined = email_matches.select("username").unionByName(self.usernames.table)
        usernames = _values(combined, null_if_blank(F.col("username")), "username")
        return ErasureList(
            LookupTable(materialize(usernames, "erased-accounts"), ["username"]),
            self.emails,
        )

    def remove_from(self, profiles: DataFrame) -> DataFrame:
        """Filter out profiles that match a listed username or email."""
        remaining = _with_email_key(self.usernames.join(profiles, "left_anti"))
        return self.emails.join(remaining, "left_anti").select(*profiles.columns)

    def tag(self, profiles: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` indicating whether the profile matches the list."""
        tagged = _with_email_key(profiles)
        for match_column, lookup in {
            "_by_username": self.usernames,
            "_by_email": self.emails,
        }.items():
            tagged = LookupTable(
                lookup.table.withColumn(match_column, F.lit(True)), lookup.keys
            ).join(tagged)
        return tagged.select(
            *profiles.columns,
            F.coalesce("_by_username", "_by_email", F.lit(False)).alias(flag_column)
        )

    def names_any(self, profiles: DataFrame) -> bool:
        username_matches = self.usernames.join(profiles.select("username"), "left_semi")
        email_matches = self.emails.join(
            _with_email_key(profiles).select(_EMAIL_KEY_COL), "left_semi"
        )
        return username_matches.union(email_matches).count() > 0


def _with_email_key(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn(_EMAIL_KEY_COL, email_key(F.col("email")))


def _values(df: DataFrame, value: Column, name: str) -> DataFrame:
    return df.select(value.alias(name)).dropna().distinct()
