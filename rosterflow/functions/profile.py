"""Column expressions for deriving, normalizing and validating profile fields."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.schemas import PROFILE_FIELDS

MAX_AGE = 120

# Match any run of spaces, tabs, line breaks and non-breaking spaces, except a single regular space.
_IRREGULAR_WHITESPACE_PATTERN = r"[ \t\r\n\xa0](?:[ \t\r\n\xa0]++|(?<! ))"


def full_name(name: Column) -> Column:
    """Format a name as ``<title>. <first> <last>``, returning null if any part is missing."""
    return F.concat(name["title"], F.lit(". "), name["first"], F.lit(" "), name["last"])


def street_address(street: Column) -> Column:
    """Format a street address as ``<number>, <name>``, returning null if either part is missing."""
    return F.concat(street["number"], F.lit(", "), street["name"])


def has_account() -> Column:
    """Check whether the row belongs to an account, i.e. has a non-null, non-empty username."""
    return F.col("username") != ""


def landing_order() -> Column:
    """Return the sort key that orders an account's landed rows from oldest to newest."""
    return F.struct("landed_at", "record_id")


def is_plausible_age() -> Column:
    return F.col("age").between(0, MAX_AGE)


def age_band() -> Column:
    """Round the age down to a multiple of ten, returning null for negative ages."""
    age = F.col("age")
    return F.when(age >= 0, age - age % 10)


def null_if_blank(text: Column) -> Column:
    """Return ``text`` unchanged, or null if it is empty or contains only spaces."""
    return F.when(F.trim(text) != "", text)


def tidy(text: Column) -> Column:
    """Collapse runs of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def email_key(email: Column) -> Column:
    """Normalize an email for matching by trimming and lowercasing it. Return null if it is blank."""
    return F.lower(F.trim(null_if_blank(email)))


def has_one_at_sign(email: Column) -> Column:
    """Check whether ``email`` has exactly one ``@``, with a non-empty local part and domain."""
    return email.rlike(r"\A[^@]++@[^@]++\z")


def phone_key(phone: Column) -> Column:
    """Normalize a phone number for matching by stripping non-digits. Return null if it has no non-zero digit."""
    return F.when(phone.rlike("[1-9]"), F.regexp_replace(phone, "[^0-9]+", ""))


def any_field_matches(predicate: Callable[[Column], Column]) -> Column:
    """Check whether any profile column satisfies ``predicate``."""
    return reduce(or_, (predicate(F.col(name)) for name in PROFILE_FIELDS))


def list_matching_fields(predicate: Callable[[str], Column]) -> Column:
    """Return the profile field names for which ``predicate(name)`` is true, as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(predicate(name), name) for name in sorted(PROFILE_FIELDS))
    )
