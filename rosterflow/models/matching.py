"""Unsupervised record linkage to find accounts that belong to the same person.

Implements the Fellegi-Sunter model ("A Theory for Record Linkage", 1969). A field agrees with
probability ``m`` for matches and ``u`` for non-matches. ``u`` is estimated from value frequencies,
and ``m`` is fitted by expectation-maximization (EM) on agreement pattern counts.

The counts cover every pair that shares an identifier, but are derived from group sizes without enumerating
pairs. Candidate pairs are generated exhaustively, but only for patterns the model scores as likely matches.
Unrelated accounts at a high-frequency address are therefore counted but never paired.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.errors import ConvergenceError
from rosterflow.functions.profile import (
    email_key,
    has_one_at_sign,
    phone_key,
    is_plausible_age,
    tidy,
)
from rosterflow.operators import accounts
from rosterflow.operators.joins import many_to_many_join, salted_join
from rosterflow.operators.similarity import MAX_EDIT_DISTANCE, find_similar_pairs
from rosterflow.storage import materialize

logger = logging.getLogger(__name__)

IDENTIFIERS = ("address", "email", "phone")
FIELDS = ("name", *IDENTIFIERS, "age")

#: The fields on which two accounts agree.
AgreementPattern = frozenset[str]

# Combinations of exact-match fields that include an identifier. Accounts with equal values for a key form a block.
_BLOCKING_KEYS = [
    frozenset(names)
    for size in range(1, len(FIELDS))
    for names in combinations(FIELDS[1:], size)
    if set(names) & set(IDENTIFIERS)
]

_INITIAL_M_PROBABILITY = 0.9
_MOST_ITERATIONS = 200_000


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter parameters: the prior match probability, and ``m`` and ``u`` in :data:`FIELDS` order."""

    prior: float
    m: np.ndarray
    u: np.ndarray

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[AgreementPattern, int],
        total_pairs: float,
        u: np.ndarray,
    ) -> "MatchModel":
        """Fit to the pattern counts by EM, treating all other pairs as non-matches. Raises if EM does not converge."""
        agreement_matrix = _patterns_to_matrix(pattern_counts)
        counts = np.array(list(pattern_counts.values()), dtype=float)
        model = cls(
            _smoothed_proportion(counts.sum() / 2, total_pairs),
            np.full(len(FIELDS), _INITIAL_M_PROBABILITY),
            u,
        )
        for _ in range(_MOST_ITERATIONS):
            expected_matches = counts * model._probabilities(agreement_matrix)
            m = (expected_matches @ agreement_matrix + _INITIAL_M_PROBABILITY) / (
                expected_matches.sum() + 1
            )
            previous_model = model
            model = cls(_smoothed_proportion(expected_matches.sum(), total_pairs), m, u)
            if (
                max(
                    np.abs(model.m - previous_model.m).max(),
                    abs(model.prior / previous_model.prior - 1),
                )
                < 1e-8
            ):
                return model
        raise ConvergenceError(
            f"the match model still moves after {_MOST_ITERATIONS} iterations"
        )

    def prior_weight(self) -> float:
        return float(np.log2(self.prior / (1 - self.prior)))

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the agreement and disagreement weights of each field, in bits."""
        return np.log2(self.m / self.u), np.log2((1 - self.m) / (1 - self.u))

    def probability(self, pattern: AgreementPattern) -> float:
        """Return the match probability of a pair that agrees on exactly the fields in ``pattern``."""
        return float(self._probabilities(_patterns_to_matrix([pattern]))[0])

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``match_weight`` in bits and ``match_probability`` to pairs with ``<field>_agrees`` columns."""
        weight = sum(
            F.when(F.col(f"{name}_agrees"), float(agree_weight)).otherwise(
                float(disagree_weight)
            )
            for name, agree_weight, disagree_weight in zip(FIELDS, *self.weights())
        )
        probability = 1 / (1 + F.pow(F.lit(2.0), -(weight + self.prior_weight())))
        return pairs.withColumns(
            {"match_weight": weight, "match_probability": probability}
        )

    def _probabilities(self, agreement_matrix: np.ndarray) -> np.ndarray:
        agree_weights, disagree_weights = self.weights()
        return 1 / (
            1
            + np.exp2(
                -(
                    self.prior_weight()
                    + agreement_matrix @ agree_weights
                    + (1 - agreement_matrix) @ disagree_weights
                )
            )
        )


@dataclass(frozen=True)
class Agreements:
    """Field agreements between accounts, stored as groups rather than pairs.

    ``members`` assigns each account to a ``cell`` for each blocking key (``blocking``): once by block alone, and once
    by block and name (``with_name``). ``meetings`` lists the cell pairs whose members agree (``cell_a``, ``cell_b``)
    and their count of ``pairs``: each multi-member cell with itself, and cells with similar names within a block.
    """

    people: DataFrame
    repeated: DataFrame
    members: DataFrame
    meetings: DataFrame

    @classmethod
    def of(cls, landed: DataFrame) -> "Agreements":
        accounts_df = materialize(_normalize_accounts(landed), "comparable-accounts")
        field_values = accounts_df.unpivot(
            "id", list(FIELDS), "field", "value"
        ).dropna()
        field_values = field_values.select(
            "id", "field", F.xxhash64("field", "value").alias("value_id")
        )
        repeated_values = materialize(
            field_values.groupBy("field", "value_id").count().where(F.col("count") > 1),
            "repeated-values",
        )

        is_identifier = F.col("field").isin(*IDENTIFIERS)
        shared_identifiers = salted_join(
            field_values.where(is_identifier),
            repeated_values.where(is_identifier),
            ["value_id"],
            "left_semi",
        )
        candidate_accounts = accounts_df.join(
            shared_identifiers.groupBy("id").agg(
                F.collect_list("field").alias("shared_fields")
            ),
            "id",
        )
        blocked_df = materialize(_assign_blocks(candidate_accounts), "blocks")
        name_counts = materialize(
            blocked_df.groupBy("blocking", "block", "name").count(), "names"
        )
        return cls(
            accounts_df,
            repeated_values,
            _assign_cells(blocked_df, "id"),
            materialize(_count_cell_pairs(name_counts), "meetings"),
        )

    def pattern_counts(self) -> dict[AgreementPattern, int]:
        """Count the pairs for each exact agreement pattern that includes an identifier, using inclusion-exclusion."""
        totals = (
            self.meetings.groupBy("blocking", "with_name").agg(F.sum("pairs")).collect()
        )
        inclusive_counts = {
            _build_agreement_pattern(key_index, with_name): int(count)
            for key_index, with_name, count in sorted(totals)
        }
        exact_counts = {
            pattern: sum(
                (-1) ** len(superset - pattern) * count
                for superset, count in inclusive_counts.items()
                if superset >= pattern
            )
            for pattern in inclusive_counts
        }
        return {pattern: count for pattern, count in exact_counts.items() if count}

    def chance_of_agreeing(self, total_pairs: float) -> np.ndarray:
        """Estimate each field's ``u`` probability as the smoothed fraction of all pairs with equal values."""
        pair_counts = dict(
            self.repeated.groupBy("field").agg(F.sum(_count_pairs("count"))).collect()
        )
        return np.array(
            [
                _smoothed_proportion(float(pair_counts.get(name, 0)), total_pairs)
                for name in FIELDS
            ]
        )

    def pairs(self, patterns: list[AgreementPattern]) -> DataFrame:
        """Return every pair that agrees on all fields of at least one pattern, with ``<field>_agrees`` columns."""
        minimal_patterns = [
            pattern
            for pattern in patterns
            if not any(other < pattern for other in patterns)
        ]
        pattern_ids = [
            2 * _BLOCKING_KEYS.index(pattern - {"name"}) + ("name" in pattern)
            for pattern in minimal_patterns
        ]
        is_selected = (2 * F.col("blocking") + F.col("with_name").cast("int")).isin(
            pattern_ids
        )
        pairs = self.meetings.where(is_selected).select("cell_a", "cell_b")
        for side in "ab":
            members = self.members.where(is_selected).select(
                F.col("cell").alias(f"cell_{side}"), F.col("id").alias(side)
            )
            pairs = many_to_many_join(members, pairs, [f"cell_{side}"], row_id=side)
        candidate_pairs = pairs.where(
            (F.col("cell_a") != F.col("cell_b")) | (F.col("a") < F.col("b"))
        )
        canonical_pairs = candidate_pairs.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        return _compare_candidates(
            materialize(canonical_pairs.distinct(), "candidates"), self.people
        )


def find_probable_matches(landed: DataFrame, min_probability: float = 0.1) -> DataFrame:
    """Return account pairs that share an address, email or phone and match with at least ``min_probability``.

    Names agree if their edit distance is at most two. Null values never agree.
    """
    agreements = Agreements.of(landed)
    num_accounts = agreements.people.count()
    pattern_counts = agreements.pattern_counts()
    total_pairs = num_accounts * (num_accounts - 1) / 2
    model = MatchModel.fit(
        pattern_counts, total_pairs, agreements.chance_of_agreeing(total_pairs)
    )
    logger.info(
        "bits of evidence per agreeing field: %s",
        dict(zip(FIELDS, model.weights()[0].round(1).tolist())),
    )

    likely_patterns = [
        pattern
        for pattern in pattern_counts
        if model.probability(pattern) >= min_probability
    ]
    return model.score(agreements.pairs(likely_patterns)).where(
        F.col("match_probability") >= min_probability
    )


def _patterns_to_matrix(patterns) -> np.ndarray:
    return np.array(
        [[name in pattern for name in FIELDS] for pattern in patterns], float
    ).reshape(-1, len(FIELDS))


def _build_agreement_pattern(key_index: int, with_name: bool) -> AgreementPattern:
    return _BLOCKING_KEYS[key_index] | ({"name"} if with_name else set())


def _smoothed_proportion(part: float, whole: float) -> float:
    """Return ``part / whole`` smoothed away from 0 and 1, so that its log odds are finite."""
    return (part + 0.5) / (whole + 1)


def _to_decimal(count: str) -> Column:
    return F.col(count).cast("decimal(15, 0)")


def _count_pairs(count: str) -> Column:
    return _to_decimal(count) * (_to_decimal(count) - 1) / 2


def _normalize_accounts(landed: DataFrame) -> DataFrame:
    """Return each account's latest values, normalized for comparison and keyed by a numeric ``id``."""

    def normalize_text(name: str) -> Column:
        return F.nullif(F.lower(tidy(F.col(name))), F.lit(""))

    email = email_key(F.col("email"))
    return accounts.current(
        landed, "record_id", "full_name", "address", "zip", "email", "phone", "age"
    ).select(
        F.col("record_id").alias("id"),
        "username",
        normalize_text("full_name").alias("name"),
        F.concat("zip", F.lit("\n"), normalize_text("address")).alias("address"),
        F.when(has_one_at_sign(email), email).alias("email"),
        phone_key(F.col("phone")).alias("phone"),
        F.when(is_plausible_age(), F.col("age").cast("string")).alias("age"),
    )


def _assign_blocks(candidate_accounts: DataFrame) -> DataFrame:
    """Assign each account a ``block`` per blocking key, skipping keys with a null or an unshared identifier."""

    def is_blockable(name: str) -> Column:
        return (
            F.array_contains("shared_fields", name)
            if name in IDENTIFIERS
            else F.col(name).isNotNull()
        )

    block_ids = [
        F.when(
            reduce(and_, map(is_blockable, sorted(fields))), F.xxhash64(*sorted(fields))
        )
        for fields in _BLOCKING_KEYS
    ]
    blocked_df = candidate_accounts.select(
        "id", "name", F.posexplode(F.array(*block_ids)).alias("blocking", "block")
    )
    return blocked_df.dropna(subset="block")


def _hash_cell_key(*name: str) -> Column:
    return F.xxhash64("blocking", "block", *name)


def _assign_cells(blocked_df: DataFrame, passthrough_column: str) -> DataFrame:
    cells = F.stack(
        F.lit(2),
        F.lit(False),
        _hash_cell_key(),
        F.lit(True),
        F.when(F.isnotnull("name"), _hash_cell_key("name")),
    )
    return blocked_df.select(
        passthrough_column, "blocking", cells.alias("with_name", "cell")
    ).dropna(subset="cell")


def _count_cell_pairs(name_counts: DataFrame) -> DataFrame:
    cell_sizes = (
        _assign_cells(name_counts, "count")
        .groupBy("blocking", "with_name", "cell")
        .agg(F.sum("count").alias("count"))
    )
    within_cell_counts = cell_sizes.where(F.col("count") > 1).select(
        "blocking", "with_name", "cell", "cell", _count_pairs("count")
    )

    block_columns = ["blocking", "block"]
    similar_names = find_similar_pairs(name_counts.dropna(), block_columns, "name")
    for side in "ab":
        similar_names = similar_names.join(
            name_counts.toDF(*block_columns, f"text_{side}", side),
            [*block_columns, f"text_{side}"],
        )
    cross_cell_counts = similar_names.select(
        "blocking",
        F.lit(True),
        _hash_cell_key("text_a"),
        _hash_cell_key("text_b"),
        _to_decimal("a") * _to_decimal("b"),
    )
    return within_cell_counts.toDF(
        "blocking", "with_name", "cell_a", "cell_b", "pairs"
    ).union(cross_cell_counts)


def _compare_candidates(
    candidate_pairs: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    pairs = candidate_pairs
    for side in "ab":
        account_fields = accounts_df.select(
            F.col("id").alias(side), F.struct("username", *FIELDS).alias(f"of_{side}")
        )
        pairs = salted_join(
            pairs, account_fields, [side], "inner", sample=candidate_pairs
        )
    comparisons = {name: F.col("of_a")[name] == F.col("of_b")[name] for name in FIELDS}
    comparisons["name"] = (
        F.levenshtein("of_a.name", "of_b.name", MAX_EDIT_DISTANCE) >= 0
    )
    return pairs.select(
        F.least("of_a.username", "of_b.username").alias("username_a"),
        F.greatest("of_a.username", "of_b.username").alias("username_b"),
        *(
            comparison.eqNullSafe(True).alias(f"{name}_agrees")
            for name, comparison in comparisons.items()
        ),
    )
