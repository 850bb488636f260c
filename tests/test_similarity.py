"""Tests that the edit-distance similarity join finds the same pairs as a brute-force comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from rosterflow.operators.similarity import find_similar_pairs
from rosterflow.reports.identity import find_duplicate_pairs
from tests.by_hand import edit_distance
from tests.support import make_df, make_landed_df, collect_row_counts


def apply_character_edits(rng: Random, text: str, alphabet: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("crowd", [3, 1000])
def test_similar_pairs_match_brute_force(spark, crowd):
    rng = Random(crowd)
    originals = [
        "",
        "a",
        "ab😀",
        "abab",
        "aaaaaaa",
        "mr. ab aba",
        "mr. abé bab😀 the second",
    ]
    texts = {
        (rng.choice("xy"), apply_character_edits(rng, rng.choice(originals), "abé😀"))
        for _ in range(700)
    }
    expected = Counter(
        (block, frozenset((a, b)), distance)
        for (block, a), (other_block, b) in combinations(texts, 2)
        if block == other_block and (distance := edit_distance(a, b)) <= 2
    )

    df = make_df(
        spark,
        ({"block": block, "name": text} for block, text in texts),
        "block string, name string",
    )
    pairs = find_similar_pairs(df, ["block"], "name", crowd).collect()
    assert (
        Counter(
            (row.block, frozenset((row.text_a, row.text_b)), row.distance)
            for row in pairs
        )
        == expected
    )


def test_each_pair_in_large_address_block_appears_once(spark, either_size):
    rng = Random(1)
    names = [
        "Mr. John Example " + "".join(rng.choices("abcdefg", k=5)) for _ in range(250)
    ]
    names += ["MS. ANN", "Ms. Ann"] * 15
    profiles = [
        {"username": f"user{i:03d}", "full_name": name} for i, name in enumerate(names)
    ]
    non_matching_profiles = [
        {
            "username": "other zip",
            "full_name": "Ms. Ann",
            "address": "1, Tower",
            "zip": "2",
        },
        {"username": "no zip", "full_name": "Ms. Ann", "address": "1, Tower"},
        {"username": "", "full_name": "Ms. Ann", "address": "1, Tower", "zip": "1"},
    ]
    expected = Counter(
        (a["username"], b["username"], distance)
        for a, b in combinations(profiles, 2)
        if (distance := edit_distance(a["full_name"].lower(), b["full_name"].lower()))
        <= 2
    )
    landed_df = make_landed_df(
        spark,
        [profile | {"address": "1, Tower", "zip": "1"} for profile in profiles]
        + non_matching_profiles,
    )
    assert collect_row_counts(find_duplicate_pairs(landed_df)) == expected
