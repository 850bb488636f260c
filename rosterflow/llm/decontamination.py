"""Finding benchmark items in training documents, with built-in expressions only.

A passage that holds enough of an item shares an unbroken run of word shingles with it, whose least length follows from
the item. Documents and items are cut into windows so that such a run always holds one window of both, and each window
gets a SimHash fingerprint. So a whole, partial or edited copy meets a fingerprint at distance 0. A multi-index finds
every fingerprint within the radius. Each candidate is then verified on the words themselves, by the weighted share of
the item's shingles that stand around that place.

Windows are never shuffled: the index is broadcast in parts of bounded size, and each part takes one pass. By default
a part of a large index holds 500,000 fingerprints, which is about 35,000 items of a few sentences.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.rows import digest, document_key, text_or_empty
from rosterflow.llm.simhash import (
    NUM_BLOCKS,
    MAX_SHINGLES,
    build_flip_masks,
    explode_blocks,
    explode_neighbour_blocks,
    with_fingerprint,
)
from rosterflow.operators.joins import LookupTable, salted_join
from rosterflow.storage import materialize

# The shingles in a window, unless an item needs single ones. A prime, so that few strides have a factor in common.
_WINDOW = 3
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A pass in which the windows list their neighbouring blocks costs roughly as much as so many in which the index does.
_MAX_CHEAP_PASSES = 8


@dataclass(frozen=True)
class LeakSearchConfig:
    """How much of an item makes a leak, how many of 64 fingerprint bits may differ, and the size of an index part.

    A fingerprint has 548 neighbouring blocks at radius 11, 68 at 7 and 4 at 3. So a smaller radius saves lookups
    with a large benchmark, and loses no copy that only has words left out, added or replaced.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    index_rows_per_pass: int = 2_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """For each row its ``doc_id`` and its ``leaks``, the most similar first and then by item.

    ``benchmark`` has ``item_id`` and ``text``. A leak has the ``item_id``, and the ``similarity``, ``first_word`` and
    ``n_words`` of the item's best passage; of equally good passages, the first. The similarity is the weighted share of
    the item's shingles that stand at most its length before or after its place, whatever other words stand there. The
    passage reaches from the first of them to the last. Words are runs of letters and digits in lower case. A shingle
    weighs one over the number of different items that have it, so a prompt that all items share counts for little.
    An item shorter than a shingle matches only a document with just those words.

    Null and empty texts, as documents or as items, match nothing. Null ids and repeated rows each get their row, a
    repeated item counts once, and further columns are ignored.
    """
    matches = _matches(docs, benchmark, search)
    passage = F.struct(
        (-F.col("similarity")).alias("rank"),
        "item_id",
        "first_word",
        "n_words",
        "similarity",
    )
    best = matches.groupBy("key", "item_id").agg(F.min(passage).alias("leak"))
    ranked = F.transform(
        F.sort_array(F.collect_list("leak")), lambda leak: leak.dropFields("rank")
    )
    leaks = best.groupBy("key").agg(ranked.alias("leaks"))
    rows = docs.select(document_key().alias("key"), "doc_id")
    return rows.join(leaks, "key", "left").select(
        "doc_id", F.coalesce("leaks", F.array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """The rows in which :func:`find_leaks` finds nothing, with all their columns unchanged."""
    contaminated = materialize(
        _matches(docs, benchmark, search).select("key").distinct(), "contaminated"
    )
    rows = docs.select(document_key().alias("key"), F.struct("*").alias("document"))
    return (
        LookupTable(contaminated, ["key"]).join(rows, "left_anti").select("document.*")
    )


def _matches(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Each verified passage: the document's ``key``, ``item_id``, ``first_word``, ``n_words`` and ``similarity``."""
    texts = docs.select(document_key().alias("key"), "text")
    worded = benchmark.select("item_id", _words().alias("words")).where(
        F.size("words") > 0
    )
    named = materialize(
        worded.withColumn("item", digest(F.array_join("words", " "))), "items"
    )
    items = named.select("item", "words").distinct()
    weighted = _compute_shingle_weights(items, search.shingle_words)

    places = (
        _find_candidates(texts, items, weighted, search)
        .groupBy("key")
        .agg(F.collect_set("place").alias("places"))
    )
    suspects = LookupTable(materialize(places, "places"), ["key"]).join(texts, "inner")
    verified = _verified(suspects, weighted, search)
    return verified.join(named.select("item", "item_id").distinct(), "item")


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _build_shingles(words: str, size: int, combine) -> Column:
    """``combine`` applied to each run of ``size`` words, or to all the words if they are fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.transform(starts, lambda start: combine(F.slice(words, start, size)))


def _build_text_shingles(words: str, size: int) -> Column:
    return _build_shingles(words, size, lambda run: F.array_join(run, " "))


def _hash_shingles(worded: DataFrame, owner: str, shingle_words: int) -> DataFrame:
    """The ``owner`` with its ``n_words`` and the ``hashes`` of its shingles."""
    coded = worded.select(
        owner, F.transform("words", lambda word: F.xxhash64(word)).alias("codes")
    )
    hashes = _build_shingles("codes", shingle_words, F.xxhash64)
    return coded.select(owner, F.size("codes").alias("n_words"), hashes.alias("hashes"))


def _fingerprint_windows(sized: DataFrame, stride: Column, *kept: str) -> DataFrame:
    """The ``start`` and the ``fingerprint`` of windows of ``size`` shingles, ``stride`` apart."""
    last = F.size("hashes") - F.col("size")
    starts = sized.withColumn(
        "start", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last, stride)))
    )
    windows = starts.select(
        *kept,
        "size",
        "start",
        F.slice("hashes", F.col("start") + 1, "size").alias("hashes"),
    )
    return with_fingerprint(windows, "hashes")


def _min_matching_run_length(search: LeakSearchConfig) -> Column:
    """How many consecutive shingles of an item with these ``hashes`` and ``weights`` a leak holds at least.

    It has no fewer shingles than it takes of the heaviest, and each break costs those that reach across it.
    """
    if search.shingle_words == 1:
        return F.lit(1)
    enough = search.min_similarity * _total("weights") * (1 - 1e-9)

    def take(taken: Column, weight: Column) -> Column:
        more = F.struct(
            (taken["count"] + 1).alias("count"),
            (taken["lacking"] - weight).alias("lacking"),
        )
        return F.when(taken["lacking"] > 0, more).otherwise(taken)

    nothing = F.struct(F.lit(0).alias("count"), enough.alias("lacking"))
    needed = F.greatest(
        F.aggregate(F.sort_array("weights", asc=False), nothing, take)["count"],
        F.lit(1),
    )
    breaks = F.floor((F.size("hashes") - needed) / (search.shingle_words - 1))
    return F.ceil(needed / (breaks + 1))


def _find_candidates(
    texts: DataFrame, items: DataFrame, weighted: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """The ``key`` of a document and the ``place`` of an item in it, for each pair of windows within the radius.

    The strides of document and item have no common factor, so their windows coincide once in the product of the two.
    """
    weighed = _hash_shingles(items, "item", search.shingle_words).join(
        weighted.select("item", "weights"), "item"
    )
    runs = weighed.withColumn("run", _min_matching_run_length(search))
    sized = runs.withColumn(
        "size", F.when(F.col("run") >= 2 * _WINDOW - 1, _WINDOW).otherwise(1)
    )
    widest = ((F.col("run") - F.col("size") + 1) / F.col("size")).cast("int")
    indexed = _fingerprint_windows(
        sized, widest - (widest % _WINDOW == 0).cast("int"), "item", "n_words"
    )
    indexed = materialize(
        indexed.withColumnsRenamed({"fingerprint": "indexed", "start": "offset"}),
        "fingerprints",
    )
    count, sizes = indexed.select(F.count("*"), F.collect_set("size")).first()

    size = F.explode(F.array(*map(F.lit, sizes or [1]))).alias("size")
    hashed = _hash_shingles(
        texts.select("key", _words().alias("words")), "key", search.shingle_words
    )
    windows = _fingerprint_windows(
        hashed.select("key", "hashes", size), F.col("size"), "key"
    )

    pairs = salted_join(
        _join_similar_windows(windows, indexed, count, search),
        indexed,
        ["size", "indexed"],
        "inner",
    )
    place = F.struct(
        "item",
        (F.col("start") - F.col("offset")).alias("origin"),
        F.col("n_words").alias("length"),
    )
    return pairs.select("key", place.alias("place"))


def _join_similar_windows(
    windows: DataFrame, indexed: DataFrame, count: int, search: LeakSearchConfig
) -> DataFrame:
    """Each window with those of the ``count`` ``indexed`` fingerprints that have its size and lie within the radius.

    Either side may list its neighbouring blocks, and the same pairs meet. A small index does, so that a window needs
    only one lookup per block. A large one leaves it to the windows, and so needs far fewer passes over the corpus.
    """
    neighbours = sum(map(len, build_flip_masks(search.radius)))
    is_small = count * neighbours <= _MAX_CHEAP_PASSES * search.index_rows_per_pass
    passes = max(
        1,
        math.ceil(
            count
            * (neighbours if is_small else NUM_BLOCKS)
            / search.index_rows_per_pass
        ),
    )

    def slotted(rows: DataFrame, fingerprint: str, with_neighbours: bool) -> DataFrame:
        blocks = explode_blocks(rows, fingerprint)
        blocks = (
            explode_neighbour_blocks(blocks, search.radius)
            if with_neighbours
            else blocks
        )
        return blocks.withColumn(
            "slot", F.col("block") * (MAX_SHINGLES + 1) + F.col("size")
        )

    probes = slotted(windows, "fingerprint", with_neighbours=not is_small)
    found = []
    for part in range(passes):
        chosen = indexed.where(
            F.pmod(F.xxhash64("indexed"), F.lit(passes)) == part
        ).select("size", "indexed")
        entries = slotted(
            chosen.distinct(), "indexed", with_neighbours=is_small
        ).select("slot", "indexed")
        met = probes.join(F.broadcast(entries), "slot")
        near = met.where(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("indexed")))
            <= search.radius
        )
        found.append(
            materialize(near.select("key", "size", "start", "indexed"), "near-windows")
        )
    return reduce(DataFrame.union, found)


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Each ``item`` with its distinct ``shingles`` and their ``weights``."""
    distinct = F.array_distinct(_build_text_shingles("words", shingle_words))
    shingles = items.select("item", F.explode(distinct).alias("shingle"))
    shingles = materialize(shingles, "shingles")
    weights = shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    entries = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
    listed = (
        salted_join(shingles, weights, ["shingle"], "inner")
        .groupBy("item")
        .agg(entries.alias("entries"))
    )
    columns = [
        F.col("entries.shingle").alias("shingles"),
        F.col("entries.weight").alias("weights"),
    ]
    return materialize(listed.select("item", *columns), "weighted-items")


def _total(weights: Column | str) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda so_far, weight: so_far + weight)


def _verified(
    suspects: DataFrame, weighted: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """The candidates around which enough of their item stands. The margins leave room for added words."""
    places = suspects.select("key", "places", _words().alias("words")).select(
        "key", "words", F.inline_outer("places")
    )
    begin = F.greatest(F.col("origin") - F.col("length"), F.lit(0))
    around = F.slice("words", begin + 1, F.col("origin") + 2 * F.col("length") - begin)
    passages = places.select(
        "key", "item", begin.alias("begin"), around.alias("around")
    )
    shingled = passages.withColumn(
        "found", _build_text_shingles("around", search.shingle_words)
    )
    positions = F.transform(
        "shingles", lambda shingle: F.array_position("found", shingle).cast("int")
    )
    paired = (
        LookupTable(weighted, ["item"])
        .join(shingled)
        .withColumn("positions", positions)
    )

    shared = F.zip_with(
        "positions",
        "weights",
        lambda position, weight: F.when(position > 0, weight).otherwise(0.0),
    )
    first = F.array_min(F.array_remove("positions", 0))
    last = F.array_max("positions")
    scored = paired.select(
        "key",
        "item",
        (F.col("begin") + first - 1).alias("first_word"),
        F.least(last - first + search.shingle_words, F.size("around")).alias("n_words"),
        (_total(shared) / _total("weights")).alias("similarity"),
    )
    return scored.where(F.col("similarity") >= search.min_similarity)
