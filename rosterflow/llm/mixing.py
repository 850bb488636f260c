"""Mixing sources to target weights by Sainte-Laguë apportionment, with built-in expressions only.

The mix is a number of blocks of equally many words. Like the seats of a parliament, they go one by one to the source
with the highest quotient ``target / (2 * blocks so far + 1)``. Each shard takes the next equal share of that sequence,
so it has a whole quota of blocks from each source, and any first shards are themselves a fair mix.

A source's documents lie on a ring in seeded order, which is cut into blocks. From a seeded block on, the shards take
their quotas in turn, going round again for each further epoch. So the passes over any two documents of a source
differ by at most one, and only documents at the end of a quota are cut.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.rows import (
    WORD_PATTERN,
    document_key,
    join_documents,
    hash_range_bucket,
    row_id,
    row_key,
    get_shuffle_partitions,
    assign_row_ids,
    with_exclusive_prefix_sum,
    text_or_empty,
)
from rosterflow.operators.joins import LookupTable
from rosterflow.operators.ordered import OrderedGroups, running_sum
from rosterflow.storage import materialize

# Blocks shrink until the smallest target has this many, so that rounding misses no target by more than about 0.5%.
_MIN_BLOCKS = 200


@dataclass(frozen=True)
class MixConfig:
    """What to mix.

    ``weights`` maps sources to weights, and leaves the others out; or it is a sequence that is repeated over the
    sources in the order of their code points, null last. The sources share ``volume`` times the words of the corpus.
    None gives more than ``max_epochs`` times its words, and what it can't give is shared out again by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    shards: int = 24
    max_block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """``quotas`` has the ``blocks`` of each ``source`` and ``shard``, and ``takes`` a row for each input row.

    A take has ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, the words ``taken``, and the
    ``pieces`` that they make: each a ``shard``, an ``epoch``, a ``first_word`` and ``n_words``. Its ``draw`` orders it
    on the ring, and ``copy`` numbers the rows that have one id and text.
    """

    block_words: int
    quotas: DataFrame
    takes: DataFrame


def plan_mix(docs: DataFrame, recipe: MixConfig) -> MixPlan:
    """Decide which words of which documents each shard takes. ``docs`` also needs a ``source``.

    The null source is a source like any other. Null and empty texts have size 0 and nothing is taken of them. Null
    ids and repeated rows are documents of their own, and further columns are ignored. Equal quotients go to the
    source that sorts first. The plan depends on the seed and the rows, not on their order or partitioning.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    rows = assign_row_ids(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=size
    ).withColumn("party", _source_key())
    sizes = materialize(
        rows.groupBy("party", "source").agg(F.sum("size").alias("source_size")),
        "sources",
    )
    sources = materialize(
        _with_targets(_with_weights(sizes, recipe.weights), recipe), "targets"
    )

    giving = sources.where(F.col("target") > 0)
    exact_sum = F.sum(F.col("target").cast("decimal(38, 6)")).cast("double")
    parties, words, least = giving.select(
        F.count("*"), exact_sum, F.min("target")
    ).first()
    block_words = max(1, min(recipe.max_block_words, int(least or 0) // _MIN_BLOCKS))
    quotas = materialize(
        _allocate_blocks(giving, parties, words or 1.0, block_words, recipe.shards),
        "quotas",
    )

    takes = _select_documents(rows, sources, quotas, block_words, recipe)
    return MixPlan(block_words, quotas.select("source", "shard", "blocks"), takes)


def mix_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix in whole documents with all their columns: each row as often as :func:`plan_mix` takes it, rounded.

    A row tells that number from its own draw, so texts are not shuffled. Only rows that repeat an id and a text can't
    know their draws, and are joined to the plan.
    """
    copies = F.round(F.try_divide("taken", "size")).cast("int").alias("copies")
    takes = plan_mix(docs, recipe).takes.where(F.col("size") > 0)
    takes = materialize(
        takes.select("key", "copy", "draw", _source_key().alias("party"), copies),
        "copies",
    )

    draw = _sampling_hash(row_id(document_key(), F.lit(0)), recipe)
    rows = docs.where(text_or_empty().rlike(WORD_PATTERN)).select(
        row_key().alias("key"),
        _source_key().alias("party"),
        draw.alias("draw"),
        F.struct("*").alias("document"),
    )
    repeats = takes.where(F.col("copy") > 0).select("key")
    if repeats.isEmpty():
        return _replicate_by_arc(rows, takes)

    repeated = LookupTable(materialize(repeats.distinct(), "repeated"), ["key"])
    chosen = repeated.join(takes, "left_semi").select(
        F.explode(F.array_repeat("key", "copies")).alias("key")
    )
    joined = join_documents(
        chosen, repeated.join(rows, "left_semi").select("document.*")
    )
    return _replicate_by_arc(repeated.join(rows, "left_anti"), takes).union(
        joined.select("document.*")
    )


def _replicate_by_arc(rows: DataFrame, takes: DataFrame) -> DataFrame:
    """Each ``document`` as often as the takes around its ``draw`` have ``copies``.

    A source's ring has at most two arcs, of which one is taken once more than the other. If one of them runs round the
    end of the ring, its least and greatest draws enclose those of the other, so the inner range decides.
    """
    arcs = takes.groupBy("party", "copies").agg(
        F.min("draw").alias("first"), F.max("draw").alias("last")
    )
    rings = arcs.groupBy("party").agg(
        F.collect_list(F.struct("first", "last", "copies")).alias("arcs")
    )
    located = LookupTable(materialize(rings, "arcs"), ["party"]).join(rows, "inner")
    inner = F.array_max(
        F.filter("arcs", lambda arc: F.col("draw").between(arc["first"], arc["last"]))
    )
    return located.select(
        "document", F.explode(F.array_repeat(F.lit(0), inner["copies"]))
    ).select("document.*")


def _source_key() -> Column:
    """The ``source`` as a key that is never null, and sorts by code point with the null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _sampling_hash(identity: Column, recipe: MixConfig) -> Column:
    return F.xxhash64(F.lit(recipe.seed), identity)


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*named, F.lit(0.0)))
    ranked = (
        OrderedGroups.of(sources, [], ["party"]).add(rank=running_sum(F.lit(1))).rows()
    )
    turn = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), turn)
    ).drop("rank")


def _with_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's ``target``: its cap, or its weight times the level at which the targets fill the volume.

    Sources reach their caps in the order of cap per weight. Taking the first few as capped gives a level that is
    never too high, and right for the true number, so the level is the greatest of these.
    """
    words, weight = sources.select(F.sum("source_size"), F.sum("weight")).first()
    cap = F.col("source_size") * recipe.max_epochs
    weighted = sources.where(F.col("weight") > 0).withColumn(
        "fills_at", cap / F.col("weight")
    )
    ordered = OrderedGroups.of(weighted, [], ["fills_at", "party"])
    so_far = ordered.add(
        caps=running_sum(cap), weights=running_sum(F.col("weight"))
    ).rows()
    words_left = recipe.volume * (words or 0) - (F.col("caps") - cap)
    weight_left = F.greatest((weight or 0.0) - F.col("weights"), F.lit(0.0)) + F.col(
        "weight"
    )
    level = so_far.select(F.max(words_left / weight_left)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(cap.cast("double"), F.col("weight") * level)
    ).drop("weight")


def _allocate_blocks(
    sources: DataFrame, parties: int, words: float, block_words: int, shards: int
) -> DataFrame:
    """The ``blocks`` of each source in each ``shard``, and its ``blocks_before`` in the earlier shards.

    Not every quotient is listed. Rounding each source's share of ``m`` seats gives exactly the quotients above some
    value, and within ``parties / 2`` of ``m`` of them. So the seats are certain that a slightly smaller ``m`` gives,
    and only those up to a slightly larger one are ranked.
    """
    total = round(words / block_words)
    houses = sources.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    houses = houses.withColumn("house", F.expr(f"{total}L * (shard + 1) div {shards}"))

    def seats(margin: float) -> Column:
        return F.greatest(
            F.floor(F.col("target") / words * (F.col("house") + margin) + 0.5), F.lit(0)
        )

    bounded = houses.withColumns(
        {"certain": seats(-parties / 2 - 1), "possible": seats(parties / 2 + 1) + 1}
    )
    vacancies = bounded.groupBy("shard").agg(
        (F.max("house") - F.sum("certain")).alias("vacant")
    )
    claims = bounded.withColumn(
        "seat", F.explode(F.sequence(F.col("certain") + 1, "possible"))
    )
    claims = claims.withColumn("weakness", (2 * F.col("seat") - 1) / F.col("target"))
    ranked = (
        OrderedGroups.of(claims, ["shard"], ["weakness", "party"])
        .add(rank=running_sum(F.lit(1)))
        .rows()
    )

    won = F.max("certain") + F.count_if(F.col("rank") <= F.col("vacant"))
    seated = (
        ranked.join(F.broadcast(vacancies), "shard")
        .groupBy(*sources.columns, "shard")
        .agg(won.alias("seats"))
    )
    before = F.expr("lag(seats, 1, 0) OVER (PARTITION BY party ORDER BY shard)")
    return seated.withColumns(
        {"blocks_before": before, "blocks": F.col("seats") - before}
    )


def _select_documents(
    rows: DataFrame,
    sources: DataFrame,
    quotas: DataFrame,
    block_words: int,
    recipe: MixConfig,
) -> DataFrame:
    """Lay each source's documents on its ring, and intersect their passes with the stretch that each shard takes."""
    drawn = rows.withColumn("draw", _sampling_hash(F.col("row_id"), recipe))
    stretch = hash_range_bucket(F.col("draw"), get_shuffle_partitions(rows))
    laid = with_exclusive_prefix_sum(
        drawn, "offset", F.col("size"), ["party"], [stretch], ["draw", "row_id"]
    )
    laid = LookupTable(sources.drop("source"), ["party"]).join(laid)

    # Places count from the seeded block. The document across that block has one more pass, which starts before it.
    ring = F.greatest("source_size", F.lit(1))
    origin = (
        F.pmod(F.xxhash64(F.lit(recipe.seed), "party"), F.ceil(ring / block_words))
        * block_words
    )
    laps = laid.withColumn(
        "lap", F.explode(F.sequence(F.lit(-1), F.lit(recipe.max_epochs - 1)))
    )
    passes = laps.withColumn(
        "begin", F.pmod(F.col("offset") - origin, ring) + F.col("lap") * ring
    )
    passes = passes.withColumn("end", F.col("begin") + F.col("size")).where(
        (F.col("lap") >= 0) | (F.col("end") > 0)
    )

    # Passes meet the shards' runs in cells about as long as a run. A piece counts in the cell where it starts.
    def cell(place: Column) -> Column:
        return F.floor(
            place
            / F.greatest(F.ceil(F.col("target") / recipe.shards), F.lit(block_words))
        )

    def cells(begin: Column, end: Column) -> Column:
        return F.explode_outer(
            F.when(begin < end, F.sequence(cell(begin), cell(end - 1)))
        ).alias("cell")

    low = F.col("blocks_before") * block_words
    high = F.least(
        low + F.col("blocks") * block_words, F.col("source_size") * recipe.max_epochs
    )
    run = F.struct("shard", low.alias("low"), high.alias("high"))
    runs = quotas.select("party", cells(low, high), run.alias("run"))
    by_cell = (
        runs.dropna().groupBy("party", "cell").agg(F.collect_list("run").alias("runs"))
    )
    located = passes.select("*", cells(F.greatest("begin", F.lit(0)), F.col("end")))
    met = LookupTable(materialize(by_cell, "runs"), ["party", "cell"]).join(located)
    met = met.withColumn("run", F.explode_outer("runs"))

    first = F.greatest("begin", "run.low")
    after = F.least("end", "run.high")
    piece = F.struct(
        "run.shard",
        F.floor(first / ring).cast("int").alias("epoch"),
        (first - F.col("begin")).alias("first_word"),
        (after - first).alias("n_words"),
    )
    starts_here = F.isnotnull("run") & (first < after) & (cell(first) == F.col("cell"))
    pieces = met.withColumn("piece", F.when(starts_here, piece))
    return (
        pieces.groupBy(
            "row_id",
            "key",
            "copy",
            "draw",
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
        )
        .agg(
            F.coalesce(F.sum("piece.n_words"), F.lit(0)).alias("taken"),
            F.sort_array(F.collect_list("piece")).alias("pieces"),
        )
        .drop("row_id")
    )
