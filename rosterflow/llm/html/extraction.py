"""Train the block labeller for a crawl and extract the main text of its pages."""

import io
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.batches import (
    Batches,
    split_batches_by_size,
    map_batches,
    lengths_to_offsets,
)
from rosterflow.llm.html.blocks import leaf_blocks
from rosterflow.llm.html.features import Sequences
from rosterflow.llm.html.labeller import Pass, Weights, train
from rosterflow.llm.html.layouts import generate_labelled_page
from rosterflow.llm.rows import text_or_empty

#: An ensemble of independently trained networks whose logits are summed.
Labeller = list[Weights]

_MAX_SAMPLED_PAGE_SIZE = 256 << 10
_PAGES_PER_BATCH = 32
# Fallback text for when the crawl sample contains no words.
_FILLER_WORDS = "lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor".split()


def fit_labeller(
    pages_df: DataFrame,
    sample_size: int = 100,
    num_networks: int = 4,
    training_pages: int = 2400,
    epochs: int = 4,
    seed: int = 0,
) -> Labeller:
    """Train ``num_networks`` networks in parallel, one per task, each on ``training_pages`` synthetic pages.

    The synthetic pages use words from a seeded sample of the crawl: up to ``sample_size`` pages of at most 256 KiB.
    """
    sample_key = F.pmod(
        F.xxhash64(F.lit(seed), "page_id", "url"), F.lit(max(1, pages_df.count()))
    )
    candidates_df = pages_df.select(
        sample_key.alias("draw"), F.make_valid_utf8("html").alias("html")
    ).where(F.col("draw") < sample_size)
    sample_df = (
        candidates_df.where(F.octet_length("html") <= _MAX_SAMPLED_PAGE_SIZE)
        .orderBy("draw", "html")
        .limit(sample_size)
    )
    words = [
        word
        for row in sample_df.collect()
        for block in leaf_blocks(row.html)
        for word in block.text.split()
    ]
    spark = pages_df.sparkSession
    seeds_df = spark.range(
        seed * num_networks, (seed + 1) * num_networks, numPartitions=num_networks
    )
    broadcast_words = spark.sparkContext.broadcast(words or _FILLER_WORDS)
    weights_df = map_batches(
        seeds_df,
        _train,
        "weights binary",
        words=broadcast_words,
        training_pages=training_pages,
        epochs=epochs,
    )
    return [dict(np.load(io.BytesIO(row.weights))) for row in weights_df.collect()]


def fit_on_words(
    words: list[str], training_pages: int, epochs: int, seed: int = 0
) -> Weights:
    """Train one network on synthetic pages generated from the running text in ``words``."""
    synthetic_pages = [
        generate_labelled_page(words, seed * training_pages + i)
        for i in range(training_pages)
    ]
    batches = []
    # Bucket pages by length, since a batch takes one time step per block of its longest page.
    for chunk in batched(synthetic_pages, 4 * _PAGES_PER_BATCH):
        for batch in batched(
            sorted(chunk, key=lambda page: len(page[0])), _PAGES_PER_BATCH
        ):
            blocks, labels = zip(*batch, strict=True)
            batches.append(
                (
                    Sequences.of(blocks),
                    np.fromiter(chain.from_iterable(labels), np.float32),
                )
            )
    return train(batches, epochs, seed)


def extract_main_text(pages_df: DataFrame, labeller: Labeller) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` for each row, in one pass without a shuffle.

    The text consists of the blocks classified as article content, including the headline, joined by single spaces in
    document order. Null or empty ``html`` and pages without an article yield an empty string. Malformed markup is
    parsed on a best-effort basis. Null ids, null URLs and duplicate rows are preserved, and extra columns are ignored.
    """
    html_df = pages_df.select(
        "page_id", "url", F.make_valid_utf8(text_or_empty("html")).alias("text")
    )
    broadcast_labeller = pages_df.sparkSession.sparkContext.broadcast(labeller)
    return map_batches(
        html_df, _extract, html_df.schema, labeller=broadcast_labeller
    ).withColumn("n_chars", F.length("text").cast("long"))


def predict_main_texts(html_pages: list[str], labeller: Labeller) -> list[str]:
    """Return the predicted main text of each page in a batch."""
    pages = list(map(leaf_blocks, html_pages))
    if not any(pages):
        return [""] * len(pages)
    sequences = Sequences.of(pages)
    scores = sum(Pass.run(weights, sequences).scores for weights in labeller)
    content_masks = np.split(scores > 0, lengths_to_offsets(sequences.lengths)[1:-1])
    return [
        " ".join(block.text for block in compress(page, mask))
        for page, mask in zip(pages, content_masks, strict=True)
    ]


def _train(
    batches: Batches, words: Broadcast, training_pages: int, epochs: int
) -> Batches:
    for batch in batches:
        for seed in batch["id"].to_pylist():
            buffer = io.BytesIO()
            np.savez_compressed(
                buffer, **fit_on_words(words.value, training_pages, epochs, seed)
            )
            yield pa.record_batch({"weights": [buffer.getvalue()]})


def _extract(batches: Batches, labeller: Broadcast) -> Batches:
    for batch in split_batches_by_size(batches, "text"):
        texts = pa.array(
            predict_main_texts(batch["text"].to_pylist(), labeller.value),
            batch["text"].type,
        )
        yield batch.drop_columns("text").append_column("text", texts)
