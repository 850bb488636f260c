"""Licence detection using k-gram matching and diagonal voting.

Every word k-gram in a document is hashed and joined to its positions in the licence templates. Each hit votes for a
diagonal: the word offset in the document at which the template would start. Insertions and deletions shift the
diagonal, so votes from neighbouring diagonals are merged into the local maximum. Spans with enough votes are verified
by word-level edit distance to the template. Each hit includes a small context window, so full texts are never shuffled.
"""

import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.license_texts import (
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    LicenseTemplate,
)
from rosterflow.llm.rows import digest, document_key, text_or_empty
from rosterflow.storage import materialize

# List separators individually: Java regex uses a lookup table for single characters, but much slower calls for ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# For word-level edit distance, each distinct template word is encoded as one character, starting at this code point.
_FIRST_SYMBOL = ord("A")
_UNKNOWN_WORD_SYMBOL = "?"
# These limits bound the template broadcast size and keep the symbols below the Unicode surrogate range.
_MAX_WORDS = 1_000_000
_MAX_WORDS_PER_TEMPLATE = 50_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = PHRASE_TEMPLATES + NOTICE_TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the verified licence ``spans``, in text order, for each input row.

    Each span has zero-based ``first_word`` and ``last_word`` offsets, a ``template`` index, a ``label`` and a
    ``similarity``. Words are runs of letters, digits and non-ASCII characters, compared after lowercasing A-Z. During
    verification, a word more than ``gram_words`` away from every hit counts as a mismatch. Ties between diagonals go
    to the earliest. Null and empty texts have no words or spans. Rows with null ids and duplicate rows each produce
    an output row, and extra columns are ignored.

    The texts are scanned once, eagerly. Their word counts and hits are materialized in the shared folder.
    """
    grams, template_metadata = _build_template_tables(
        docs.sparkSession, templates, gram_words
    )
    gram_sizes = sorted(
        {min(gram_words, len(_tokenize_template(template))) for template in templates}
    )
    lowercase_text = _lowercase_ascii(text_or_empty(), templates)
    # Salt the key with the partition id so that heavily duplicated rows don't skew a single task.
    key = digest(document_key(), F.spark_partition_id().cast("string"))
    tokenized = docs.select(
        key.alias("key"),
        "doc_id",
        F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    docs_and_hits = materialize(
        _build_doc_and_hit_rows(tokenized, grams, gram_sizes, gram_words), "hits"
    )
    doc_rows = docs_and_hits.where(F.isnull("template"))
    hits = docs_and_hits.where(F.isnotnull("template"))

    votes = _count_diagonal_hits(hits).join(F.broadcast(template_metadata), "template")
    spans = (
        _verified(_merge_diagonals(votes))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
    return doc_rows.join(spans, "key", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _lowercase_ascii(text: Column, templates: Sequence[LicenseTemplate]) -> Column:
    """Lowercase A-Z in the text.

    ``lower`` is much cheaper than ``translate``, but also changes non-ASCII letters. That is safe for ASCII templates
    as long as those letters stay non-ASCII, which holds for all except the Kelvin sign.
    """
    if not all(template.text.isascii() for template in templates):
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    without_kelvin = F.replace(
        text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}")
    )
    # Without this collation, lower uses the JVM locale, and the Turkish locale doesn't map I to i.
    return F.collate(F.lower(F.collate(without_kelvin, "UNICODE")), "UTF8_BINARY")


def _tokenize_template(template: LicenseTemplate) -> list[str]:
    return re.findall(_WORD_PATTERN, template.text.translate(_LOWER_CASE))


def _build_template_tables(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Build the k-gram position index and the per-template metadata used for merging and verification."""
    tokenized = [_tokenize_template(template) for template in templates]
    lengths = list(map(len, tokenized))
    if (
        not 0 < min(lengths, default=0) <= max(lengths) <= _MAX_WORDS_PER_TEMPLATE
        or sum(lengths) > _MAX_WORDS
    ):
        raise ValueError(
            f"templates need 1 to {_MAX_WORDS_PER_TEMPLATE} words each, and {_MAX_WORDS} at most"
        )
    grams, metadata = [], []
    for template_id, (template, words) in enumerate(
        zip(templates, tokenized, strict=True)
    ):
        gram_size = min(gram_words, len(words))
        positions = range(len(words) - gram_size + 1)
        max_edits = len(words) * (100 - template.min_percent) // 100
        symbols = {
            word: chr(_FIRST_SYMBOL + index)
            for index, word in enumerate(dict.fromkeys(words))
        }
        grams += [
            {
                "template": template_id,
                "place": pos,
                "words": words[pos : pos + gram_size],
            }
            for pos in positions
        ]
        metadata.append(
            {
                "template": template_id,
                "label": template.label,
                "edits": max_edits,
                # Each edit invalidates at most gram_size k-grams.
                "min_votes": max(1, len(positions) - gram_size * max_edits),
                "vocabulary": list(symbols),
                "symbols": [_UNKNOWN_WORD_SYMBOL, *symbols.values()],
                "spelling": "".join(map(symbols.get, words)),
            }
        )
    hashed = spark.createDataFrame(pa.Table.from_pylist(grams)).withColumn(
        "gram", F.xxhash64(F.size("words"), "words")
    )
    return hashed.drop("words"), spark.createDataFrame(pa.Table.from_pylist(metadata))


def _build_doc_and_hit_rows(
    tokenized: DataFrame, grams: DataFrame, gram_sizes: Sequence[int], context_size: int
) -> DataFrame:
    """Return one row per document with a null ``template``, plus one row per k-gram ``hit`` in a template."""
    position = F.col("position")
    is_sentinel = F.isnull("word")
    hashes = [
        F.xxhash64(
            F.lit(gram_size),
            "word",
            *(F.get("words", position + offset) for offset in range(1, gram_size)),
        )
        for gram_size in gram_sizes
    ]
    # Append a null sentinel after the last word to produce the document-level row.
    positions = tokenized.select(
        "*", F.posexplode_outer(F.array_append("words", None)).alias("position", "word")
    )
    hashed = positions.withColumn(
        "gram", F.explode_outer(F.when(~is_sentinel, F.array(*hashes)))
    )
    joined = hashed.join(F.broadcast(grams), "gram", "left").where(
        is_sentinel | F.isnotnull("template")
    )

    diagonal = (position - F.col("place")).alias("diagonal")
    start = F.greatest(position - context_size, F.lit(0))
    context = F.slice("words", start + 1, position + 2 * context_size - start)
    hit = F.when(
        ~is_sentinel,
        F.struct(position, diagonal, start.alias("start"), context.alias("words")),
    )
    return joined.select(
        "key",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "template",
        hit.alias("hit"),
    )


def _count_diagonal_hits(hits: DataFrame) -> DataFrame:
    """Collect the distinct ``hits`` for each document, template and diagonal."""
    diagonal = F.col("hit.diagonal").alias("diagonal")
    return hits.groupBy("key", "n_words", "template", diagonal).agg(
        F.collect_set("hit").alias("hits")
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Keep diagonals with the most votes within the template's edit limit, and merge in the hits from that band."""
    scaled_diagonal = F.col("diagonal") / (F.col("edits") + 0.5)
    window = (
        Window.partitionBy("key", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    score = F.struct(
        F.size("hits").alias("votes"), (-F.col("diagonal")).alias("earliness")
    )
    merged = votes.withColumns(
        {
            "is_peak": score == F.max(score).over(window),
            "band": F.flatten(F.collect_list("hits").over(window)),
        }
    )
    peaks = merged.where(F.col("is_peak") & (F.size("band") >= F.col("min_votes")))
    return peaks.withColumn("hits", F.sort_array("band"))


def _verified(candidates: DataFrame) -> DataFrame:
    """Return the ``span`` of each candidate whose edit distance is within its template's limit."""
    template_length = F.length("spelling")
    bounds = {
        "first_word": F.greatest(F.element_at("hits", 1)["diagonal"], F.lit(0)),
        "last_word": F.least(
            F.element_at("hits", -1)["diagonal"] + template_length, "n_words"
        )
        - 1,
    }
    encoded_span = F.array_join(
        F.transform(F.sequence("first_word", "last_word"), _symbol_at), ""
    )
    scored = candidates.withColumns(bounds).withColumn(
        "distance", F.levenshtein(encoded_span, "spelling")
    )
    similarity = 1 - F.col("distance") / template_length
    span = F.struct(
        "first_word", "last_word", "template", "label", similarity.alias("similarity")
    )
    return scored.where(F.col("distance") <= F.col("edits")).select(
        "key", span.alias("span")
    )


def _symbol_at(position: Column) -> Column:
    """Encode the word at ``position`` as a template symbol, using the last hit whose context starts at or before it."""
    hit = F.try_element_at(
        F.filter("hits", lambda hit: hit["start"] <= position), F.lit(-1)
    )
    word = F.get(hit["words"], (position - hit["start"]).cast("int"))
    return F.get(
        "symbols",
        F.coalesce(F.array_position("vocabulary", word), F.lit(0)).cast("int"),
    )
