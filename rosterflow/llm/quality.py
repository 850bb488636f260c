"""Document quality filters based on tokenizer fertility.

A public vocabulary is a compact model of ordinary text. Encoded data, mojibake and symbol noise tokenize into short
tokens or raw bytes, and spam has few distinct tokens. Three metrics are therefore computed for each vocabulary and
checked against thresholds for the document's language or script: characters per token, the fraction of byte-fallback
tokens, and token entropy. Each document is evaluated independently, in a single pass with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.llm.batches import Batches, split_batches_by_size, map_batches
from rosterflow.llm.rows import text_or_empty
from rosterflow.llm.text_measures import (
    compute_character_metrics,
    compute_repetition_metrics,
    compute_token_metrics,
)
from rosterflow.llm.vocabularies import (
    MULTILINGUAL_VOCABULARY,
    PIECE_VOCABULARY,
    Vocabulary,
    pretokenize,
)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class FertilityBand:
    """Accepted fertility thresholds. Only letters and digits count as characters; entropy is in bits per token."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float = 4.0


# Keyed by script and optional language. Vocabularies cover English best, and use byte fallback for rare scripts.
# Each language's minimum is midway between the highest junk and the lowest clean document in a labelled sample.
FERTILITY_BANDS = {
    ("latin", "en"): FertilityBand(1.87, 7.0, 0.05),
    ("latin", "de"): FertilityBand(1.98, 7.0, 0.05),
    ("latin", "es"): FertilityBand(1.78, 7.0, 0.05),
    ("latin", "fr"): FertilityBand(1.71, 7.0, 0.05),
    ("latin", None): FertilityBand(1.1, 7.0, 0.30),
    ("cyrillic", None): FertilityBand(1.0, 6.0, 0.30),
    ("greek", None): FertilityBand(0.7, 5.0, 0.40),
    ("arabic", None): FertilityBand(0.6, 5.0, 0.50),
    ("hebrew", None): FertilityBand(0.6, 5.0, 0.50),
    ("devanagari", None): FertilityBand(0.4, 5.0, 0.80),
    ("thai", None): FertilityBand(0.5, 5.0, 0.60),
    ("cjk", None): FertilityBand(0.45, 3.0, 0.75),
    ("other", None): FertilityBand(0.2, 7.0, 1.0),
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for word count, repetition and fertility.

    Fertility must be within the document's band for at least one vocabulary. Bands are looked up by script and
    language, falling back to script alone. Scripts with no band, such as ``none`` for text without letters, fail.
    """

    vocabularies: Sequence[Vocabulary]
    bands: Mapping[tuple[str, str | None], FertilityBand] = field(
        default_factory=FERTILITY_BANDS.copy
    )
    min_words: int = 50
    max_repeat_percent: int = 50

    @classmethod
    def standard(cls, tokenizer_dir: str | None = None) -> "QualityRules":
        """Build the default rules with two public vocabularies from ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
        return cls(
            [
                Vocabulary.read(name, tokenizer_dir)
                for name in (PIECE_VOCABULARY, MULTILINGUAL_VOCABULARY)
            ]
        )


def assess_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the quality metrics and filter result for each row of ``docs``.

    ``base_failed`` flags too few words or too much repetition. ``fertility`` holds the metrics for each vocabulary,
    ``reason`` is the first failed rule, and ``kept`` is true if all rules pass. Null and empty texts have no words
    and are rejected. If ``lang`` is null, unknown or missing from the schema, the band is chosen by script alone.
    Rows with null ids and duplicate rows are evaluated like any other row, and extra columns are ignored.
    """
    results = _apply_quality_rules(docs, F.col("doc_id"), rules).withColumnRenamed(
        "carried", "doc_id"
    )
    return results.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reason",
        "script",
        "fertility",
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns unchanged."""
    return (
        _apply_quality_rules(docs, F.struct("*"), rules)
        .where("kept")
        .select("carried.*")
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    metrics = _compute_text_metrics(docs, passthrough, rules.vocabularies).withColumn(
        "band", _lookup_band(rules.bands)
    )
    fertility = [
        _compute_fertility(F.col(f"tokens_{i}"), vocabulary.name)
        for i, vocabulary in enumerate(rules.vocabularies)
    ]
    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    reason = (
        F.when(is_too_short, "few_words")
        .when(is_repetitive, "repetition")
        .when(F.isnull("band"), "script")
        .when(F.forall("fertility.fault", F.isnotnull), F.col("fertility.fault")[0])
    )
    return (
        metrics.withColumn("fertility", F.array(*fertility))
        .withColumns({"base_failed": is_too_short | is_repetitive, "reason": reason})
        .withColumn("kept", F.isnull("reason"))
    )


def _lookup_band(bands: Mapping[tuple[str, str | None], FertilityBand]) -> Column:
    cases = []
    for (script, lang), band in sorted(
        bands.items(), key=lambda entry: entry[0][1] is None
    ):
        condition = (F.col("script") == script) & (
            F.lit(True) if lang is None else F.col("lang") == lang
        )
        cases.append(
            F.when(
                condition,
                F.struct(
                    *(F.lit(float(x)).alias(name) for name, x in asdict(band).items())
                ),
            )
        )
    return F.coalesce(*cases)


def _compute_fertility(token_metrics: Column, vocabulary_name: str) -> Column:
    chars_per_token = F.try_divide("n_alphanumeric", token_metrics["n_tokens"])
    fallback_share = F.try_divide(
        token_metrics["n_fallback"], token_metrics["n_tokens"]
    )
    failure_reason = (
        F.when(fallback_share > F.col("band.max_fallback_share"), "byte_fallback")
        .when(chars_per_token < F.col("band.min_chars_per_token"), "short_tokens")
        .when(chars_per_token > F.col("band.max_chars_per_token"), "long_tokens")
        .when(token_metrics["entropy"] < F.col("band.min_entropy"), "low_entropy")
    )
    return F.struct(
        F.lit(vocabulary_name).alias("vocabulary"),
        token_metrics["n_tokens"].alias("n_tokens"),
        chars_per_token.alias("chars_per_token"),
        fallback_share.alias("fallback_share"),
        token_metrics["entropy"].alias("entropy"),
        failure_reason.alias("fault"),
    )


def _compute_text_metrics(
    docs: DataFrame, passthrough: Column, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts = docs.select(
        passthrough.alias("carried"),
        lang.cast("string").alias("lang"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    metric_fields = [f"{name} long" for name in _COUNT_COLUMNS] + [
        "n_alphanumeric long",
        "script string",
    ]
    metric_fields += [
        f"tokens_{i} struct<n_tokens: long, n_fallback: long, entropy: double>"
        for i in range(len(vocabularies))
    ]
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(", ".join(metric_fields))]
    )
    broadcast_vocabularies = docs.sparkSession.sparkContext.broadcast(
        list(vocabularies)
    )
    return map_batches(
        texts, _measure_texts, schema, vocabularies=broadcast_vocabularies
    )


def _measure_texts(batches: Batches, vocabularies: Broadcast) -> Batches:
    for batch in split_batches_by_size(batches, "text"):
        texts = batch["text"]
        metrics = compute_repetition_metrics(texts) | compute_character_metrics(texts)
        columns = {"carried": batch["carried"], "lang": batch["lang"]}
        columns |= {
            name: metrics[name]
            for name in (*_COUNT_COLUMNS, "n_alphanumeric", "script")
        }
        words, text_indices = pretokenize(texts)
        for i, vocabulary in enumerate(vocabularies.value):
            columns[f"tokens_{i}"] = compute_token_metrics(
                words, text_indices, len(texts), vocabulary
            )
        yield pa.record_batch(columns)
