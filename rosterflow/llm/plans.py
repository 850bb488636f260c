"""Predefined jobs that read ``documents``, ``benchmark`` and ``pages`` from ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.decontamination import find_leaks
from rosterflow.llm.html.extraction import extract_main_text, fit_labeller
from rosterflow.llm.jaccard import JaccardJoin
from rosterflow.llm.label_propagation import BalanceConfig
from rosterflow.llm.license_texts import NOTICE_TEMPLATES, PHRASE_TEMPLATES
from rosterflow.llm.licenses import scan_licenses
from rosterflow.llm.mixing import MixConfig, plan_mix
from rosterflow.llm.quality import QualityRules, assess_quality
from rosterflow.llm.repeats import remove_repeats
from rosterflow.llm.sharding import assign_shards
from rosterflow.llm.token_counts import count_tokens
from rosterflow.llm.vocabularies import PIECE_VOCABULARY, Vocabulary
from rosterflow.sources.files import repartition_small_file

SHARDS = 24
DEFAULT_MIX_CONFIG = MixConfig(
    weights=(5, 2, 1), volume=1.5, max_epochs=2, shards=SHARDS
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a Parquet table (all by default), repartitioning small files for parallelism."""
    path = f"{data_dir}/{name}.parquet"
    return repartition_small_file(
        spark.read.parquet(path).select(*columns or "*"), path
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text", *extra_columns)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only the three short phrase templates: the
    match count, the start offsets of the first and last match, and the matched labels. ``labels`` also includes the
    longer notice templates, and ``score`` is the highest span similarity, or 0 if nothing matched.
    """

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    scanned = scan_licenses(
        _read_documents(spark, data_dir), PHRASE_TEMPLATES + NOTICE_TEMPLATES
    )
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"] < len(PHRASE_TEMPLATES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("spans.label").alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items and the best match and its offset."""
    leaks = find_leaks(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark", "item_id", "text"),
    )
    best_match = F.get("leaks", 0)
    return leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
        best_match["first_word"].cast("long").alias("first_word"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, using unigram tokenization with a public vocabulary."""
    return count_tokens(
        _read_documents(spark, data_dir),
        Vocabulary.read(PIECE_VOCABULARY, tokenizer_dir),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the size of the corpus.

    Source weights cycle through 5, 2 and 1, and each source is capped at two epochs.
    """
    selections = plan_mix(
        _read_documents(spark, data_dir, "source"), DEFAULT_MIX_CONFIG
    ).takes
    return selections.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes, and return removal counts and a hash of each remaining text.

    Duplicate passages of 50 or more words are reported even if they are below the byte threshold: ``n_passage_words``
    counts the words they cover, and ``n_passages`` counts the maximal runs of those words.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return F.aggregate(
            spans_col,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["begin"],
        )

    return remove_repeats(
        _read_documents(spark, data_dir), min_bytes=400, min_words=50
    ).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        sum_span_lengths("passages").alias("n_passage_words"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def fertility_quality(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's quality filter result, rejection reason and fertility metrics for the first vocabulary."""
    results = assess_quality(
        _read_documents(spark, data_dir, "lang"), QualityRules.standard(tokenizer_dir)
    )
    metric_names = ("n_tokens", "chars_per_token", "fallback_share", "entropy")
    return results.withColumns(
        {name: F.col("fertility")[0][name] for name in metric_names}
    ).drop("fertility")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose five-word shingles have at least 80% Jaccard similarity."""
    return JaccardJoin.of(_read_documents(spark, data_dir)).groups()


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards, co-locating identical texts.

    ``law`` indicates that the shards are balanced by bytes. The assignment is not a function of the id, so
    ``grown_shard``, the document's shard if one more shard were added, is always null.
    """
    return assign_shards(
        _read_documents(spark, data_dir), BalanceConfig(SHARDS)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    return extract_main_text(pages, fit_labeller(pages))
