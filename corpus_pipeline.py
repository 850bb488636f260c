"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``benchmark`` table.
Stages process all rows of ``docs`` and preserve all input columns, regardless of name. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.llm.decontamination import drop_contaminated
from rosterflow.llm.jaccard import drop_near_duplicates
from rosterflow.llm.label_propagation import BalanceConfig
from rosterflow.llm.mixing import mix_documents
from rosterflow.llm.plans import SHARDS, DEFAULT_MIX_CONFIG, read_table
from rosterflow.llm.quality import QualityRules, drop_low_quality
from rosterflow.llm.sharding import shard_documents
from rosterflow.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null or empty text. Duplicates get the same result."""
    return drop_low_quality(docs, QualityRules.standard())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group (nulls last). Rows with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty text is kept, and duplicates get the same result."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark", "item_id", "text")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights, treating null as a source. Drop rows with no words."""
    return mix_documents(docs, DEFAULT_MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicate and all-null rows."""
    return shard_documents(docs, BalanceConfig(SHARDS))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
