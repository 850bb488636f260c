"""Small test corpora. All text is synthetic or deliberately corrupted."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = "key size words data node shard slot document kept taken label spans part carried n_words".split() + [
    "a.b"
]

_SYLLABLES = "an er in on re st th ing ed es or ly tion ble ha ou".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def apply_word_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[index : index + n_deleted] = [f"x{rng.randrange(10**6)}"] * n_inserted
    return " ".join(tokens)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    return [
        {"doc_id": i, "text": text, "lang": "en", "source": f"s{i % 3}"}
        for i, text in enumerate(texts)
    ]


def make_edge_case_rows(long_words: int = 30_000) -> list[dict]:
    """Build rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate id."""
    duplicate_row = {
        "doc_id": 9005,
        "text": generate_text(150, 9005),
        "lang": "en",
        "source": "s1",
    }
    rows = [
        {},
        {"doc_id": 9001, "source": "s0"},
        {"doc_id": 9002, "text": "", "lang": "en", "source": "empty"},
        {"doc_id": 9003, "text": " \t\r\n\x0b\x0c ", "source": ""},
        {
            "doc_id": 9004,
            "text": generate_text(long_words, 9004),
            "lang": "en",
            "source": "s2",
        },
        duplicate_row,
        duplicate_row,
        {"doc_id": 9005, "text": generate_text(70, 9006), "lang": "xx", "source": "s1"},
        {"text": generate_text(90, 9007)},
        {
            "doc_id": -(2**62),
            "text": "Ünï cödé   漢字 😀 \x00 ▁ <s> K É é\x1c a",
            "source": "é",
        },
    ]
    return [dict.fromkeys(("doc_id", "text", "lang", "source")) | row for row in rows]


def make_documents_df(
    spark: SparkSession, rows: Iterable[dict], clashing: bool = False
) -> DataFrame:
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA)
    return with_conflicting_columns(docs_df) if clashing else docs_df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def has_no_python_udfs(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|InArrow", physical_plan(df))
