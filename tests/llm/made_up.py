"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "block",
        "shard",
        "slot",
        "item",
        "label",
        "row",
        "row_hash",
        "n_tokens",
        "kept",
        "count",
    ),
    *(
        "digest",
        "size",
        "words",
        "hash",
        "docs",
        "wanted",
        "leaked",
        "version",
        "_salt",
        "a.b",
    ),
)

_SYLLABLES = {
    "xa": "ta ne mi so lu ka re po di va ge bo".split(),
    "xb": "zür öl quä ßen ich ung ey fra grö sch ix ém".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "xa") -> str:
    """Generate text with a Zipf-like word distribution, deterministic for a given seed."""
    syllables = _SYLLABLES[lang]
    vocab = [
        *syllables,
        *(a + b + c for a in syllables for b in syllables for c in ["", *syllables]),
    ]
    weights = [1 / rank for rank in range(1, len(vocab) + 1)]
    return " ".join(random.Random(seed).choices(vocab, weights, k=n_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the word at each given position with a new word."""
    words = text.split(" ")
    for pos in positions:
        words[pos] = f"new{chr(ord('a') + pos % 26)}{'x' * (pos // 26 % 5)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [(doc_id, text, "xa", "web") for doc_id, text in enumerate(texts, first_id)]


def make_edge_case_rows() -> list[tuple]:
    """Cover nulls in every column, empty and very long texts, extreme ids, ties and duplicates."""
    duplicate_row = (9001, generate_text(9001, 80), "xa", "web")
    return [
        (None, generate_text(9000, 70), "xa", "web"),
        (None, None, None, None),
        duplicate_row,
        duplicate_row,
        (9002, generate_text(9002, 60), "xa", "web"),
        (9002, generate_text(9003, 90), "xa", "books"),
        (9004, None, "xa", "web"),
        (9005, "", "xa", "web"),
        (9006, " \t\n\x0b\x0c\r\n", "xa", "web"),
        (9007, generate_text(9007, 70), None, None),
        (9008, "İǅ Σς J̌ \x00 no break  😀😀 漢字 a^b. <|endoftext|> it's", "xb", ""),
        (9009, "w" * 30_000, "xa", "web"),
        (-(2**63), generate_text(9010, 60), "xa", "web"),
        (
            2**63 - 1,
            "\n".join(generate_text(seed, 400) for seed in range(9100, 9200)),
            "xa",
            "books",
        ),
    ]


def get_id_text_pairs(rows: Sequence[tuple]) -> list[tuple[int, str]]:
    """Return (doc_id, text) pairs, skipping null ids and treating null text as empty."""
    return [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    extra_cols = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return (
        create_local_df(spark, rows, DOCUMENT_SCHEMA)
        .repartition(3)
        .selectExpr("*", *extra_cols)
    )
