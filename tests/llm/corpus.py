"""Small test corpora. All texts, names and numbers in this directory are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.runtime import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ta", "ko", "mi", "ru", "sen", "ha", "no", "ki"],
    "bb": ["sch", "ung", "ber", "eit", "öl", "zw", "ach", "en"],
    "cc": ["да", "ло", "вы", "при", "ст", "ник", "ое", "жа"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "two words\n",
    "no break and wide\x85spaces    x \x00 \x1f",
    "É É é 😀😀 中文 é ́ İ ẞ ΟΔΟΣ",
    "it's <|endoftext|> we'll ^ ^^ 12345 '' 's",
    "line\nline\n\n \nline\r\nline",
    "x" * 5000,
    "la " * 400,
]


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_row(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame from tuples of `make_document_row` arguments."""
    return create_literal_df(
        spark, (make_document_row(*row) for row in rows), DOCUMENT_SCHEMA
    ).coalesce(n_partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate texts, rows and IDs."""
    regular_rows = [
        (100 + i, generate_text(i, 60), "aa", f"site{i % 2}") for i in range(8)
    ]
    return [
        *((i, text, "aa", "web") for i, text in enumerate(EDGE_CASE_TEXTS)),
        *regular_rows,
        regular_rows[0],
        (101, generate_text(50, 30), None, None),
        (None, generate_text(51, 30), "aa", None),
        (None, None, None, None),
        (-5, regular_rows[2][1], "aa", "web"),
        (2**62, generate_text(52, 250_000), "aa", "web"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = (
        "score size key salt row row_key node holder count spans ids start offset host target weight quality rejected "
        "epoch n_copies taken source_size ticket signature set_aside n gram origin _slice "
        "words block slots place piece id part mask is_copy rows trie good leaf root proof tree position copy"
    )
    return docs.withColumns({name: F.lit("extra") for name in names.split()})
