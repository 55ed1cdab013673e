"""Helpers for building small test corpora. All text, including toxic words, is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "a",
    "A",
    "two words",
    "It's 2024, isn't it?! They'LL say 'so'...",
    "İstanbul ΣΊΣΥΦΟΣ ǅ ß É é é ́",
    "no break　wide\x85next\x1cfile​zero\vtab",
    "<|endoftext|>",
    "x<|startoftext|>y <|ENDOFTEXT|> <|endoftext",
    "😀👍🏽 漢字かな � \0nul",
    "line one\r\nline two\rline three\n\n",
    "z" * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_id _variant _salt row rank word ids length order score root fingerprint identity key content "
    "version host path lines others offset piece size terms"
).split()

TOXIC_WORDS = ["grobnak", "snivelwort", "mudwhelp", "blightgob"]


def generate_words(count: int, seed: object = 0) -> list[str]:
    """Generate synthetic words with a skewed distribution: a few are common, most are rare."""
    rng = random.Random(seed)
    syllables = "ka lo mi ra ten so vu ne dor pi ül és".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: object = 0) -> str:
    """Generate a single line of synthetic words."""
    return " ".join(generate_words(count, seed))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case and very long texts, with extreme, null and duplicate IDs and duplicate rows."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(30_000),
                *(generate_text(40, n) for n in range(20)),
            ],
            start=1,
        )
    )
    duplicate_row = (100, generate_text(60, "repeated"))
    return [
        *rows,
        *[duplicate_row] * 3,
        (100, generate_text(60, "same id")),
        (None, generate_text(60, "no id")),
        (None, None),
        (2**63 - 1, "a"),
        (-(2**63), "two words"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def create_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a pages DataFrame from (page_id, url, html) tuples."""
    return spark.createDataFrame(list(rows), "page_id bigint, url string, html string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names that every operator must tolerate."""
    return df.select(
        "*",
        *[F.lit("extra").alias(name) for name in (*CONFLICTING_COLUMN_NAMES, "a.b")],
    )


def generate_toxic_text(count: int, seed: int) -> str:
    """Generate synthetic text with two toxic words inserted at random positions."""
    rng = random.Random(seed)
    words = generate_words(count, seed)
    for toxic_word in rng.sample(TOXIC_WORDS, 2):
        words.insert(
            rng.randrange(count), rng.choice([toxic_word, toxic_word.title() + "!"])
        )
    return " ".join(words)
