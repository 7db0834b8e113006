"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"
_SYLLABLES = "ba ke li mo nu ré sö ta vi zu an er".split()


def make_random_words(seed: int, count: int) -> list[str]:
    """Generate random words with few duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def make_random_text(seed: int, count: int) -> str:
    """Generate a line of `count` random words."""
    return " ".join(make_random_words(seed, count))


def make_markov_text(seed: int, count: int, language: int = 0) -> str:
    """Generate text from a small Markov chain in which each word has a few likely successors."""
    vocabulary = make_random_words(-1 - language, 150)
    rng = random.Random(seed)
    index = 0
    words = []
    for _ in range(count):
        index = (7 * index + int(rng.paretovariate(0.8))) % len(vocabulary)
        words.append(vocabulary[index])
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, blank and long texts, and duplicate ids and rows."""
    duplicate_row = (7, make_random_text(7, 80), "en", "a")
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n\v\f ", "en", None),
        (4, "one", "de", "b"),
        (5, "  Ünï  cödé stays whole 漢字 😀\x00\x1c\x85 ", "de", "b"),
        (
            6,
            "\n".join(make_random_text(600 + line, 100) for line in range(300)),
            "en",
            "a",
        ),
        duplicate_row,
        duplicate_row,
        (8, make_random_text(8, 90), "en", "b"),
        (8, make_random_text(9, 70), "en", "b"),
        (None, make_random_text(10, 60), "en", "a"),
        (None, make_random_text(11, 60), None, None),
        (None, None, None, None),
        (-9, "ab " * 400, "en", "c"),
        (2**63 - 1, "x" * 3000, "en", "c"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with up to three partitions."""
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


def make_document_rows(
    texts: list[str | None], first_id: int = 100, source: str = "a"
) -> list[tuple]:
    """Build one English-language document row per text."""
    return [(first_id + i, text, "en", source) for i, text in enumerate(texts)]


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    intermediate_columns = (
        "key",
        "count",
        "hash",
        "start",
        "spans",
        "others",
        "dotted.name",
    )
    return docs.withColumns(
        {name: F.lit("mine") for name in (*intermediate_columns, *names)}
    )


def to_sorted_tuples(rows: DataFrame | list, *columns: str) -> list[tuple]:
    """Return rows as tuples in a deterministic order for comparison."""
    rows = rows.select(*columns).collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
