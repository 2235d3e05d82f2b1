"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "group",
    "size",
    "order",
    "rank",
    "rate",
    "copy",
    "kept",
    "n_words",
    "coverage",
    "a.b",
)


def generate_text(seed, num_words=80):
    """Generate lines of random words; texts with different seeds have no overlapping passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


def make_edge_case_rows():
    """Return rows with nulls in every column, empty, blank and very long texts, and duplicate texts, rows and ids."""
    return [
        (1, generate_text(1), "en", "web"),
        (1, generate_text(1), "en", "web"),
        (2, generate_text(1).upper(), None, "web"),
        (3, generate_text(3), "fr", None),
        (3, generate_text(4), "fr", "books"),
        (None, generate_text(5), "en", "books"),
        (None, None, None, None),
        (6, None, "en", "web"),
        (7, "", "en", "web"),
        (8, " \t\r\n\x0b\x0c ", "de", "web"),
        (
            9,
            "Ünï  cödé İ 漢字かな 😀 <|endoftext|> it's\n\n1,000 #*$ \x00\x1c",
            "de",
            "books",
        ),
        (10, generate_text(10, 120_000), "en", "web"),
        (11, "x" * 30_000, "en", "web"),
        (-(2**63), "two words", "en", "web"),
        (2**63 - 1, "again and again\n" * 40, "en", "web"),
    ]


def documents(spark, rows):
    """Create a documents DataFrame in up to three partitions, with extra columns that have conflicting names."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return create_df(
        spark, schema, [(*row, *CONFLICTING_COLUMNS) for row in rows]
    ).coalesce(3)


def create_numbered_documents(spark, texts):
    return documents(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
