"""Small test corpora. All documents defined in this module are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bare bucket copies count fingerprint ids kept key keys length n_tokens node offset place row "
    "row_key row_number score size source_key spans target weight"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "an be co da el fi go hu ka lo mé nu or pa ri su te vo".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


# Exceeds the chunk size used for text processing.
VERY_LONG_TEXT = generate_text(99, 230_000)

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "It's 12,345 ÉTÉ été — 日本語 😀 \n\nend\u3000 <|endoftext|>x.. \x00\x1c "),
    (6, generate_text(1, 40)),
    (6, generate_text(1, 40)),
    (6, generate_text(2, 30)),
    (None, generate_text(1, 40)),
    (None, None),
    (-7, generate_text(3, 20).replace(" ", "\n\n")),
    (2**62, "  " + generate_text(3, 20)),
    (8, VERY_LONG_TEXT),
]


def load_docs(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def make_docs_df(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    """Create a DataFrame from ``rows`` with extra columns to expose column name collisions."""
    extra_columns = {
        name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    return spark.createDataFrame(list(rows), schema).withColumns(extra_columns)
