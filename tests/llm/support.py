"""Shared helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "place",
    "text_hash",
    "digest",
    "size",
    "key",
    "origin",
    "fingerprint",
    "score",
    "count",
    "a.b",
]


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, ties, duplicate ids and duplicate rows."""
    shared_text = generate_text(1, 60)
    return [
        (1, shared_text, "en", "a"),
        (2, shared_text.replace(" ", "  ", 3), "en", "b"),
        (3, shared_text.replace(" ", " \t", 3), None, None),
        (4, None, "en", "a"),
        (5, "", "en", "a"),
        (6, " \t\r\n\x0b\x0c", "en", "c"),
        (7, generate_text(2, 30_000), "en", "a"),
        (8, generate_text(3, 50), "en", "b"),
        (8, generate_text(3, 50), "en", "b"),
        (9, generate_text(4, 50), "en", "b"),
        (9, generate_text(5, 50), "en", "b"),
        (None, generate_text(6, 50), "en", "a"),
        (None, shared_text, "en", "a"),
        (-1, "ÄÖ Straße İstanbul 漢字 😀 \x00 it's <|endoftext|> 12", "de", "é"),
        (2**62, "one", "en", "B"),
    ]


def table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) tuples or their prefixes, plus CONFLICTING_COLUMNS."""
    documents = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    return documents


def create_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def find_plan_nodes(df: DataFrame, name: str) -> Iterator:
    """Yield the physical plan nodes with the given name. Requires adaptive query execution (AQE) to be disabled."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == name:
            yield node
        stack.extend(map(node.children().apply, range(node.children().size())))


def get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


def read_sample_rows(folder: str, name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    ]
