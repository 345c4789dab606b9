"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases: null, empty, whitespace only, no letters, one letter, non-ASCII, one huge word, and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34 !?",
    "x",
    "naïve café 日本語 \U0001f600\x00 end  　 ",
    "y" * 70_000,
    " ".join(f"w{i % 9973}" for i in range(150_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "draw",
    "block",
    "shard",
    "epoch",
    "document",
    "score",
    "label",
    "piece",
    "length",
    "digest",
    "a",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def documents(spark, texts, ids=None, langs=None, sources=None):
    count = len(texts)
    columns = (
        ids or range(count),
        texts,
        langs or [None] * count,
        sources or [None] * count,
        [None] * count,
    )
    return make_df(spark, list(zip(*columns)), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_statement(sql, data_dir, table_name):
    """Run a DuckDB query over one table and return the sorted rows."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
    )
    return sorted(connection.execute(sql).fetchall())


def collect_sorted_tuples(df):
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
