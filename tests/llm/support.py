"""Sample corpora and helpers for the corpus operator tests."""

import random

import pyarrow.parquet as parquet
from pyspark.sql import functions as F

from axlework.execution import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block chance content copies digest document draw fingerprint key kept length rank root rows salt score size
    text_hash turns weight _block _part""".split()

LONG_TEXT = " ".join(f"w{i * i % 7919}" for i in range(150_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two\x0bWords",
    "İSTANBUL Straße no\xa0break ﬁne é ́x",
    "日本語のテキスト 🙂🙂 \x00 \ufeff▁ <s></s> <|endoftext|> a|b",
    LONG_TEXT,
]


def make_documents_df(spark, texts, ids=None, partitions=3):
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = create_local_df(
        spark,
        zip(ids or range(len(texts)), texts, strict=True),
        "doc_id long, text string",
    )
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS}
    ).repartition(partitions)


def generate_text(seed, n_words=60):
    """Generate deterministic text of synthetic words from ``seed``."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu the ing".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def read_texts(data_dir):
    table = parquet.read_table(f"{data_dir}/documents.parquet")
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
