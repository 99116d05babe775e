import hashlib
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from axlework.llm import queries
from axlework.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from axlework.llm.skew import salted_join
from axlework.specifications import load_specifications
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
)
from tests.support import assert_same_rows, collect_tuples


def content(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def colliding_digest(text):
    return (F.length(text) % 2).cast("string")


@pytest.mark.parametrize("digest", [sha256, colliding_digest])
def test_groups_by_text_despite_hash_collisions(spark, digest):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "a \t b",
        "a\nb",
        "a b ",
        "A b",
        "a\xa0b",
        LONG_TEXT + "!",
        *["hot"] * 700,
    ]
    contents = list(map(content, texts))
    expected = [
        (n, contents.index(c), contents.count(c), contents.index(c) == n)
        for n, c in enumerate(contents)
    ]
    actual_df = find_exact_duplicates(
        make_documents_df(spark, texts, partitions=5), salts=3, digest=digest
    )
    assert_same_rows(
        collect_tuples(actual_df.select("doc_id", "keep_id", "group_size", "kept")),
        expected,
    )


def test_digest_is_sha256_of_whitespace_normalized_text(spark):
    actual = dict(
        collect_tuples(
            find_exact_duplicates(make_documents_df(spark, EDGE_CASE_TEXTS)).select(
                "doc_id", "digest"
            )
        )
    )
    assert actual == {
        n: hashlib.sha256(content(text).encode()).hexdigest()
        for n, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_drop_duplicates_preserves_columns_and_keeps_one_row_per_group(spark):
    docs = make_documents_df(
        spark,
        ["x", "x", "x", "y", "z", "z", None, "", "w"],
        ids=[5, 5, 9, 9, None, 3, 7, 8, None],
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(5, "x"), (9, "y"), (3, "z"), (7, None), (None, "w")]
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id", "text", "digest")),
        [(*row, "my digest") for row in expected],
    )


def test_drop_duplicates_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium):
    conn = duckdb.connect()
    conn.read_parquet(f"{medium}/documents.parquet").create_view("documents")
    expected = conn.sql(load_specifications()["exact_duplicate_groups"]).fetchall()
    assert_same_rows(
        collect_tuples(queries.exact_duplicate_groups(spark, medium)), expected
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, null, id % 1000) as key"
    )
    lookup_df = (
        spark.range(500)
        .selectExpr("nullif(id, 0) as key", "id + 1 as value")
        .hint("merge")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left", "id")
    expected = [
        (None, n, 1) if n % 2 == 0 else (n % 1000, n, n % 1000 + 1) for n in range(6000)
    ]
    expected = [(key, n, value if value <= 500 else None) for key, n, value in expected]
    assert_same_rows(collect_tuples(joined_df.select("key", "id", "value")), expected)
    assert re.search(r"hashpartitioning\(.*_part", get_executed_plan(joined_df))
