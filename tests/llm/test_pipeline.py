"""End-to-end tests for the corpus pipeline. The insult used as toxic content is fictional."""

import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from axlework.execution import (
    run_concurrently,
    create_local_df,
    materialize,
    get_scratch_dir,
)
from tests.llm.support import LONG_TEXT, make_documents_df, generate_text
from tests.support import collect_tuples


def test_each_stage_is_applied_and_intermediate_stages_preserve_schema(spark, tmp_path):
    clean = {n: generate_text(n) for n in range(100)} | {100: None, 101: LONG_TEXT}
    toxic = {n: f"{generate_text(n)} grobwitch" for n in range(200, 230)}
    exact_duplicates = {300: generate_text(1).replace(" ", "\n "), 301: ""}
    near_duplicates = {
        400: generate_text(2).upper(),
        401: LONG_TEXT + " more",
        402: " ",
    }
    texts = clean | toxic | exact_duplicates | near_duplicates
    docs_df = make_documents_df(spark, [*texts.values(), generate_text(3)], [*texts, 3])
    docs_df = docs_df.selectExpr("*", "string(nullif(doc_id % 3, 0)) as source")
    labels = [(n, int(n in toxic)) for n in [*range(80), *range(200, 220)]]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs_df.dtypes
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    *intermediate_dfs, packed_df = results[1:]
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        sorted(n for (n,) in collect_tuples(df.select("doc_id")))
        for df in intermediate_dfs
    )
    assert non_toxic_ids == sorted([*clean, *exact_duplicates, *near_duplicates, 3])
    assert exact_dedup_ids == sorted([*clean, *near_duplicates])
    assert near_dedup_ids == sorted(clean)
    assert set(mixed_ids) <= set(clean) and max(Counter(mixed_ids).values()) == 2
    assert (
        sorted(
            n for (n,) in collect_tuples(packed_df.where("piece = 0").select("doc_id"))
        )
        == mixed_ids
    )


def test_empty_input_returns_no_sequences(spark, small, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{small}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_run_leaves_only_final_output_in_scratch_dir(spark, tmp_path, monkeypatch):
    def drop_first_document(spark, docs_df, sf_dir):
        return materialize(docs_df).orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, drop_first_document) for name in ("one", "two", "last")],
    )
    make_documents_df(spark, list("abcde")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    paths_before = set(scratch_dir.iterdir())
    assert sorted(
        collect_tuples(corpus_pipeline.run(spark, str(tmp_path)).select("text"))
    ) == [("d",), ("e",)]
    assert [
        path.name.partition("-")[0]
        for path in set(scratch_dir.iterdir()) ^ paths_before
    ] == ["last"]
    assert spark.read.parquet(f"{tmp_path}/documents.parquet").count() == 5


def test_written_sequences_match_pieces_returned_by_run(spark, small, tmp_path):
    output_path = str(tmp_path / "sequences")
    tasks = [
        lambda: corpus_pipeline.run(spark, small),
        lambda: corpus_pipeline.write_sequences(spark, small, output_path),
    ]
    pieces_df, _ = run_concurrently(spark, tasks)
    token_bytes = dict(
        collect_tuples(spark.read.parquet(output_path).select("sequence_id", "ids"))
    )
    pieces = pieces_df.collect()
    assert (
        sum(map(len, token_bytes.values()))
        == 4 * sum(piece.length for piece in pieces)
        > 0
    )
    for piece in pieces:
        assert (
            zlib.crc32(
                token_bytes[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )
