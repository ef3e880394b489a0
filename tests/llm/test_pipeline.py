"""Tests for each corpus pipeline stage, and for every query on empty tables."""

from inspect import getmembers, isfunction, signature
from posixpath import dirname

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from curbsight.llm import queries
from curbsight.sources.files import glob_names
from curbsight.workspace import materialize, new_folder
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, fail_once

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
QUERIES = [
    query
    for _, query in getmembers(queries, isfunction)
    if list(signature(query).parameters) == ["spark", "data_dir"]
]


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("nothing")
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "embeddings": EMBEDDINGS_SCHEMA,
    }
    for name, schema in {**schemas, "pages": "page_id long, url string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, nothing, query):
    assert query(spark, nothing).collect() == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, nothing, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 50_000)]),
        (3, "one"),
        (None, "no id", None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    output_ids = [
        row.doc_id
        for row in dict(corpus_pipeline.STAGES)[name](spark, docs_df, nothing).collect()
    ]
    input_ids = [row[0] for row in rows]
    expected = {
        "quality_classifier": input_ids[:-1],
        "simhash_near_dedup": [0, 3, 4, 5, 7],
    }
    if name == "source_mixing":
        assert output_ids and set(output_ids) <= set(input_ids)
    else:
        assert sorted(output_ids, key=str) == sorted(
            expected.get(name, input_ids), key=str
        )


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = {n: f"{prose(n, 150)}\n{prose(-n - 1)}" for n in range(1000, 1060)}
    low_quality = {n: prose(n).upper().replace(" ", "!! ") for n in range(100, 120)}
    duplicates = {2000: clean[1000], 2001: f"{prose(1001, 150)}\n{prose(7)}"}
    near_duplicates = {2002: clean[1030].replace("\n", " ")}
    rows = [
        (n, text, "ab"[n % 5 > 0])
        for n, text in (clean | low_quality | duplicates | near_duplicates).items()
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n in clean), 0) for n in clean | low_quality if n % 2]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df, outputs = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == documents(spark, []).dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        outputs.append(docs_df.collect())
    filtered, line_deduped, near_deduped, mixed = (
        {r.doc_id: r.text for r in rows} for rows in outputs[:4]
    )

    assert filtered == clean | duplicates | near_duplicates
    assert line_deduped == clean | {2001: prose(7)} | near_duplicates
    assert all(row.n_chars == len(row.text) for row in outputs[1])
    assert near_deduped == clean | {2001: prose(7)}
    assert mixed.items() < near_deduped.items() and len(mixed) < len(outputs[3])
    tokenizer = SentencePieceProcessor(model_proto=queries.load_tokenizer_model(spark))
    decoded = [(row.doc_id, tokenizer.decode(row.ids)) for row in outputs[4]]
    assert_same_rows(decoded, [row[:2] for row in outputs[3]])
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), outputs[4])


def test_interrupted_run_resumes_and_cleans_up_scratch_tables(
    spark, sample, nothing, output, monkeypatch, capsys
):
    def list_scratch_tables():
        workspace_dir = dirname(new_folder(spark, "scratch"))
        return set(glob_names(spark, f"{workspace_dir}/scratch-*"))

    materialize(spark.range(1))
    tables_before = list_scratch_tables()
    fail_once(monkeypatch, corpus_pipeline, "mix_sources")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, sample.path, output)
    for completed_step in (
        "score_quality",
        "remove_shared_lines",
        "near_duplicate_groups",
    ):
        monkeypatch.delattr(corpus_pipeline, completed_step)
    corpus_pipeline.main([sample.path, output])

    counts = dict(map(str.split, capsys.readouterr().out.splitlines()))
    assert list(counts) == list(dict(corpus_pipeline.STAGES))
    n_encoded = corpus_pipeline.run(spark, f"{sample.path}/", output).count()
    assert counts["source_mixing"] == counts["sentencepiece"] == f"{n_encoded:,}" != "0"
    assert tables_before and list_scratch_tables() == tables_before
    with pytest.raises(ValueError, match="another output"):
        corpus_pipeline.run(spark, nothing, output)


def test_stage_output_is_plain_parquet_after_retrying_failed_write(
    spark, sample, output, monkeypatch
):
    def run_single_stage(expression):
        stages = [
            (
                "only",
                lambda spark, docs_df, data_dir: docs_df.selectExpr(
                    f"{expression} AS n"
                ),
            )
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, sample.path, output)

    with pytest.raises(Exception, match="stopped"):
        run_single_stage("if(doc_id = 7, raise_error('stopped'), doc_id)")
    expected = [(row["doc_id"],) for row in sample.rows("documents")]
    assert_same_rows(run_single_stage("doc_id"), expected)
    assert list(glob_names(spark, f"{output}/only/_*")) == ["_SUCCESS"]
    assert_same_rows(spark.read.parquet(f"{output}/only"), expected)


def test_output_dir_with_unrelated_stage_data_is_rejected_and_preserved(
    spark, nothing, output
):
    spark.range(3).write.parquet(f"{output}/line_dedup")
    with pytest.raises(ValueError, match="another output"):
        corpus_pipeline.run(spark, nothing, output)
    assert spark.read.parquet(f"{output}/line_dedup").count() == 3
