"""Tests for the document-to-token pipeline, using a synthetic corpus with a case for each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelflow.llm.queries import load_multilingual_tokenizer
from panelflow.llm.tables import SCHEMAS, read_corpus_table
from panelflow.session import materialize
from panelflow.sinks.versions import read_current
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = random_text(500, 30, 100_000)
CLEAN_TEXTS = [random_text(seed, 80) for seed in range(20)] + [random_text(20, 50_000)]
PII_TEXTS = [f"{random_text(21, 80)} Mary Quill, mary@mail.example.com"]
CONTAMINATED_TEXTS = [f"{random_text(22, 80)} {BENCHMARK_ITEM}"]
DUPLICATE_TEXTS = [CLEAN_TEXTS[0], CLEAN_TEXTS[20] + " again"]
LOW_QUALITY_TEXTS = [
    random_text(seed, 80).replace(" ", "### ") for seed in range(30, 40)
] + EDGE_CASE_TEXTS
TEXTS = (
    CLEAN_TEXTS + PII_TEXTS + CONTAMINATED_TEXTS + DUPLICATE_TEXTS + LOW_QUALITY_TEXTS
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in enumerate(TEXTS)
        ],
        "labels": [
            (doc_id, int(text not in LOW_QUALITY_TEXTS), None)
            for doc_id, text in enumerate(TEXTS)
            if doc_id % 5
        ],
        "benchmark": [(0, BENCHMARK_ITEM), (0, BENCHMARK_ITEM), (1, None)],
    }
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, corpus):
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, corpus, "documents"),
        "n_replaced",
        "document",
        "token_ids",
        "kept",
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(sorted(docs_df.collect()))
    assert [[row.doc_id for row in rows] for rows in stage_outputs] == [
        list(range(count)) for count in (25, 23, 22, 22)
    ]

    *clean_rows, redacted_row = stage_outputs[-1]
    assert clean_rows == stage_outputs[0][:21] and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert (
        redacted_row.text.startswith(random_text(21, 80))
        and "mary" not in redacted_row.text.lower()
    )
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, corpus)
    decoded_df = tokens_df.select(
        "doc_id",
        load_multilingual_tokenizer().decode(F.col("token_ids")).cast("string"),
    )
    assert sorted(decoded_df.collect()) == [
        (row.doc_id, row.text) for row in stage_outputs[-1]
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_tables_and_duplicate_edge_case_rows(
    spark, corpus, name, stage
):
    edge_cases_df = read_corpus_table(spark, corpus, "documents").filter(
        F.col("doc_id") >= len(TEXTS) - len(EDGE_CASE_TEXTS)
    )
    assert stage(spark, edge_cases_df.limit(0), corpus).collect() == []
    expected_count = {
        "quality_rules": 0,
        "simhash_near_dedup": len(EDGE_CASE_TEXTS) - 2,
    }.get(name, 2 * len(EDGE_CASE_TEXTS))
    assert (
        len(stage(spark, edge_cases_df.union(edge_cases_df), corpus).collect())
        == expected_count
    )


def test_run_chains_the_stages(spark, corpus):
    rows = sorted(corpus_pipeline.run(spark, corpus).collect())
    assert [(row.doc_id, row.round_trip) for row in rows] == [
        (doc_id, True) for doc_id in range(22)
    ]


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.filter(F.assert_true(F.col("doc_id") != 3, "stopped").isNull())

    first_stage, *_, last_stage = corpus_pipeline.STAGES
    argv = ["--data", corpus, "--outdir", str(tmp_path)]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], failing_stage), last_stage]
    )
    corpus_pipeline.main(argv)
    rows = sorted(read_current(spark, f"{tmp_path}/{last_stage[0]}").collect())
    assert [(row.doc_id, row.round_trip) for row in rows] == [
        (doc_id, True) for doc_id in range(25)
    ]
