"""End-to-end tests for the corpus pipeline, plus empty-input tests for every job."""

import runpy
import sys
from random import Random

import pytest

import corpus_pipeline
from askloom.llm import __main__ as command_line
from askloom.llm.__main__ import COMMANDS
from askloom.llm.vocabularies import (
    SENTENCEPIECE_MODEL,
    load_sentencepiece_processor,
    read_vocabulary,
)
from tests.llm.support import (
    CORPUS_SCHEMAS,
    EDGE_CASE_TEXTS,
    make_document_rows,
    by_id,
    generate_text,
    write_corpus,
)
from tests.support import frame


def test_pipeline_applies_every_stage_and_rerun_skips_completed_stages(spark, tmp_path):
    rng = Random(0)
    clean = [
        (generate_text(rng, 200, language), language)
        for language in ("west", "south", "north")
        for _ in range(10)
    ]
    passage = " ".join(clean[0][0].split()[20:90])
    benchmark_text = generate_text(rng, 30)
    unique_text = generate_text(rng, 300)
    dirty = [
        (None, "west"),
        ("1234 !!", "west"),
        (clean[1][0].upper(), "west"),
        (passage, "west"),
        (f"{generate_text(rng, 100)} {benchmark_text}", "west"),
        (f"{unique_text} {passage}", None),
    ]
    documents = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, (text, lang) in enumerate(clean + dirty)
    ]
    data_dir = write_corpus(
        tmp_path / "raw", documents=documents, benchmark=[(1, benchmark_text)]
    )
    output_dir = tmp_path / "out"
    rows = by_id(corpus_pipeline.run(spark, data_dir, str(output_dir)))

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}.*")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in stage_dfs] == [34, 33, 32, 31, 31]
    assert all(
        df.dtypes == frame(spark, [], CORPUS_SCHEMAS["documents"]).dtypes
        for df in stage_dfs[:-1]
    )
    assert [tuple(row.values())[:5] for row in rows] == [
        *documents[:30],
        (35, unique_text, None, "web", len(unique_text)),
    ]
    assert rows[-1]["ids"] == load_sentencepiece_processor(
        read_vocabulary(SENTENCEPIECE_MODEL)
    ).encode(unique_text)

    output_files = sorted(output_dir.rglob("*"))
    assert (
        by_id(corpus_pipeline.run(spark, data_dir, str(output_dir))) == rows
        and sorted(output_dir.rglob("*")) == output_files
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path, name, stage
):
    colliding_columns = [
        "doc",
        "row",
        "key",
        "member",
        "ambiguous",
        "score",
        "fingerprint",
        "n_words",
        "n_removed",
        "item_id",
    ]
    long_text = generate_text(Random(1), 200_000)
    rows = [
        (0, long_text, "west", None, None),
        *(
            (doc_id or None, text, None, None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ]
    schema = ", ".join(
        [
            CORPUS_SCHEMAS["documents"],
            *(f"`{column}` string" for column in colliding_columns),
        ]
    )
    docs_df = frame(
        spark, [(*row, *colliding_columns) for row in rows + rows[1:]], schema
    )
    result_df = stage(spark, docs_df, write_corpus(tmp_path, benchmark=[(None, None)]))
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert {tuple(row) for row in result_df.select(docs_df.columns).collect()} >= {
        (*rows[0], *colliding_columns)
    }


def test_encoding_overwrites_existing_output_columns(spark):
    docs_df = frame(
        spark,
        [("a", "x", "y", "z")],
        "text string, ids string, offsets string, n_tokens string",
    )
    (row,) = corpus_pipeline.encode_documents(spark, docs_df, "").collect()
    assert row[1:] == (
        load_sentencepiece_processor(read_vocabulary(SENTENCEPIECE_MODEL)).encode("a"),
        [0, 1],
        1,
    )


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs_df = frame(
        spark,
        make_document_rows([None, "12", "word"], language=None),
        CORPUS_SCHEMAS["documents"],
    )
    assert [
        row.text
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    ] == ["word"]


@pytest.mark.parametrize("job", [*COMMANDS, corpus_pipeline.run])
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", COMMANDS)
def test_job_returns_one_row_per_null_or_blank_input(spark, tmp_path, job):
    texts = [None, "", " \n"]
    data_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(texts),
        labels=[(doc_id, None) for doc_id in range(3)],
        benchmark=[(1, generate_text(Random(2), 30))],
        embeddings=[(vec_id, [0.0] * 8, None) for vec_id in range(3)],
        pages=[(page_id, None, text) for page_id, text in enumerate(texts)],
    )
    assert sorted(row[0] for row in job(spark, data_dir).collect()) == [0, 1, 2]


def test_cli_writes_job_output(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(
        tmp_path / "raw", documents=make_document_rows(["one", "two"])
    )
    monkeypatch.setattr(
        sys,
        "argv",
        ["askloom.llm", "piece_digests", "--data", data_dir, "--output", str(tmp_path)],
    )
    runpy.run_path(command_line.__file__, run_name="__main__")
    assert spark.read.parquet(f"{tmp_path}/piece_digests").count() == 2
