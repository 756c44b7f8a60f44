"""End-to-end pipeline tests, plus empty-input tests for every predefined query."""

import inspect

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from patronage.llm import queries
from patronage.llm.tokenizing import default_tokenizer_file
from patronage.sources.tables import create_literal_table, table_path
from tests.llm.corpora import create_corpus, generate_text, with_conflicting_columns

QUERIES = [
    func
    for _, func in inspect.getmembers(queries, inspect.isfunction)
    if func.__module__ == queries.__name__
]


def write_corpus(spark, output_dir, rows=(), labels=(), benchmark_items=()):
    metadata_exprs = (
        "string(null) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    docs = create_corpus(spark, rows).selectExpr("*", *metadata_exprs)
    tables = {
        "documents": with_conflicting_columns(docs),
        "labels": create_literal_table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_literal_table(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(output_dir), name))
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_packed_sequences_reflect_every_stage(spark, tmp_path, monkeypatch):
    # The insult is synthetic test data.
    clean = {n: generate_text(n, 60) for n in range(150)}
    toxic = {n: f"{generate_text(n, 30)} nincompoop" for n in range(150, 200)}
    benchmark_item = generate_text(900, 30)
    words = clean[2].split()
    edge_cases = {
        200: clean[0],
        201: f"{clean[1]}\n{generate_text(901, 40)}",
        202: f"{' '.join(words[:30])}\n{' '.join(words[30:])}",
        203: f"{generate_text(902, 90)} {benchmark_item}",
        204: None,
        205: "",
        206: generate_text(903, 20_000),
        None: generate_text(904, 50),
    }
    labels = [(n, 0) for n in clean] + [(n, 1) for n in toxic] + [(204, None)]
    input_dir = write_corpus(
        spark,
        tmp_path,
        [*(clean | toxic | edge_cases).items(), (3, clean[3])],
        labels,
        [(1, benchmark_item)],
    )

    stage_inputs = []

    def spy_on(stage):
        def run(spark, docs, sf_dir):
            stage_inputs.append(
                (
                    docs.dtypes,
                    {
                        row.doc_id
                        for row in docs.filter("n_chars <=> length(text)").collect()
                    },
                )
            )
            return stage(spark, docs, sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, input_dir).orderBy("start").collect()
    schemas, doc_ids = zip(*stage_inputs)
    assert all(schema == schemas[0] for schema in schemas)
    assert [before - after for before, after in zip(doc_ids, doc_ids[1:])] == [
        set(toxic),
        {200},
        {202, 205},
        {203},
    ]

    tokens_by_doc = {}
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for piece in pieces:
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = clean | {
        201: generate_text(901, 40),
        204: "",
        206: edge_cases[206],
        None: edge_cases[None],
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_benchmark_fragments_left_by_line_dedup_are_not_packed(spark, tmp_path):
    # The insult is synthetic test data.
    clean = {n: generate_text(n, 60) for n in range(150)}
    toxic = {n: f"{generate_text(n, 30)} nincompoop" for n in range(150, 200)}
    benchmark_item = (
        f"{generate_text(900, 15)}\n{generate_text(901, 36)}\n{generate_text(902, 8)}"
    )
    contaminated = {
        n: f"{generate_text(n, 60)} {benchmark_item} {generate_text(n + 10, 60)}"
        for n in (200, 201)
    }
    labels = [(n, 0) for n in clean] + [(n, 1) for n in toxic]
    input_dir = write_corpus(
        spark,
        tmp_path,
        list((clean | toxic | contaminated).items()),
        labels,
        [(1, benchmark_item)],
    )
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, input_dir).collect()
    } == set(clean)
