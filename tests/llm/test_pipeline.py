"""Test the corpus pipeline on synthetic cases and the built-in queries on the sample dataset."""

import pyarrow.parquet as pq

import corpus_pipeline
from hireledger.llm import queries
from hireledger.llm.frames import materialize_parquet
from hireledger.llm.queries_sql import BENCHMARK_CONTAMINATION
from tests.helpers import arrow_table, assert_same_rows, rows, run_sql
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_low_quality_text,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


def write_corpus(folder, documents=(), labels=(), benchmark=()) -> str:
    for name, schema, table_rows in [
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", "doc_id bigint, quality int", labels),
        ("benchmark", "item_id bigint, text string", benchmark),
    ]:
        pq.write_table(arrow_table(schema, table_rows), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    langs = {n: "bb" if n % 5 == 0 else "aa" for n in range(100, 400)}
    texts = {n: prose(n, lang=lang) for n, lang in langs.items()} | {
        400: prose(400, 5000)
    }
    labels = [(n, 1) for n in texts] + [(n, 0) for n in range(500, 590)]
    texts |= {n: make_low_quality_text(n) for n in range(500, 590)}
    texts |= {
        600: texts[101],
        601: texts[400] + " kaku",
        700: prose(700) + " " + prose(7, 20),
    }
    sources = {n: "books" if langs.get(n) == "bb" else "web" for n in texts}
    doc_rows = [
        (n, text, langs.get(n), sources[n], len(text)) for n, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, doc_rows + edge_case_rows(), labels, [(1, prose(7, 20))]
    )

    docs = with_conflicting_columns(queries.read_table(spark, data_dir, "documents"))
    remaining_ids = {*texts}
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_parquet(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        docs = output_df
        ids = [doc_id for (doc_id,) in rows(output_df.select("doc_id"))]
        removed_by_stage.append(remaining_ids - set(ids))
        remaining_ids &= set(ids)
    assert removed_by_stage[:3] == [set(range(500, 590)), {600, 601}, {700}]
    assert len(removed_by_stage[3]) > 20 and "books" not in map(
        sources.get, removed_by_stage[3]
    )
    assert len(ids) == len(set(ids))
    index = corpus_pipeline.write_shards(spark, docs, data_dir)
    assert {doc_id for row in index.collect() for doc_id in row.doc_ids} == set(ids)


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []


def test_contamination_matches_sql(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir).toArrow()
    assert_same_rows(result, run_sql(sample_dir, BENCHMARK_CONTAMINATION))
    assert True in result["contaminated"].to_pylist()


def test_classifier_accuracy_on_held_out_sample_rows(spark, sample_dir):
    for query, label_table, is_correct_expr in [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ]:
        held_out_df = query(spark, sample_dir).filter("held_out")
        labelled_df = held_out_df.join(
            queries.read_table(spark, sample_dir, label_table), "doc_id"
        )
        assert labelled_df.selectExpr(f"avg(int({is_correct_expr}))").first()[0] >= 0.97
