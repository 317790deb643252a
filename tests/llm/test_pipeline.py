"""Test that each stage removes exactly the rows seeded for it. The toxic term and the benchmark are synthetic."""

import random

import pytest

import corpus_pipeline
from swarmlens.llm.mixing import mix_documents
from swarmlens.workspace import materialize
from tests.llm.made_up_text import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    needs_vocabularies,
    generate_prose,
    with_clashing_columns,
)
from tests.made_up import make_dataframe
from tests.support import rows
from tests.test_lost_executors import simulate_executor_loss

pytestmark = needs_vocabularies

CLEAN_DOC_IDS = range(300)
TOXIC_DOC_IDS = range(400, 440)
REMOVED_IDS_BY_STAGE = {
    "quality_rules": {500, 501, 502},
    "toxicity": set(TOXIC_DOC_IDS),
    "near_duplicates": {510, 511},
    "decontamination": {520},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("corpus")
    question = generate_prose(rng, 25)
    passage = generate_prose(rng, 55)
    texts = {
        doc_id: generate_prose(rng, 120) + passage * (doc_id % 10 == 9)
        for doc_id in CLEAN_DOC_IDS
    }
    texts |= {
        doc_id: f"{generate_prose(rng, 60)}blorgface {generate_prose(rng, 60)}"
        for doc_id in TOXIC_DOC_IDS
    }
    texts |= {
        500: None,
        501: "buy now " * 80,
        502: " | ".join(generate_prose(rng, 80).split()),
    }
    texts |= {
        510: texts[1],
        511: f"{texts[2]} and four more words",
        520: generate_prose(rng, 90) + question,
    }
    records = [
        (doc_id, text, "aa", "books" if doc_id % 8 == 0 else "web", 0)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in texts if doc_id % 2]
    make_dataframe(spark, DOCUMENTS_SCHEMA, records).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_dataframe(spark, LABELS_SCHEMA, labels).coalesce(1).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_dataframe(spark, BENCHMARK_SCHEMA, [(1, question)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, folder, monkeypatch):
    inputs_by_stage = {}

    def instrument_stage(name, stage):
        def run(spark, docs, sf_dir):
            inputs_by_stage[name] = set(rows(docs))
            result_df = stage(spark, docs, sf_dir)
            simulate_executor_loss(spark)
            return result_df

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    output_rows = set(rows(corpus_pipeline.run(spark, folder)))
    inputs = list(inputs_by_stage.values())
    removed_ids = [
        {row[0] for row in before - after} for before, after in zip(inputs, inputs[1:])
    ]
    assert dict(zip(inputs_by_stage, removed_ids)) == REMOVED_IDS_BY_STAGE
    assert (
        output_rows < inputs_by_stage["mixing"]
        and 0.35 < len(output_rows) / len(CLEAN_DOC_IDS) < 0.65
    )
    assert sum(row[3] == "books" for row in output_rows) > len(output_rows) / 7


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_schema_and_handles_edge_cases_and_empty_input(
    spark, folder, name, stage
):
    rng = random.Random(2)
    duplicate_doc = (50, generate_prose(rng, 100))
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                duplicate_doc,
                duplicate_doc,
                (None, generate_prose(rng, 100)),
            ],
            None,
        )
    )
    result_df = materialize(stage(spark, docs_df.coalesce(2), folder))
    assert result_df.dtypes == docs_df.dtypes and set(rows(result_df)) <= set(
        rows(docs_df)
    )
    edge_case_ids = list(range(len(EDGE_CASE_TEXTS)))
    expected_ids = {
        "quality_rules": [None, 50, 50],
        "near_duplicates": [None, *edge_case_ids, 50],
    }.get(name, [None, *edge_case_ids, 50, 50])
    if name == "mixing":
        expected_ids = [
            row[0] for row in rows(mix_documents(docs_df).filter("copies > 0"))
        ]
        assert 0 < len(expected_ids) < docs_df.count() and expected_ids.count(50) != 1
    assert [row[0] for row in rows(result_df)] == expected_ids
    assert stage(spark, docs_df.limit(0), folder).collect() == []
