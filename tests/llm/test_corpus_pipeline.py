"""Tests that each stage's output feeds the next and the token store contains the final stage's input."""

from collections import Counter

import pytest

import corpus_pipeline
from foldwright.llm import mixing, queries
from foldwright.llm.token_store import TokenStore
from foldwright.runtime import create_small_df
from tests.llm.corpus import awkward_documents, sorted_tuples, with_clashing_columns


def test_pipeline_end_to_end(spark, data_dir, tmp_path):
    manifest = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    docs = set(queries.table(spark, data_dir, "documents").collect())
    filtered, deduplicated, decontaminated, mixed = (
        set(spark.read.parquet(f"{tmp_path}/{name}").collect())
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert docs > filtered > deduplicated > decontaminated > mixed
    assert len(mixed) > 0.6 * len(docs)

    quality_labels = dict(
        queries.table(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row in filtered) for row in docs
    )
    assert confusion_matrix[1, False] + confusion_matrix[0, True] < 0.02 * len(
        quality_labels
    )
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    benchmark_texts = [
        item.text for item in queries.table(spark, data_dir, "benchmark").collect()
    ]
    assert not any(
        text in row.text for row in decontaminated for text in benchmark_texts
    )

    stored_rows = (
        TokenStore.open(spark, f"{tmp_path}/tokens").read().drop("ids").collect()
    )
    assert sorted_tuples(stored_rows) == sorted_tuples(row[:3] for row in manifest)
    assert sorted(row.doc_id for row in manifest) == sorted(row.doc_id for row in mixed)

    schedule_df = mixing.schedule(spark.read.parquet(f"{tmp_path}/decontamination"))
    first_chunks = (
        schedule_df.where("selected AND doc_offset = 0")
        .orderBy("slot", "block_offset")
        .collect()
    )
    sorted_manifest = sorted(manifest, key=lambda row: row.start)
    assert [row.doc_id for row in sorted_manifest] == [
        chunk.doc_id for chunk in first_chunks
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
@pytest.mark.parametrize("rows", [awkward_documents, list], ids=["awkward", "empty"])
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, name, stage, rows
):
    rows = [
        (*row, None, [None, "web"][n // 2 % 2], None) for n, row in enumerate(rows())
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = with_clashing_columns(create_small_df(spark, rows, schema))
    result_df = stage(spark, docs_df, data_dir)
    if name == "token_output":
        assert sorted_tuples(result_df.select("doc_id").collect()) == sorted_tuples(
            row[:1] for row in rows
        )
    else:
        output_counts = Counter(result_df.collect())
        assert result_df.dtypes == docs_df.dtypes
        assert output_counts <= Counter(docs_df.collect()) and bool(
            output_counts
        ) == bool(rows)
