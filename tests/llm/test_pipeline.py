"""End-to-end corpus pipeline tests. The documents, email address and benchmark item are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    values_by_doc_id,
    create_documents_df,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings
from tidemark.llm.pieces import decode_pieces
from tidemark.operators import joins
from tidemark.session import materialize

ITEM = generate_text(100, 20)
LONG = generate_text(101, 4000)
PRIVATE = generate_text(102, 80)
INJECTED_ROWS = [
    (20, LONG),
    (21, f"{LONG} again"),
    (22, f"{generate_text(103, 80)} {ITEM}"),
    (23, f"{PRIVATE} jane [at] example [dot] org"),
]
EXPECTED_DOC_IDS = [None, None, 4, 5, 6, 6, 12, 20, 23]


@pytest.fixture
def folder(spark, tmp_path):
    documents_from_texts(spark, [ITEM]).toDF(
        "item_id", *"text a b c".split()
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def ids(docs_df):
    return [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]


def test_each_stage_takes_effect_with_broadcast_joins_disabled(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    stage_dfs = [
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_ROWS + INJECTED_ROWS)
        )
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for name, stage in corpus_pipeline.PIPELINE_STAGES:
            stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder), name))
    input_df, filtered_df, deduplicated_df, decontaminated_df, masked_df, encoded_df = (
        stage_dfs
    )

    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    assert ids(filtered_df) == [None, None, 4, 5, 5, 6, 6, 12, 13, 20, 21, 22, 23]
    assert ids(deduplicated_df) == [None, None, 4, 5, 6, 6, 12, 20, 22, 23]
    assert (
        ids(decontaminated_df)
        == ids(masked_df)
        == ids(encoded_df.filter("lossless"))
        == EXPECTED_DOC_IDS
    )
    assert values_by_doc_id(masked_df, "n_chars")[23] == len(PRIVATE) + 8
    assert (
        values_by_doc_id(decode_pieces(encoded_df), "text")[23] == f"{PRIVATE} [EMAIL]"
    )


@pytest.mark.parametrize(("rows", "kept"), [(INJECTED_ROWS, [20, 23]), ([], [])])
def test_main_processes_documents_from_input_directory(spark, folder, rows, kept):
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main(["--inputs", folder, "--output", f"{folder}/encoded"])
    assert ids(spark.read.parquet(f"{folder}/encoded")) == kept
