"""Tests for each stage of the corpus pipeline, using synthetic documents."""

import corpus_pipeline
from edgeloom.runtime.lineage import materialize
from tests.compare import rows
from tests.llm.plain import DOCUMENT_SCHEMA, apply_random_edits, generate_text

INPUT_SCHEMA = (
    f"{DOCUMENT_SCHEMA}, n_chars bigint, row int, score int, class_id int, tokens int"
)


def test_each_stage_transforms_documents_and_preserves_schema(spark, table, tables_dir):
    clean_rows = [
        (doc_id, f"{generate_text(doc_id, 80)}\nkaki loso", "aa", f"src{doc_id % 20}")
        for doc_id in range(100)
    ]
    clean_rows += [(None, generate_text(500, 50_000), None, None)]
    unknown_language_rows = [
        (200, None, "aa", "src0"),
        (201, "", None, "src0"),
        (202, "Это другой язык", None, "src0"),
    ]
    duplicate_rows = [
        clean_rows[0],
        (300, apply_random_edits(generate_text(1, 80), 0, 1), "aa", "src3"),
    ]
    input_rows = [
        *clean_rows,
        *unknown_language_rows,
        *duplicate_rows,
        (400, "kaki loso", "aa", "src1"),
    ]
    docs_df, ids_by_stage = (
        table(INPUT_SCHEMA, *[(*row, 0, 1, 2, 3, 4) for row in input_rows]),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, tables_dir))
        assert docs_df.dtypes == previous_df.dtypes
        ids_by_stage[name] = sorted((row.doc_id for row in docs_df.collect()), key=str)

    clean_ids = sorted((row[0] for row in clean_rows), key=str)
    assert ids_by_stage["language_id"] == sorted([*clean_ids, 0, 300, 400], key=str)
    assert ids_by_stage["line_dedup"] == sorted([*clean_ids, 0, 300], key=str)
    assert ids_by_stage["near_dedup"] == clean_ids
    assert len(set(ids_by_stage["mixing"])) == len(ids_by_stage["mixing"]) > 80
    assert all(
        "\n" not in row.text and row[4:] == (len(row.text), 1, 2, 3, 4)
        for row in docs_df.collect()
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, tables_dir).collect()
    } == {*ids_by_stage["mixing"]}


def test_every_stage_handles_empty_input(spark, table, tables_dir):
    assert all(
        rows(stage(spark, table(INPUT_SCHEMA), tables_dir)) == []
        for _, stage in corpus_pipeline.STAGES
    )


def test_full_pipeline_packs_most_documents_exactly_once(
    spark, tables_dir, document_texts
):
    packed = (
        corpus_pipeline.run(spark, tables_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert all(doc_tokens == length for _, doc_tokens, length in packed)
    assert (
        0.6 * len(document_texts)
        < len({document_texts[row.doc_id] for row in packed})
        == len(packed)
    )
    assert len(packed) < 0.9 * len(document_texts)
