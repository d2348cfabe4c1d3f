"""Tests for the corpus pipeline, from raw documents to packed sequences."""

import corpus_pipeline
from farelake.llm.frames import store
from farelake.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import values

# Synthetic test data: a footer, a benchmark item, and documents that exercise each stage.
FOOTER = generate_text("footer", 60)
ITEM = generate_text("item", 20)
TEXTS = [
    *(f"{generate_text(i, 80)}\n{FOOTER}" for i in range(5)),
    None,
    "1 2 3",
    generate_text(0, 80) + " more",
    f"{generate_text(8, 80)} {ITEM}",
    generate_text(9, 30_000),
    "",
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, TEXTS, items=[ITEM])
    docs = read_corpus_table(spark, corpus_dir, "documents")
    null_id_df = spark.createDataFrame(
        [(None, generate_text(11, 80), None, None, None)], docs.schema
    )
    docs = docs.union(docs.filter("doc_id = 1")).union(null_id_df)
    docs = with_conflicting_columns(
        docs, "score", "n_lines", "kept", "contaminated", "document"
    )

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    doc_ids_by_stage, schema = [], docs.dtypes
    for _, stage in filter_stages:
        docs = store(stage(spark, docs, corpus_dir))
        assert docs.dtypes == schema
        doc_ids_by_stage.append(values(docs, "doc_id"))
    assert doc_ids_by_stage == [
        [None, 0, 1, 1, 2, 3, 4, 7, 8, 9],
        [None, 0, 1, 1, 2, 3, 4, 7, 8, 9],
        [None, 0, 1, 2, 3, 4, 8, 9],
        [None, 0, 1, 2, 3, 4, 9],
    ]
    rows = docs.dropna(subset="doc_id").orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        *(generate_text(i, 80) for i in range(4)),
        TEXTS[4],
        TEXTS[9],
    ]
    assert all(row.n_chars == len(row.text) and row.n_lines == "own" for row in rows)
    assert_preserves_conflicting_columns(rows)
    assert (
        values(pack(spark, docs, corpus_dir).filter("piece = 0"), "doc_id")
        == doc_ids_by_stage[-1]
    )


def test_end_to_end_run_packs_cleaned_documents(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, TEXTS, items=[ITEM]))
    assert values(packed.filter("piece = 0"), "doc_id") == [0, 1, 2, 3, 4, 9]


def test_empty_corpus_produces_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
