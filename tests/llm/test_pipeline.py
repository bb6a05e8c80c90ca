"""End-to-end pipeline tests on a corpus with injected defects. Low-quality text is synthetic and deliberately corrupted."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from linepulse.llm.corpus import TABLE_SCHEMAS, read_corpus_table
from linepulse.llm.workspace import materialize_table
from tests.llm.texts import generate_text, add_conflicting_columns
from tests.rows import make_arrow_table

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 20)
CLEAN_DOCS = {n: generate_text(n, 120) for n in range(40)}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 60).upper().replace(" ", "!! ") for n in range(40, 60)
} | {60: None, 61: ""}
DUPLICATE_DOCS = {70: CLEAN_DOCS[1], 71: CLEAN_DOCS[2] + " and more"}
SHARED_PASSAGE_DOCS = {
    n: f"{generate_text(n, 90)} {n}{PASSAGE}{n % 10}" for n in (80, 81, 82)
}
CONTAMINATED_DOCS = {90: f"{generate_text(90, 90)} {ITEM}"}


def write_corpus(corpus_dir, texts: list[tuple]) -> str:
    rows = [
        (
            doc_id,
            text,
            None,
            None if doc_id == 3 else f"s{(doc_id or 0) % 2}",
            len(text or ""),
        )
        for doc_id, text in texts
    ]
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["documents"], rows),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["benchmark"], [(1, ITEM)]),
        corpus_dir / "benchmark.parquet",
    )
    labels = {
        "doc_id": list(range(10, 55)),
        "quality": pa.array([int(doc_id < 40) for doc_id in range(10, 55)], pa.int32()),
    }
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    valid_docs = CLEAN_DOCS | {None: generate_text("no id", 120)}
    corpus_dir = write_corpus(
        tmp_path,
        [
            *(
                valid_docs
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | SHARED_PASSAGE_DOCS
                | CONTAMINATED_DOCS
            ).items(),
            (5, CLEAN_DOCS[5]),
            (83, PASSAGE),
        ],
    )
    stripped_docs = {
        doc_id: text.replace(PASSAGE, "")
        for doc_id, text in SHARED_PASSAGE_DOCS.items()
    }
    expected_by_stage = [
        [
            *(
                valid_docs | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS | CONTAMINATED_DOCS
            ).items(),
            (5, CLEAN_DOCS[5]),
            (83, PASSAGE),
        ],
        [
            *(valid_docs | SHARED_PASSAGE_DOCS | CONTAMINATED_DOCS).items(),
            (83, PASSAGE),
        ],
        (valid_docs | stripped_docs | CONTAMINATED_DOCS).items(),
        (valid_docs | stripped_docs).items(),
    ]
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    *filter_stages, (_, mix_stage) = corpus_pipeline.PIPELINE_STAGES
    for (name, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        docs_df = materialize_table(
            stage(spark, add_conflicting_columns(docs_df), corpus_dir), name
        )
        assert (
            docs_df.schema == read_corpus_table(spark, corpus_dir, "documents").schema
        )
        actual = [(row.text, row.doc_id, row.n_chars) for row in docs_df.collect()]
        assert sorted(actual) == sorted(
            (text, doc_id, len(text)) for doc_id, text in expected
        ), name

    sampled_rows = mix_stage(
        spark, add_conflicting_columns(docs_df), corpus_dir
    ).collect()
    assert {(row.doc_id, row.text) for row in sampled_rows} <= (
        valid_docs | stripped_docs
    ).items()
    assert (
        sorted(row.position for row in sampled_rows) == list(range(len(sampled_rows)))
        and abs(len(sampled_rows) - 1.5 * 44) <= 2
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
