"""Test the five-stage corpus pipeline, from raw documents to packed sequences."""

import corpus_pipeline
from keepline.llm.jobs import PIECE_COLUMNS
from tests.llm.corpus import (
    make_documents,
    make_toxic_text,
    junk,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    write_corpus,
)

BENCHMARK_ITEM = prose(999, 30)
GROUPS = {
    "clean": {n: prose(n, 300) for n in range(150)},
    "toxicity": {n: make_toxic_text(n) for n in range(200, 240)},
    "quality_classifier": {n: junk(n) for n in range(300, 345)},
    "simhash_near_dedup": {400: prose(0, 300), 401: prose(1, 300).replace(" ", "  ")},
    "benchmark_decontamination": {500: f"{prose(500)} {BENCHMARK_ITEM} {prose(501)}"},
}
ROWS = [row for group in GROUPS.values() for row in group.items()]
LABELS = [
    (n, int(n not in GROUPS["quality_classifier"]), int(n in GROUPS["toxicity"]))
    for n, _ in ROWS
]


def test_each_filter_stage_removes_only_its_target_documents(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, labels=LABELS, benchmark=[(1, BENCHMARK_ITEM)]
    )
    remaining = dict(ROWS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(
            spark, make_documents(spark, remaining.items(), clashing=True), data_dir
        )
        remaining = {
            doc_id: text
            for doc_id, text in remaining.items()
            if doc_id not in GROUPS[name]
        }
        assert collect_sorted_rows(filtered_df, "*") == collect_sorted_rows(
            make_documents(spark, remaining.items(), clashing=True), "*"
        )


def test_pipeline_packs_retained_documents_and_handles_edge_case_rows(spark, tmp_path):
    edge_case_rows = [
        (doc_id and doc_id + 1000, text)
        for doc_id, text in make_edge_case_rows()
        if doc_id != 0
    ]
    corpus = make_documents(spark, ROWS + edge_case_rows).collect()
    labels = [*LABELS, (None, None, None)]
    benchmark = [(1, BENCHMARK_ITEM), (None, None)]
    data_dir = write_corpus(
        spark, tmp_path, documents=corpus, labels=labels, benchmark=benchmark
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    packed_doc_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(packed_df.filter("start = 0"), "doc_id")
    ]
    assert sorted(doc_id for doc_id in packed_doc_ids if doc_id in dict(ROWS)) == list(
        GROUPS["clean"]
    )
    assert (packed_doc_ids.count(1050), packed_doc_ids.count(None)) == (2, 1)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
    )
    assert (packed_df.columns, packed_df.count()) == ([*PIECE_COLUMNS, "ids"], 0)
