from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    prose,
    shouting,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, collect_sorted
from waxledger.llm import queries
from waxledger.workspace import materialize

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
RESULT_COLUMNS = {
    queries.quality_verdicts: "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.token_counts: "n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.source_mix: "size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.archived_pages: "payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint",
    queries.near_duplicate_classes: "class_id:bigint,n_links:bigint",
    queries.deduplicated_lines: "text:string,n_lines:bigint,n_exact:bigint,n_near:bigint",
    queries.stored_tokens: "start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.quality_scores: "held_out:boolean,score:double,predicted:int",
    queries.document_languages: "held_out:boolean,lang_pred:string,score:double",
    queries.benchmark_leaks: "contaminated:boolean",
    corpus_pipeline.run: "start:bigint,n_tokens:bigint,ids_crc32:bigint",
}


def write_corpus(output_dir: Path, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("query", RESULT_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, tmp_path, side_by_side, query
):
    sf_dir = write_corpus(tmp_path)
    result_df = side_by_side(lambda query: query(spark, sf_dir))
    assert f"_id:bigint,{RESULT_COLUMNS[query]}" in result_df.schema.simpleString()
    assert result_df.collect() == []


def test_each_stage_drops_expected_documents(spark, tmp_path):
    item = prose(900, 30)
    clean = [
        (seed, prose(seed, 120), "xx", ("a", "b", None)[seed % 3]) for seed in range(30)
    ]
    low_quality = [(seed, shouting(seed, 120), "xx", "a") for seed in range(30, 40)]
    duplicates = [
        (40, clean[0][1], None, "b"),
        (41, f"{clean[1][1]} Bade.", None, "b"),
        clean[2],
    ]
    contaminated = (50, f"{prose(50, 60)} {item}", "xx", "a")
    labels = [
        *((seed, 1) for seed in range(10)),
        *((seed, 0) for seed in range(30, 35)),
    ]
    sf_dir = write_corpus(
        tmp_path,
        documents=[*clean, *low_quality, *duplicates, contaminated],
        labels=labels,
        benchmark=[(1, item)],
    )

    docs, ids_by_stage = queries.read_corpus_table(spark, sf_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        ids_by_stage.append([doc_id for (doc_id,) in collect_sorted(docs, "doc_id")])
    assert ids_by_stage[:3] == [
        sorted([*range(30), 2, 40, 41, 50]),
        [*range(30), 50],
        [*range(30)],
    ]
    assert [
        sum(doc_id % 3 == source for doc_id in ids_by_stage[3]) for source in range(3)
    ] == [19, 7, 4]
    assert ids_by_stage[4] == ids_by_stage[3]
    assert collect_sorted(corpus_pipeline.run(spark, sf_dir)) == collect_sorted(docs)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stage_output_is_subset_of_input(spark, tmp_path, side_by_side, name):
    rows = [*make_edge_case_rows(0), (90, shouting(1, 50))]
    sf_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(13, 1), (90, 0)],
        benchmark=[(1, prose(900, 30))],
    )
    docs = with_conflicting_columns(
        queries.read_corpus_table(spark, sf_dir, "documents")
    )
    result_df = side_by_side(
        lambda name: materialize(
            dict(corpus_pipeline.STAGES)[name](spark, docs, sf_dir)
        )
    )
    assert result_df.dtypes == docs.dtypes
    assert set() < set(result_df.collect()) <= set(docs.collect())
