"""End-to-end tests from documents to token IDs, on a synthetic corpus that exercises each stage."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postbag.llm import decontamination, language
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, crash, make_df, values

BENCHMARK_ITEM = generate_text(99, 40)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 600) for doc_id in range(10)}
REJECTED_TEXTS = {
    10: "12345",
    11: None,
    12: CLEAN_TEXTS[3].upper(),
    13: f"{CLEAN_TEXTS[4]} postscript",
    14: f"{generate_text(14, 300)} {BENCHMARK_ITEM}",
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", "web")
        for doc_id, text in (CLEAN_TEXTS | REJECTED_TEXTS).items()
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, BENCHMARK_ITEM)]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tables, tmp_path, monkeypatch
):
    with crash(decontamination, "drop_contaminated"):
        corpus_pipeline.run(spark, tables, str(tmp_path))
    monkeypatch.delattr(language, "keep_known_languages")
    encoded = collect_by_id(corpus_pipeline.run(spark, tables, str(tmp_path)))

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}/*") for name, _ in corpus_pipeline.STAGES
    ]
    assert [values(docs, "doc_id")[10:] for docs in stage_outputs] == [
        [12, 13, 14],
        [14],
        [],
        [],
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert {
        doc_id: tokenizer.decode(row["token_ids"]) for doc_id, row in encoded.items()
    } == CLEAN_TEXTS


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tables, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(50, CLEAN_TEXTS[0], "en"), (51, CLEAN_TEXTS[1], "en")] * 2,
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    result = stage(spark, docs, tables)
    assert {50, 51} <= {row.doc_id for row in result.collect()}
    assert name == "bpe_encoding" or result.columns == docs.columns
    assert stage(spark, docs.limit(0), tables).collect() == []
