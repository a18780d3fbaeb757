from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from shelfcast.llm.corpus import read_corpus_table
from shelfcast.llm.decontamination import find_contamination
from shelfcast.runtime import create_local_df
from tests.llm.made_up import (
    documents,
    replace_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


def run_pipeline_stages(spark, data_dir, output_dir):
    corpus_pipeline.run_pipeline(spark, str(data_dir), str(output_dir))
    return [pd.read_parquet(output_dir / name) for name, _ in corpus_pipeline.STAGES]


def write_inputs(spark, data_dir, rows, trusted_ids, benchmark_texts):
    tables = {
        "documents": documents(spark, rows),
        "labels": create_local_df(
            spark,
            [(doc_id, 1, 0) for doc_id in trusted_ids],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": create_local_df(
            spark, enumerate(benchmark_texts), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return tables["documents"].columns


def test_each_stage_consumes_previous_stage_output(spark, medium_dir, tmp_path):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    filtered, deduped, decontaminated, mixed, sharded = stages = run_pipeline_stages(
        spark, medium_dir, tmp_path
    )
    for stage_input, stage_output in zip([docs, *stages], stages[:-1]):
        assert list(stage_output.columns) == list(docs.columns)
        assert set(stage_output.itertuples(index=False)) < set(
            stage_input.itertuples(index=False)
        )
    assert (
        len(filtered) > 0.8 * len(docs)
        and deduped.text.is_unique
        and not filtered.text.is_unique
    )
    benchmark_df = read_corpus_table(spark, medium_dir, "benchmark")
    contaminated_df = find_contamination(
        spark.read.parquet(str(tmp_path / "near_dedup")), benchmark_df
    )
    assert set(deduped.doc_id) - set(decontaminated.doc_id) == {
        row.doc_id for row in contaminated_df.collect()
    }
    source_size_std = [
        table.groupby("source").n_chars.sum().std() for table in (decontaminated, mixed)
    ]
    assert source_size_std[1] < 0.75 * source_size_std[0]
    assert Counter(sharded.doc_id) == Counter(mixed.doc_id)
    assert (
        sharded.shard.nunique() == 16
        and not sharded.duplicated(["shard", "slot"]).any()
    )


def test_handles_edge_cases_and_column_name_collisions(spark, tmp_path):
    texts = [generate_text(seed, 150) for seed in range(100)]
    injected_texts = [texts[0].replace(" ", "### "), replace_words(texts[1], 70)]
    rows = make_document_rows(texts + injected_texts) + make_edge_case_rows()
    columns = write_inputs(spark, tmp_path, rows, range(80), [texts[2][:200], None])
    filtered, deduped, decontaminated, mixed, sharded = run_pipeline_stages(
        spark, tmp_path, tmp_path / "out"
    )
    assert set(range(102)) - set(filtered.doc_id) == {100}
    assert Counter(filtered.doc_id) - Counter(deduped.doc_id) <= Counter(
        [101, 9001, 9005]
    )
    assert Counter(deduped.doc_id)[9001] == 1 and 101 not in set(deduped.doc_id)
    assert set(deduped.doc_id) - set(decontaminated.doc_id) == {2}
    assert list(mixed.columns) == columns and set(sharded.columns) == set(columns)
    assert len(sharded) == len(mixed) > 0 and set(sharded["a.b"]) == {"extra"}


@pytest.mark.parametrize("texts", [[], [None]])
def test_corpus_without_words_produces_no_shards(spark, tmp_path, texts):
    write_inputs(spark, tmp_path, make_document_rows(texts), [], [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
