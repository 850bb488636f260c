"""End-to-end tests for the corpus pipeline, from documents to shards."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    apply_word_edits,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts, make_df


def run_pipeline(spark, data_dir, rows, clashing=False):
    make_documents_df(spark, rows, clashing).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = make_df(
        spark,
        [{"item_id": 1, "text": generate_text(30, 4000)}],
        "item_id long, text string",
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_texts = [generate_text(200, i) for i in range(60)]
    bad_texts = [
        "too short",
        generate_text(200, 0),
        apply_word_edits(generate_text(200, 1), 1, 1),
        f"{generate_text(90, 70)} {generate_text(30, 4000)} {generate_text(9, 71)}",
    ]
    stage_inputs = {}

    def spy_on_stage(name, stage):
        return name, lambda spark, docs, sf_dir: stage(
            spark, stage_inputs.setdefault(name, docs), sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    sharded = collect_dicts(
        run_pipeline(
            spark,
            tmp_path,
            make_document_rows(clean_texts + bad_texts) + make_edge_case_rows(5000),
            clashing=True,
        )
    )

    input_ids = {
        name: Counter(row["doc_id"] for row in collect_dicts(docs))
        for name, docs in stage_inputs.items()
    }
    assert all(
        docs.dtypes == stage_inputs["quality_rules"].dtypes
        for docs in stage_inputs.values()
    )
    assert input_ids["quality_rules"] - input_ids["jaccard_join"] == Counter(
        [60, None, 9001, 9002, 9003, -(2**62)]
    )
    assert input_ids["jaccard_join"] - input_ids["decontamination"] == Counter(
        [61, 62, 9005]
    )
    assert input_ids["decontamination"] - input_ids["mixing"] == Counter([63])
    assert input_ids["sharding"] <= input_ids["mixing"] + input_ids["mixing"]
    assert (
        Counter(row["doc_id"] for row in sharded)
        == input_ids["sharding"]
        != input_ids["mixing"]
    )
    assert len({(row["shard"], row["slot"]) for row in sharded}) == len(sharded)


def test_empty_input(spark, tmp_path):
    result_df = run_pipeline(spark, tmp_path, [])
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert result_df.count() == 0
