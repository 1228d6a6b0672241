from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from batchlens.llm.corpus import read_documents
from batchlens.llm.mixing import mix_counts
from batchlens.llm.queries import SOURCE_MIX
from batchlens.operators.lineage import spill
from tests.llm.assertions import sequence_sizes
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df


def test_each_stage_processes_previous_stage_output(spark, small_data, small_corpus):
    labels = pq.read_table(f"{small_data}/labels.parquet").to_pylist()
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    clean_ids = {row["doc_id"] for row in labels} - toxic_ids
    original_id, longest_text = max(
        (d for d in small_corpus if d[0] in clean_ids), key=lambda d: len(d[1])
    )
    edge_cases = [(doc_id and doc_id + 1000, text) for doc_id, text in EDGE_CASE_DOCS]
    extra_df = make_docs_df(
        spark,
        [*edge_cases, (2000, longest_text), (2001, longest_text.replace("e", "E"))],
    )
    docs_df = extra_df.unionByName(
        read_documents(spark, small_data), allowMissingColumns=True
    )

    columns, results, ids = docs_df.columns, {}, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = results[name] = spill(stage(spark, docs_df, small_data))
        ids[name] = Counter(row.doc_id for row in docs_df.select("doc_id").collect())

    assert len(toxic_ids - set(ids["toxicity"])) > len(toxic_ids) / 2
    assert len(clean_ids - set(ids["toxicity"])) <= 2
    assert ids["near_dedup"] < ids["exact_dedup"] < ids["toxicity"]
    assert [ids["exact_dedup"][doc_id] for doc_id in (original_id, 2000, 2001)] == [
        1,
        0,
        1,
    ]
    assert [ids["near_dedup"][doc_id] for doc_id in (original_id, 2001)] == [1, 0]
    counts = mix_counts(results["near_dedup"], SOURCE_MIX).collect()
    assert ids["mixing"] == Counter(
        row.doc_id for row in counts for _ in range(row.copies)
    )
    assert len({row.copies for row in counts}) > 1
    packed_rows = docs_df.collect()
    assert Counter(row.doc_id for row in packed_rows if row.piece == 0) == ids["mixing"]
    assert sequence_sizes(packed_rows, 4096)


def test_pipeline_handles_empty_tables(spark, small_data, tmp_path):
    for name in "documents.parquet", "labels.parquet":
        pq.write_table(
            pq.read_schema(f"{small_data}/{name}").empty_table(), tmp_path / name
        )
    layout_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert layout_df.isEmpty() and "sequence_id" in layout_df.columns
