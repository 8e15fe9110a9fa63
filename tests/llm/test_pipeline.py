import zlib

import corpus_pipeline
from playtrace.llm.documents import read_documents
from playtrace.sinks.parquet import store
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    read_sample_rows,
    write_corpus,
)
from tests.llm.test_packing import check_sequence_lengths, reference_pieces
from tests.support import assert_rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, small_sample):
    records = read_sample_rows(small_sample) + edge_case_rows()
    longest_text = max((text or "" for _, text, *_ in records), key=len)
    near_duplicate = (9100, longest_text.replace("\n", " "), "en", "a")
    stage_dfs = [make_documents_df(spark, [*records, near_duplicate])]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            store(stage(spark, stage_dfs[-1], small_sample), str(tmp_path / name))
        )
    *document_dfs, packed_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in document_dfs)

    raw, filtered, repeats_removed, deduplicated, mixed = (
        df.select("doc_id", "text").collect() for df in document_dfs
    )
    assert set(filtered) < set(raw)
    assert sum(len(row.text) for row in repeats_removed) < sum(
        len(row.text) for row in filtered
    )
    assert near_duplicate[:2] in set(repeats_removed) - set(deduplicated)
    assert len(set(deduplicated)) == len(deduplicated)
    assert set() < set(mixed) < set(deduplicated)
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]), chunk[4])
        for chunk in reference_pieces(mixed, 4096)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    check_sequence_lengths(packed_df, 4096)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [])
    assert read_documents(spark, corpus_dir).isEmpty()
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
