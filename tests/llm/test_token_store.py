import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from playtrace.llm.addressable_codes import DOCUMENT_DTYPE, ShardReader, serialize_shard
from playtrace.llm.queries import BYTE_TOKENIZER, token_files
from playtrace.llm.token_store import TokenStore
from playtrace.llm.tokenizing import TOKEN_ID_DTYPE, read_tokenizer
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    reference_token_ids,
    read_sample_rows,
)
from tests.support import assert_rows, in_order


class CountingFile:
    def __init__(self, content: bytes) -> None:
        self.content, self.bytes_read = content, 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.bytes_read += size
        return self.content[offset : offset + size]


@pytest.mark.parametrize("size", [1, 2, 511, 512, 513, 5000])
@pytest.mark.parametrize("bits", [8, 9, 16, 32])
def test_random_access_reads_bounded_number_of_bytes(size, bits):
    rng = random.Random(size)
    ids = np.array(
        [
            2**bits - 1,
            *(rng.getrandbits(rng.randint(0, bits)) for _ in range(size - 1)),
        ],
        TOKEN_ID_DTYPE,
    )
    file = CountingFile(
        b"".join(serialize_shard(np.array([(-4, True, size)], DOCUMENT_DTYPE), ids))
    )
    shard = ShardReader(file)
    assert shard.documents().tolist() == [(-4, True, size)]
    assert shard.all_ids().tolist() == ids.tolist()
    for position, expected in enumerate(ids.tolist()):
        file.bytes_read = 0
        assert shard.id_at(position) == expected
        assert file.bytes_read <= 5 * 69
    with pytest.raises(IndexError):
        shard.id_at(size)


def test_rejects_corrupted_shards():
    content = b"".join(
        serialize_shard(
            np.array([(1, True, 600)], DOCUMENT_DTYPE),
            np.arange(600, dtype=TOKEN_ID_DTYPE),
        )
    )
    for corrupted in (content[:-1], b"X" + content[1:]):
        with pytest.raises(ValueError):
            ShardReader(pa.BufferReader(corrupted)).all_ids()


def test_stored_sample_matches_tokenizer_output(spark, medium_sample):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(read_sample_rows(medium_sample)):
        ids = np.array(reference_token_ids(BYTE_TOKENIZER, text) + [0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    result = token_files(spark, medium_sample)
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert_rows(result, expected)


def test_edge_cases_round_trip_and_support_lookup_by_position(spark, out):
    tokenizer = read_tokenizer(BYTE_TOKENIZER)
    store = TokenStore(spark, out).write(
        make_documents_df(spark, edge_case_rows()), tokenizer, 2**32 - 1, shard_tokens=1
    )
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    actual = [
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
        for row in stored_rows
    ]
    expected = [
        (doc_id, reference_token_ids(BYTE_TOKENIZER, text) + [2**32 - 1])
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert in_order(actual) == in_order(expected)
    doc_ids = [doc_id for doc_id, _ in actual]
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )

    stream = [token for _, ids in actual for token in ids]
    positions = [len(stream) - 1, *range(0, len(stream) - 1, 97)]
    positions_df = spark.createDataFrame(
        [(p,) for p in [*positions, 0, -1, len(stream), None]], "position long"
    )
    assert_rows(
        store.tokens_at(positions_df),
        [(position, stream[position]) for position in positions],
    )
    with pytest.raises(AnalysisException):
        store.write(make_documents_df(spark, []), tokenizer, 0)


def test_empty_input_creates_empty_store(spark, out):
    store = TokenStore(spark, out).write(
        make_documents_df(spark, []), read_tokenizer(BYTE_TOKENIZER), 0
    )
    assert store.documents().collect() == []
