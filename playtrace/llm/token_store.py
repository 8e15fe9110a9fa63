"""An on-disk tokenized corpus with random access to any token, without decoding its neighbours."""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from playtrace.llm.addressable_codes import DOCUMENT_DTYPE, ShardReader, serialize_shard
from playtrace.llm.documents import doc_id, text
from playtrace.llm.prefix_sums import with_prefix_sum
from playtrace.llm.tokenizing import TOKEN_ID_DTYPE, IdEncoder, as_binary, slice_batches
from playtrace.paths import qualify_path
from playtrace.sinks.workspace import staged
from playtrace.sources.folders import repartition_by_size
from playtrace.sources.storage import create_file, open_file

SHARD_TOKENS = 2**22
_ROWS_PER_BATCH = 512


class TokenStore:
    """A directory of `shards` in the `addressable_codes` format, and their `manifest`.

    Only shards listed in the manifest are read, so orphan files from failed tasks are harmless.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = qualify_path(spark, folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer: str,
        eos_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize each full text, append `eos_id`, and write the ids in ascending `doc_id` order.

        `tokenizer` is a definition from `read_tokenizer`. Shards roll over soon after reaching
        `shard_tokens`, always at a document boundary. A null or empty text is stored as just
        `eos_id`. Null ids sort first, texts with the same id are ordered by hash, and duplicate
        rows are preserved. Empty input produces a store with no shards. Fails if the directory
        already contains a store.
        """
        shards_dir = f"{self._folder}/shards"

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            encoded = _encode_shards(
                batches, IdEncoder(tokenizer), eos_id, shard_tokens
            )
            for index, (documents, ids) in enumerate(encoded):
                name = f"{partition_id:06d}-{index:04d}-{uuid.uuid4().hex}.dac"
                with create_file(f"{shards_dir}/{name}") as file:
                    file.writelines(serialize_shard(documents, ids))
                entry = {
                    "part": partition_id,
                    "number": index,
                    "file": name,
                    "n_tokens": len(ids),
                }
                yield pa.RecordBatch.from_pylist([entry])

        sort_keys = ["doc_id", "digest"]
        written_shards = (
            docs.select(
                doc_id(), text().alias("text"), xxhash64(text()).alias("digest")
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                write_shards, "part long, number long, file string, n_tokens long"
            )
        )
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        with staged(written_shards) as files:
            shard_offsets = with_prefix_sum(
                files,
                col("n_tokens"),
                lit(0),
                ["part", "number"],
                col("part") / n_partitions,
            )
            manifest = shard_offsets.select(
                "file", col("before").alias("start"), "n_tokens"
            )
            manifest.write.parquet(f"{self._folder}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Return each shard's `file` name, `start` token offset in the corpus, and `n_tokens`."""
        reader = self._spark.read.schema("file string, start long, n_tokens long")
        return reader.parquet(f"{self._folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""
        shards_dir = f"{self._folder}/shards"

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_file(f"{shards_dir}/{entry['file']}") as file:
                    shard = ShardReader(file)
                    documents, ids = shard.documents(), shard.all_ids()
                sizes = documents["n_tokens"].astype(np.int64)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                columns = {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": entry["start"] + bounds[:-1],
                    "n_tokens": sizes,
                    "ids": as_binary(ids, bounds),
                }
                yield from pa.table(columns).to_batches(_ROWS_PER_BATCH)

        (total_tokens,) = self.manifest().agg(F.sum("n_tokens")).first()
        return repartition_by_size(
            self.manifest(), (total_tokens or 0) * TOKEN_ID_DTYPE.itemsize
        ).mapInArrow(read_shards, "doc_id long, start long, n_tokens long, ids binary")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each distinct `position`, omitting any outside the corpus."""
        shards_dir = f"{self._folder}/shards"

        def lookup_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                token_ids = []
                for name, rows in groupby(batch.to_pylist(), itemgetter("file")):
                    with open_file(f"{shards_dir}/{name}") as file:
                        shard = ShardReader(file)
                        token_ids += [
                            shard.id_at(row["position"] - row["start"]) for row in rows
                        ]
                yield pa.record_batch(
                    {
                        "position": batch["position"],
                        "token_id": pa.array(token_ids, pa.int64()),
                    }
                )

        buckets_expr = (
            f"sequence(start div {SHARD_TOKENS}, (start + n_tokens) div {SHARD_TOKENS})"
        )
        distinct_positions = positions.select(col("position").cast("long")).distinct()
        return (
            distinct_positions.withColumn("zone", expr(f"position div {SHARD_TOKENS}"))
            .join(
                self.manifest().withColumn("zone", explode(expr(buckets_expr))), "zone"
            )
            .filter("position >= start AND position < start + n_tokens")
            .sortWithinPartitions("position")
            .mapInArrow(lookup_tokens, "position long, token_id long")
        )


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: IdEncoder,
    eos_id: int,
    shard_tokens: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document table and token ids of each shard."""
    tables, id_chunks = [], []
    for batch in slice_batches(batches):
        ids, bounds = encoder.ids(batch["text"], eos_id)
        table = np.empty(batch.num_rows, DOCUMENT_DTYPE)
        table["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        table["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        table["n_tokens"] = np.diff(bounds)
        tables.append(table)
        id_chunks.append(ids)
        if sum(map(len, id_chunks)) >= shard_tokens:
            yield np.concatenate(tables), np.concatenate(id_chunks)
            tables, id_chunks = [], []
    if id_chunks:
        yield np.concatenate(tables), np.concatenate(id_chunks)
