"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playtrace.llm.documents import doc_id, text
from playtrace.llm.packing_plan import Configuration, plan_sequences
from playtrace.llm.prefix_sums import hash_progress, with_prefix_sum
from playtrace.llm.tokenizing import IdEncoder, as_binary, slice_batches
from playtrace.sinks.workspace import materialize

_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("length", "first", "stop", "each", "sequence", "base")
)
_MAX_BROADCAST_SLOTS = 500_000


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split it into chunks every `capacity` tokens.

    Each chunk has a `doc_id`, an index (`piece`), a token offset in the document (`start`), a
    `length` and its token `ids` as little-endian uint32. A null or empty text yields only `end_id`.
    Duplicate rows and rows with null ids get their own chunks. Empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = IdEncoder(tokenizer)
        for batch in slice_batches(batches):
            token_ids, doc_offsets = encoder.ids(batch["text"], end_id)
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            row_idx = np.repeat(np.arange(batch.num_rows), chunk_counts)
            chunk_idx = (
                np.arange(len(row_idx))
                - (np.cumsum(chunk_counts) - chunk_counts)[row_idx]
            )
            chunk_offsets = np.append(
                doc_offsets[row_idx] + chunk_idx * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": as_binary(token_ids, chunk_offsets),
                }
            )

    return docs.select(doc_id(), text().alias("text")).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk from `tokenize_and_chunk` a `sequence_id` and `offset`, contiguous from 0.

    Only the length histogram, at most `capacity` rows, is collected to the driver. The resulting
    plan numbers the slots for each length, and chunks are assigned to them in hash order, which
    also randomizes the corpus order. All columns are preserved; duplicate rows each get a slot.
    """
    hashed_chunks = materialize(
        chunks.drop("sequence_id", "offset")
        .select(struct("*").alias("row"), col("length").cast("long"))
        .withColumn("draw", xxhash64("row"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(hashed_chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    slots = _build_slot_table(plan_sequences(histogram, capacity))
    slot_lookup = chunks.sparkSession.createDataFrame(slots)
    if slots.num_rows <= _MAX_BROADCAST_SLOTS:
        slot_lookup = broadcast(slot_lookup)
    ranked_chunks = with_prefix_sum(
        hashed_chunks, lit(1), col("length"), ["draw"], hash_progress(col("draw"))
    )
    return (
        ranked_chunks.join(slot_lookup, "length")
        .filter("before >= first AND before < stop")
        .selectExpr(
            "row.*",
            "sequence + (before - first) div each AS sequence_id",
            "base + (before - first) % each * length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus `doc_ids` and `lengths` for attention masks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build the lookup table that maps chunk ranks to sequences.

    Chunks of a given length with ranks in [`first`, `stop`) are assigned, `each` per sequence, to
    consecutive sequences starting at `sequence`.
    """
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, n_sequences in sorted(plan.items()):
        base_offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * n_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    per_sequence,
                    sequence_id,
                    base_offset,
                )
            )
            base_offset += per_sequence * length
        sequence_id += n_sequences
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_SCHEMA.names, slot)) for slot in slots], _SLOT_SCHEMA
    )
