"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns. See each stage's underlying operator for how it handles
nulls, duplicate rows and empty input.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playtrace.llm.documents import read_documents
from playtrace.llm.line_dedup import remove_repeated_lines
from playtrace.llm.mixing import CorpusMix
from playtrace.llm.near_dedup import drop_near_duplicates
from playtrace.llm.packing import pack_chunks
from playtrace.llm.quality import filter_by_quality
from playtrace.llm.queries import MIX_CONFIG, SEQUENCE_TOKENS, training_pieces
from playtrace.sinks.workspace import IterationCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, short and repetitive texts, and per-cohort outliers."""
    return filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence, and drop documents left with no words."""
    return remove_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, capped at one epoch to avoid reintroducing duplicates."""
    return CorpusMix(docs, replace(MIX_CONFIG, max_epochs=1)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence and its token ids."""
    packed = pack_chunks(training_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, checkpointing each to Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
