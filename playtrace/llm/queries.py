"""Queries that run the corpus operators with production settings on a directory's `documents`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    flatten,
    sha2,
    size,
    sort_array,
    transform,
)

from playtrace.llm.credentials import STRONG_PATTERNS, find_credentials
from playtrace.llm.documents import read_documents
from playtrace.llm.licenses import scan_licenses
from playtrace.llm.line_dedup import dedup_lines
from playtrace.llm.mixing import WILDCARD, CorpusMix, MixConfig
from playtrace.llm.near_dedup import cluster_near_duplicates
from playtrace.llm.packing import tokenize_and_chunk, pack_chunks
from playtrace.llm.quality import evaluate_quality
from playtrace.llm.simhash import as_hex
from playtrace.llm.token_counts import count_tokens
from playtrace.llm.token_store import TokenStore
from playtrace.llm.tokenizing import read_tokenizer
from playtrace.sinks.workspace import new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
SEQUENCE_TOKENS = 4096

# License notices whose occurrences are counted in the license report.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")

# Curated sources and non-English languages are upweighted relative to their size.
MIX_CONFIG = MixConfig(
    domains={
        "src1": "reference",
        "src2": "reference",
        "src3": "reference",
        "src4": "books",
        "src5": "books",
        "src6": "news",
        "src7": "news",
        "src8": "news",
    },
    weights={
        ("web",): 0.55,
        ("reference",): 0.2,
        ("books",): 0.15,
        ("news",): 0.1,
        (WILDCARD, "en"): 3.0,
    },
    share=0.8,
    max_epochs=2,
    seed=42,
)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of strong-pattern matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    strong_kinds = [pattern.kind for pattern in STRONG_PATTERNS]
    return find_credentials(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(F.filter("spans", lambda span: span["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents sampled for the training mix, one row per document and epoch."""
    return CorpusMix(read_documents(spark, sf_dir), MIX_CONFIG).draws()


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses, common notice positions, and whether its use is permitted."""
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    base_labels = sort_array(array_distinct(flatten(base_findings["labels"])))
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["word"]).alias("first_word"),
        array_max(base_findings["word"]).alias("last_word"),
        array_join(base_labels, ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
        "permitted",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, distance from its cohort, and quality filter result."""
    results = evaluate_quality(read_documents(spark, sf_dir))
    return results.drop("n_lines", "n_capitals", "n_non_letters")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without the runs of lines that occurred earlier in the corpus."""
    return dedup_lines(read_documents(spark, sf_dir))


def token_files(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read back each document's location and checksum."""
    store = TokenStore(spark, output_dir or new_folder(spark, "tokens"))
    store.write(
        read_documents(spark, sf_dir), read_tokenizer(BYTE_TOKENIZER), BYTE_END_ID
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk documents for sequence packing, adding a checksum of each chunk's ids."""
    chunks = tokenize_and_chunk(
        docs, read_tokenizer(WORD_TOKENIZER), WORD_END_ID, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_chunks(
        training_pieces(read_documents(spark, sf_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def paragraph_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each paragraph of each document."""
    return count_tokens(read_documents(spark, sf_dir), read_tokenizer(BYTE_TOKENIZER))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, sf_dir))
    return clusters.withColumn("fingerprint", as_hex("fingerprint"))
