"""Helpers for building small synthetic test corpora."""

import os
import random
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "digest",
        "path",
        "place",
        "line",
        "rank",
        "runs",
        "removed",
        "copies",
        "kept",
    ),
    *(
        "fingerprint",
        "epoch",
        "draw",
        "start",
        "length",
        "offset",
        "ids",
        "n_tokens",
        "spans",
        "a.b",
    ),
)


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    syllables = "an en in er on ti re ble ing tion sh st nd wh ou ea".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        f"{word.title()}." if rng.random() < 0.1 else word for word in words
    )


def edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls in each column, empty and very long text, duplicate rows and IDs."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 80)
    return [
        (9001, None, "en", "a"),
        (9002, "", "en", "a"),
        (9003, " \t\r\n\x0b\x0c\n", "en", None),
        (9004, "One", None, "a"),
        (9005, "ÉTÉ \U0001f600 x Y\x00z", None, None),
        (9006, "\n".join(random_text(rng, 60) for _ in range(500)), "en", "a"),
        (9007, duplicate_text, "en", "a"),
        (9007, duplicate_text, "en", "a"),
        (9007, random_text(rng, 70), "de", "b"),
        (None, random_text(rng, 60), "en", "a"),
        (None, random_text(rng, 65), "en", "a"),
        (None, None, None, None),
        (-(2**63), random_text(rng, 55), "en", "a"),
        (2**63 - 1, "x" * 20_000, "en", "a"),
    ]


def make_records(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]


def to_arrow_table(records: list[tuple]) -> pa.Table:
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, record)) for record in records], SCHEMA
    )
    lengths = [None if text is None else len(text) for _, text, *_ in records]
    return table.append_column("n_chars", pa.array(lengths, pa.int64()))


def make_documents_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Build a documents DataFrame, adding CONFLICTING_COLUMNS to expose name collisions."""
    docs_df = spark.createDataFrame(to_arrow_table(records))
    return docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(data_dir, records: list[tuple]) -> str:
    pq.write_table(to_arrow_table(records), f"{data_dir}/documents.parquet")
    return str(data_dir)


def read_sample_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
    return list(zip(*table.to_pydict().values()))


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids
