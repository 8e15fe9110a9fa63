"""Token counts per field or section, computed by tokenizing each document as a whole.

Encoding sections separately would split tokens at section boundaries and overcount. Here a
document's section counts add up to its true total.
"""

from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    split,
    struct,
    transform,
    when,
)

from playtrace.llm.documents import doc_id, text
from playtrace.llm.tokenizing import SpanEncoder, slice_batches

AttributionRule = Literal["first", "last", "majority"]

_COUNT_COLUMNS = ("section", "start", "end", "n_tokens", "n_crossing", "doc_tokens")


def paragraph_sections(text_col: Column | None = None) -> Column:
    """Split text after each run of line breaks into one `lead` section, then `body` sections."""
    return transform(
        split(text() if text_col is None else text_col, r"(?<=\n)(?=[^\r\n])"),
        lambda content, index: _section(
            when(index == 0, "lead").otherwise("body"), content
        ),
    )


def field_sections(names: Sequence[str], separator: str = "\n\n") -> Column:
    """Build one section per column, with nulls as empty. Separators go to the preceding field."""
    suffixes = [separator] * (len(names) - 1) + [""]
    return array(
        *(
            _section(lit(name), concat_ws("", col(name).cast("string"), lit(suffix)))
            for name, suffix in zip(names, suffixes)
        )
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    sections: Column | None = None,
    rule: AttributionRule = "majority",
) -> DataFrame:
    """Count tokens, returning one row per document and section.

    A document's text is the concatenation of its `sections` (default: `paragraph_sections`). Each
    row has `doc_id`, `name`, the `section` index, its `start` and `end` in code points, `n_tokens`,
    `n_crossing` (tokens that only partly overlap the section), and `doc_tokens`. Depending on
    `rule`, a crossing token is attributed to the section of its `first` or `last` character, or to
    the one with the `majority` of its characters, with ties going to the earliest.

    Empty sections have zero tokens, and a null or empty text is one empty section. Tokens match
    those of the full text, but are encoded word by word where the tokenizer allows. There is no
    shuffle, so duplicate rows and null ids get their own results. Empty input gives empty output.
    """
    if rule not in ("first", "last", "majority"):
        raise ValueError(f"unknown rule for crossing tokens: {rule!r}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpanEncoder(tokenizer)
        for batch in slice_batches(batches):
            counts = [
                _attribute_tokens(spans, lengths.values.to_numpy(), rule)
                for spans, lengths in zip(
                    encoder.spans(batch["text"]), batch["lengths"]
                )
            ]
            doc_ids = batch["doc_id"].take(pc.list_parent_indices(batch["names"]))
            columns = dict(zip(_COUNT_COLUMNS, np.concatenate(counts, axis=1)))
            yield pa.record_batch(
                {"doc_id": doc_ids, "name": batch["names"].flatten(), **columns}
            )

    sections_df = docs.select(
        doc_id(),
        (paragraph_sections() if sections is None else sections).alias("parts"),
    )
    return sections_df.select(
        "doc_id",
        array_join("parts.text", "").alias("text"),
        col("parts.name").alias("names"),
        transform("parts.text", lambda content: length(content).cast("long")).alias(
            "lengths"
        ),
    ).mapInArrow(
        count_partition,
        "doc_id long, name string, " + ", ".join(f"`{c}` long" for c in _COUNT_COLUMNS),
    )


def _section(name: Column, content: Column) -> Column:
    return struct(name.alias("name"), content.alias("text"))


def _attribute_tokens(
    spans: np.ndarray, lengths: np.ndarray, rule: AttributionRule
) -> np.ndarray:
    """Interval-join a document's sorted tokens and sections, returning one row per count column."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    first_chars = np.minimum(spans[:, 0], ends[-1] - 1)
    first_section = np.searchsorted(ends, first_chars, side="right")
    last_section = np.searchsorted(
        ends, np.maximum(spans[:, 1] - 1, first_chars), side="right"
    )
    assigned_section = (last_section if rule == "last" else first_section).copy()
    n_crossing = np.zeros_like(lengths)
    for token in np.flatnonzero(first_section != last_section):
        spanned = slice(first_section[token], last_section[token] + 1)
        overlaps = np.minimum(ends[spanned], spans[token, 1]) - np.maximum(
            starts[spanned], spans[token, 0]
        )
        n_crossing[spanned] += overlaps > 0
        if rule == "majority":
            assigned_section[token] += overlaps.argmax()
    n_tokens = np.bincount(assigned_section, minlength=len(lengths))
    indices = np.arange(len(lengths))
    return np.stack(
        [indices, starts, ends, n_tokens, n_crossing, np.full_like(ends, len(spans))]
    )
