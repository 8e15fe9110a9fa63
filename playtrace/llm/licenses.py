"""License scanning: detect notices and SPDX tags in a single pass over the words of each text."""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    flatten,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrace.llm.documents import doc_id, text
from playtrace.llm.license_expressions import (
    LicenseCategory,
    evaluate,
    classify_license,
)

# License notice phrases, as lowercase words, mapped to their labels.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "apache license 2 0": "apache-2",
    "apache license version 2": "apache-2",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0-1",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "under the mit licence": "mit",
    "under the mit license": "mit",
}
SPDX_TAG = "spdx license identifier"

# Confidence that the text is under a license, by type of finding.
_TAG_SCORE = 1.0
_NOTICE_SCORE = 0.8
_MALFORMED_TAG_SCORE = 0.3

# Words are runs of ASCII letters, digits and non-ASCII characters, matched as lowercase UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_NON_WORD_TO_SPACE = bytes(
    byte if _WORD.match(bytes([byte])) else 0x20 for byte in range(256)
)
_EXPRESSION = re.compile(rb"""["']?[ \t]*[:=]?[ \t]*["']?([a-z0-9.+:() \t-]*)""")

_SCAN_SCHEMA = """doc_id long, n_words long, findings array<struct<
    word: long, phrase: string, expression: string, labels: array<string>, terms: int>>"""


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    max_category: LicenseCategory = LicenseCategory.PERMISSIVE,
) -> DataFrame:
    """Detect and classify the licenses in each row of `docs`.

    `findings` lists every notice and tag: its starting `word` index, its `phrase`, a tag's
    `expression`, its `labels` and its `terms` as a `LicenseCategory` value. A malformed expression
    has no labels and an unknown category. The document-level columns are `n_words`, the sorted
    `labels`, `terms` (the name of the most restrictive category), `permitted` (whether that is no
    more restrictive than `max_category`), and `score` (the highest confidence, from 0 to 1).
    Without findings, `terms` and `permitted` are null.

    Null and empty texts have no words. Each row is scanned in full and independently, with no
    shuffle, so duplicate rows and null ids get their own results. Empty input returns an empty
    DataFrame.
    """
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    label_by_phrase = {
        _normalize_separators(phrase.encode().lower()): label
        for phrase, label in notices.items()
    }

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for phrase, label in (
            label_by_phrase | {_normalize_separators(SPDX_TAG.encode()): None}
        ).items():
            automaton.add_word(
                phrase, (phrase.encode("latin-1").decode().strip(" "), label)
            )
        automaton.make_automaton()
        for batch in batches:
            rows = [
                {
                    "doc_id": document_id.as_py(),
                    **_scan_text(automaton, content.as_py().lower()),
                }
                for document_id, content in zip(*batch.columns)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    scanned = docs.select(doc_id(), text().cast("binary").alias("text")).mapInArrow(
        scan_batches, schema
    )
    strictest_category = array_max("findings.terms")
    scores = transform(
        "findings",
        lambda finding: when(finding["phrase"] != SPDX_TAG, _NOTICE_SCORE)
        .when(size(finding["labels"]) > 0, _TAG_SCORE)
        .otherwise(_MALFORMED_TAG_SCORE),
    )
    return scanned.withColumns(
        {
            "labels": sort_array(array_distinct(flatten("findings.labels"))),
            "terms": get(
                lit([category.name.lower() for category in LicenseCategory]),
                strictest_category,
            ),
            "permitted": strictest_category <= int(max_category),
            "score": coalesce(array_max(scores), lit(0.0)),
        }
    )


def _normalize_separators(content: bytes) -> str:
    """Join words with single spaces and pad both ends, so that phrases match whole words only."""
    return b" ".join([b"", *content.translate(_NON_WORD_TO_SPACE).split(), b""]).decode(
        "latin-1"
    )


def _scan_text(automaton: ahocorasick.Automaton, content: bytes) -> dict:
    normalized = _normalize_separators(content)
    findings, tags = [], []
    words_read, previous_end = 0, 0
    for match_end, (phrase, label) in automaton.iter(normalized):
        words_read += normalized.count(" ", previous_end, match_end)
        previous_end = match_end
        finding = {"word": words_read - phrase.count(" ") - 1, "phrase": phrase}
        findings.append(finding)
        if label is None:
            tags.append(finding)
        else:
            finding.update(labels=[label], terms=int(classify_license(label)))
    if tags:
        _parse_tag_expressions(content, tags)
    return {"n_words": normalized.count(" ") - 1, "findings": findings}


def _parse_tag_expressions(content: bytes, tags: list[dict]) -> None:
    """Update each tag in place with the expression after it, up to the end of the line or the next tag."""
    word_spans = [word.span() for word in _WORD.finditer(content)]
    end_offsets = [word_spans[tag["word"]][0] for tag in tags[1:]] + [len(content)]
    for tag, end_offset in zip(tags, end_offsets):
        _, tag_end = word_spans[tag["word"] + SPDX_TAG.count(" ")]
        expression = (
            _EXPRESSION.match(content, tag_end, end_offset)[1].decode().strip(" \t-")
        )
        labels, category = evaluate(expression) or ([], LicenseCategory.UNKNOWN)
        tag.update(expression=expression, labels=labels, terms=int(category))
