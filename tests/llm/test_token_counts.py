import random
from collections import Counter

import pytest

from playtrace.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, paragraph_tokens
from playtrace.llm.token_counts import count_tokens, field_sections
from playtrace.llm.tokenizing import read_tokenizer
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    edge_case_rows,
    plain_tokenizer,
    read_sample_rows,
    write_corpus,
)
from tests.support import assert_rows


def reference_counts(
    doc_id: int, sections: list[tuple[str, str]], tokenizer: str, rule: str
) -> list:
    """Count tokens per section by brute force, mapping each token's characters to their sections."""
    section_by_char = [
        index for index, (_, content) in enumerate(sections) for _ in content
    ]
    text = "".join(content for _, content in sections)
    spans = plain_tokenizer(tokenizer).encode(text, add_special_tokens=False).offsets
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in spans:
        overlaps = Counter(section_by_char[start:end])
        token_counts[
            {
                "first": min(overlaps),
                "last": max(overlaps),
                "majority": overlaps.most_common(1)[0][0],
            }[rule]
        ] += 1
        crossing_counts.update(list(overlaps) if len(overlaps) > 1 else [])
    rows, start = [], 0
    for index, (name, content) in enumerate(sections):
        end = start + len(content)
        rows.append(
            (
                doc_id,
                name,
                index,
                start,
                end,
                token_counts[index],
                crossing_counts[index],
                len(spans),
            )
        )
        start = end
    return rows


def reference_paragraphs(text: str) -> list[tuple[str, str]]:
    offsets = [
        i for i in range(1, len(text)) if text[i - 1] == "\n" and text[i] not in "\r\n"
    ]
    return [
        ("body" if a else "lead", text[a:b])
        for a, b in zip([0, *offsets], [*offsets, len(text)])
    ]


def test_paragraph_counts_match_brute_force(spark, tmp_path, small_sample):
    records = (
        edge_case_rows()
        + read_sample_rows(small_sample)
        + make_records(["\n\na\n\n\n   b\r\n\r\n c\n"])
    )
    expected = [
        row
        for doc_id, text, *_ in records
        for row in reference_counts(
            doc_id, reference_paragraphs(text or ""), BYTE_TOKENIZER, "majority"
        )
    ]
    assert_rows(paragraph_tokens(spark, write_corpus(tmp_path, records)), expected)


@pytest.mark.parametrize(
    ("rule", "tokenizer"),
    [("first", BYTE_TOKENIZER), ("last", WORD_TOKENIZER), ("majority", BYTE_TOKENIZER)],
)
def test_tokens_spanning_fields_follow_attribution_rule(spark, rule, tokenizer):
    rng = random.Random(13)
    fragments = [
        None,
        "",
        "inter",
        "na",
        "tion",
        "al ",
        " the",
        "re",
        "é",
        "\U0001f600 wor",
        "d",
    ]
    columns = ["name", "parts", "text"]
    records = [(doc_id, *rng.choices(fragments, k=3)) for doc_id in range(400)]
    docs_df = spark.createDataFrame(
        records, "doc_id int, name string, parts string, text string"
    )
    expected = [
        row
        for doc_id, *values in records
        for row in reference_counts(
            doc_id, [(c, v or "") for c, v in zip(columns, values)], tokenizer, rule
        )
    ]
    assert any(row[6] for row in expected)
    assert_rows(
        count_tokens(
            docs_df, read_tokenizer(tokenizer), field_sections(columns, ""), rule
        ),
        expected,
    )


def test_count_tokens_handles_empty_input_and_rejects_unknown_rule(spark):
    tokenizer = read_tokenizer(BYTE_TOKENIZER)
    assert count_tokens(make_documents_df(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError):
        count_tokens(make_documents_df(spark, []), tokenizer, rule="nearest")
