import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playtrace.llm import tokenizing
from playtrace.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from playtrace.llm.tokenizing import IdEncoder, SpanEncoder, read_tokenizer

TEXT_FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x85", " ", " ", "　"),
    *(
        "the",
        "The",
        "it",
        "'s",
        "'",
        "'LL",
        ".",
        ",",
        "...",
        "!",
        "#",
        "÷",
        "Éh",
        "12",
        "3",
        "<|endoftext|>",
        "\x00",
    ),
    *("é", "é", "́", "ß", "İ", "Σ", "×", "中文", "\U0001f600", "가", "<", "̸"),
]


def with_prefix_space() -> str:
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    return json.dumps(config)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER, None])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 10_000)
    tokenizer_json = read_tokenizer(name) if name else with_prefix_space()
    rng = random.Random(12)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3000)
    ]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    id_encoder = IdEncoder(tokenizer_json)
    span_encoder = SpanEncoder(tokenizer_json)
    for start in range(0, len(texts), 500):
        batch, expected = (
            pa.array(texts).slice(start, 500),
            encodings[start : start + 500],
        )
        ids, offsets = id_encoder.ids(batch, 7)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
            e.ids + [7] for e in expected
        ]
        spans = [
            list(map(tuple, text_spans.tolist()))
            for text_spans in span_encoder.spans(batch)
        ]
        assert spans == [encoding.offsets for encoding in expected]


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "New York"},
        "content": "NYC",
    }
    tokenizer_json = json.dumps(config)
    text = "From New York to the sea"
    expected = Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False)
    ids, _ = IdEncoder(tokenizer_json).ids(pa.array([text]), 7)
    (spans,) = SpanEncoder(tokenizer_json).spans(pa.array([text]))
    assert ids.tolist() == expected.ids + [7]
    assert list(map(tuple, spans.tolist())) == expected.offsets


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_production_tokenizers_use_per_word_encoding(name):
    assert SpanEncoder(read_tokenizer(name))._by_word


def test_empty_texts_encode_to_eos_ids_only():
    ids, offsets = IdEncoder(read_tokenizer(WORD_TOKENIZER)).ids(pa.array(["", ""]), 1)
    assert (ids.tolist(), offsets.tolist()) == ([1, 1], [0, 1, 2])
