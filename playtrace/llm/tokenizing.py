"""Tokenize texts inside Spark tasks using a tokenizer file from the `tokenizers` library.

A subword tokenizer splits text into words and encodes each independently. Most words in a task are
duplicates, so each distinct word is encoded once and the results are gathered with Arrow. Ids and
offsets match those from encoding the full text. Tokenizers that are not known to respect word
boundaries fall back to full-text encoding.
"""

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 4 * 2**20
_CACHE_BYTES = 96 * 2**20
_CACHE_ENTRY_BYTES = 130
_WORDS_PER_CALL = 1024

# Latin letters up to U+00FF. A plain word is a run of these with an optional leading space.
_LETTERS = "".join(filter(str.isalpha, map(chr, (*range(0x80), *range(0xC0, 0x100)))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_PUNCTUATION = ".,;:!?#$%&*"

# (normalizer, pre-tokenizer) pairs known never to cross a `_split_into_words` boundary.
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_CONFIGS = [
    (None, _BYTE_LEVEL_PRETOKENIZER | {"use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _WHITESPACE_NORMALIZER,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                _WORD_SPLIT_PRETOKENIZER,
                _BYTE_LEVEL_PRETOKENIZER | {"use_regex": False},
            ],
        },
    ),
]

# Per-word and full-text encoding must match on these texts; otherwise full-text encoding is used.
_PROBE_TEXTS = [
    "It's  3.14, they'd say.\n\n\tNo... e.g., U.S.A. \n x,\r\n(café).  Olé!\nA;b:c?d#e$f%g&h*",
    " á ́b.  c   d 中文, \U0001f600.com ΟΣ. in the",
]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer definition to send to executors. `folder` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to about 4 MB of `text` each. A single longer text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // _SLICE_BYTES, return_index=True
        )
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def as_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive bounds into binary values of little-endian uint32."""
    offsets = pa.py_buffer((bounds.astype(np.int64) * TOKEN_ID_DTYPE.itemsize))
    buffers = [None, offsets, pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


class _WordwiseEncoder:
    """Base class that encodes non-null texts to `width` values per token, with bounded memory."""

    width: int

    def __init__(self, definition: str) -> None:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        self._by_word = _is_wordwise(definition) and self._respects_words()

    def _encode(self, words: list[str]) -> list[bytes]:
        raise NotImplementedError

    def _respects_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or re.search(rf"[\s{_PUNCTUATION}]", token.content)
            for token in added_tokens
        ):
            return False

        def encode_parts(parts: list[str]) -> list[tuple[int, int, int]]:
            tokens, offset = [], 0
            for part in parts:
                encoded = self._tokenizer.encode(part, add_special_tokens=False)
                tokens += [
                    (i, a + offset, b + offset)
                    for i, (a, b) in zip(encoded.ids, encoded.offsets)
                ]
                offset += len(part)
            return tokens

        return all(
            encode_parts([probe])
            == encode_parts(_split_into_words(pa.array([probe]), True)[0].to_pylist())
            for probe in _PROBE_TEXTS
        )

    def _gather(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Return all token values, the words, and the token bounds of each word and each text."""
        words, text_bounds = _split_into_words(texts, self._by_word)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cache_misses = [word for word in distinct_words if word not in self._known]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch = cache_misses[start : start + _WORDS_PER_CALL]
            packed = self._encode(batch)
            self._known.update(zip(batch, packed))
            self._known_bytes += sum(
                map(len, chain(batch, packed))
            ) + _CACHE_ENTRY_BYTES * len(batch)
        cached = pa.array(
            [self._known[word] for word in distinct_words], pa.large_binary()
        )
        offsets, content = _buffers(cached.take(encoded.indices))
        word_bounds = offsets // (TOKEN_ID_DTYPE.itemsize * self.width)
        return content.view(np.uint32), words, word_bounds, word_bounds[text_bounds]


class IdEncoder(_WordwiseEncoder):
    """Encodes texts to token ids without adding special tokens.

    Normalization and pre-tokenization cost more than subword lookup. For a plain word, both reduce
    to a per-character mapping, so it is translated with a table and passed directly to the model.
    """

    width = 1

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._spelling = self._find_spelling() if self._by_word else None

    def ids(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with `eos_id` after each text, and the bounds between texts."""
        ids, _, _, bounds = self._gather(texts)
        ids_with_eos = np.insert(ids, bounds[1:], eos_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        return ids_with_eos, bounds + np.arange(len(bounds))

    def _encode(self, words: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids_per_word = (
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if char_map and _PLAIN_WORD.fullmatch(word)
                else self._tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in words
        )
        return [array("I", ids).tobytes() for ids in ids_per_word]

    def _find_spelling(self) -> dict[int, str] | None:
        """Return a translation table equivalent to preprocessing a plain word, if there is one."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.content.isalpha() for token in added_tokens
        ):
            return None

        def preprocess(word: str) -> list[str]:
            normalized = word if normalizer is None else normalizer.normalize_str(word)
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        char_map = {ord(letter): "".join(preprocess(letter)) for letter in _LETTERS}
        char_map[ord(" ")] = "".join(preprocess(" a")).removesuffix(char_map[ord("a")])
        probes = (_LETTERS, f" {_LETTERS[::-1]}")
        return (
            char_map
            if all(preprocess(p) == [p.translate(char_map)] for p in probes)
            else None
        )


class SpanEncoder(_WordwiseEncoder):
    """Encodes texts to the character offsets of their tokens."""

    width = 2

    def spans(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token spans as (start, end) rows in code points, end-exclusive."""
        relative_spans, words, word_bounds, bounds = self._gather(texts)
        word_starts = np.repeat(_start_offsets(words), np.diff(word_bounds))
        spans = relative_spans.reshape(-1, 2) + word_starts[:, None]
        for (start, stop), text_start in zip(pairwise(bounds), _start_offsets(texts)):
            yield spans[start:stop] - text_start

    def _encode(self, words: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch(words, add_special_tokens=False)
        return [
            array("I", chain(*encoding.offsets)).tobytes() for encoding in encodings
        ]


def _is_wordwise(definition: str) -> bool:
    """Check whether the config respects word boundaries for all texts; probes cannot prove this."""
    config = json.loads(definition)
    return (
        (config.get("normalizer"), config.get("pre_tokenizer")) in _WORDWISE_CONFIGS
        and config.get("post_processor") is None
        and not config["model"].get("dropout")
        and not any(token["lstrip"] for token in config.get("added_tokens", []))
    )


def _start_offsets(strings: pa.Array) -> np.ndarray:
    lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
    return np.cumsum(lengths) - lengths


def _buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data bytes of a large string or large binary array."""
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _split_into_words(texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, with their leading whitespace, and the bounds between texts.

    A word ends where whitespace follows a visible character, or a `_PUNCTUATION` character follows
    a letter. A single newline before a letter is its own word. Only characters up to U+00FF are
    considered.
    """
    offsets, content = _buffers(texts.cast(pa.large_string()))
    is_boundary = np.zeros(len(content) + 1, bool)
    if by_word:
        starts_letter = (content | 0x20) - np.uint8(ord("a")) < 26
        # 0xC3 is the UTF-8 lead byte for U+00C0-U+00FF: letters plus the multiply and divide signs.
        ends_letter = starts_letter.copy()
        ends_letter[1:] |= (content[:-1] == 0xC3) & ((content[1:] | 0x20) != 0xB7)
        ends_visible = ends_letter | ((content > 0x20) & (content < 0x7F))
        is_newline = content == ord("\n")
        is_punctuation = np.logical_or.reduce(
            [content == byte for byte in _PUNCTUATION.encode()]
        )
        is_boundary[1:-1] = ends_visible[:-1] & (is_newline | (content == ord(" ")))[1:]
        is_boundary[1:-1] |= ends_letter[:-1] & is_punctuation[1:]
        is_boundary[2:-1] |= ends_visible[:-2] & is_newline[1:-1] & starts_letter[2:]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int64, copy=False)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)
    return words, np.searchsorted(bounds, offsets)
