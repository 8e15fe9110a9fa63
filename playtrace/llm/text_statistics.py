"""Per-document text statistics, each computed in time near linear in the text length."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from playtrace.llm.documents import WORD_PATTERN, bind, split_words

REPEAT_WINDOW_WORDS = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    `word_chars` counts the code points in words. `n_symbols`, `n_capitals` and `n_non_letters`
    count characters in `#*$%&|<>`, uppercase letters, and characters other than letters, combining
    marks or ASCII whitespace, respectively. `n_dup_lines` counts lines that contain a word and
    duplicate an earlier line. `n_repeat_words` counts words in any trigram that occurs more than
    once, including its first occurrence.
    """

    def build_counts(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(split(text, "\n")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(split_words(text), build_counts)


def _count_duplicate_lines(text: Column) -> Column:
    word_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(word_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated n-grams, sorting by 64-bit hash to make duplicates adjacent."""
    max_offset = REPEAT_WINDOW_WORDS - 1

    def hash_ngram(first_token: Column, start: Column) -> Column:
        next_tokens = (
            tokens[start + offset] for offset in range(1, REPEAT_WINDOW_WORDS)
        )
        return struct(
            xxhash64(first_token, *next_tokens).alias("hash"), start.alias("start")
        )

    def find_duplicates(ngrams: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram, index: (ngram["hash"] == get(ngrams, index - 1)["hash"])
            | (ngram["hash"] == get(ngrams, index + 1)["hash"]),
        )

    first_tokens = F.slice(tokens, 1, greatest(size(tokens) - max_offset, lit(0)))
    duplicates = bind(sort_array(transform(first_tokens, hash_ngram)), find_duplicates)
    positions = transform(
        duplicates, lambda ngram: sequence(ngram["start"], ngram["start"] + max_offset)
    )
    return size(array_distinct(flatten(positions)))
