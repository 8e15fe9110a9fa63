import random
import re

import pytest

from playtrace.llm.license_expressions import (
    LicenseCategory,
    evaluate,
    classify_license,
)
from playtrace.llm.licenses import scan_licenses
from playtrace.llm.queries import license_scan
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    edge_case_rows,
    read_sample_rows,
    write_corpus,
)
from tests.support import assert_rows

COMMON_LICENSES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def test_common_notices_match_reference_phrase_search(spark, tmp_path, small_sample):
    rng = random.Random(4)
    fragments = [
        "Under the MIT",
        "LICENSE",
        "CC",
        "BY",
        "nc",
        "Apache\nLicense,",
        "version 2",
        "0",
        "é",
        "K",
    ]
    separators = [" ", " ", "-", "_", "", " ", "\x00.\x7f"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(300))
        for _ in range(200)
    ]
    records = (
        make_records([*texts, "cc by nc cc by nc"])
        + edge_case_rows()
        + read_sample_rows(small_sample)
    )
    expected = []
    for doc_id, text, *_ in records:
        lowered = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        matches = {
            pos: label
            for pos in range(len(words))
            for phrase, label in COMMON_LICENSES.items()
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        }
        positions = (min(matches, default=None), max(matches, default=None))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *positions,
                ",".join(sorted({*matches.values()})),
            )
        )
    result_df = license_scan(spark, write_corpus(tmp_path, records))
    assert_rows(result_df.select(result_df.columns[:6]), expected)
    assert [dtype for _, dtype in result_df.dtypes[:8]] == ["bigint"] * 5 + [
        "string"
    ] * 2 + ["double"]
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_classifies_documents_by_spdx_tags_and_notices(spark):
    tag = "SPDX-License-Identifier:"
    cases = {
        "no notice": ([], None, None, 0.0),
        f"é /* {tag} GPL-3.0+ OR MIT */": (["gpl-3", "mit"], "permissive", True, 1.0),
        f"<!-- {tag} MIT -->\nAND GPL-2.0": (["mit"], "permissive", True, 1.0),
        f"{tag} ISC {tag} MPL-2.0": (["isc", "mpl-2"], "weak_copyleft", False, 1.0),
        f"{tag} (MIT OR": ([], "unknown", False, 0.3),
        "CC BY 4.0. All rights reserved.": (
            ["all-rights-reserved", "cc-by"],
            "proprietary",
            False,
            0.8,
        ),
    }
    result_df = scan_licenses(make_documents_df(spark, make_records(cases)))
    assert_rows(
        result_df.select("doc_id", "labels", "terms", "permitted", "score"),
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("mit or gpl-3.0 and cc-by-nc-4.0", LicenseCategory.PERMISSIVE),
        ("(mit or gpl-3.0) and cc-by-nc-4.0", LicenseCategory.RESTRICTED),
        (
            "mit and gpl-2.0-only with classpath-exception-2.0",
            LicenseCategory.WEAK_COPYLEFT,
        ),
        ("gpl-2.0 with bison-exception-2.2", LicenseCategory.COPYLEFT),
        ("licenseref-own or cc0-1.0", LicenseCategory.PUBLIC_DOMAIN),
        ("mit) see the file", LicenseCategory.PERMISSIVE),
        ("mitten", LicenseCategory.UNKNOWN),
    ],
)
def test_expressions_follow_operator_precedence(expression, terms):
    assert evaluate(expression).terms == terms


@pytest.mark.parametrize(
    "expression", ["", "()", "or mit", "mit and", "(mit", "(a or b) with c"]
)
def test_malformed_expressions_return_none(expression):
    assert evaluate(expression) is None


def test_random_expressions_match_reference_evaluation():
    rng = random.Random(5)

    def generate_expr(depth: int, parent_op: str) -> tuple[str, LicenseCategory]:
        if not depth or rng.random() < 0.2:
            license_id = rng.choice(
                ["cc0-1", "mit", "mpl-2", "gpl-3", "cc-by-nc-4", "own"]
            )
            return license_id, classify_license(license_id)
        op = rng.choice(["and", "or"])
        (left, left_category), (right, right_category) = generate_expr(
            depth - 1, op
        ), generate_expr(depth - 1, op)
        text = f"{left} {op} {right}"
        use_parens = (parent_op, op) == ("and", "or") or rng.random() < 0.2
        return f"({text})" if use_parens else text, (max if op == "and" else min)(
            left_category, right_category
        )

    for _ in range(500):
        expression, expected = generate_expr(4, "")
        assert evaluate(expression).terms == expected
