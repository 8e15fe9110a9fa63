import hashlib
import random
import re

from playtrace.llm.credentials import SECRET, find_credentials
from playtrace.llm.queries import secret_scan
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    edge_case_rows,
    read_sample_rows,
    write_corpus,
)
from tests.support import assert_rows

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "madeUp/ForTheTest+0123456789abcdefGHIJKL"

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def reference_credential_spans(text: str) -> list[list[tuple[int, int]]]:
    return [
        [
            match.span()
            for match in ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= 6
        ],
        [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ],
        [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ],
    ]


def reported(spark, texts: list[str], **options) -> list[list[tuple]]:
    spans_by_doc = dict(
        find_credentials(
            make_documents_df(spark, make_records(texts)), **options
        ).collect()
    )
    return [
        [
            (span.kind, text[span.start : span.end], span.linked)
            for span in spans_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_strong_spans_match_reference_regexes(spark, tmp_path, small_sample):
    rng = random.Random(1)
    fragments = [
        *(
            "Token",
            "PASSWD",
            "apikey",
            "api_key",
            "ſecret",
            "password",
            ":",
            "=",
            " ",
            '"',
            "'",
        ),
        *(
            "token: ",
            "\n",
            "\U0001f600",
            "abcde",
            "0123456789ab",
            "AKIA",
            FAKE_ACCESS_KEY,
            FAKE_ACCESS_KEY[:-1],
            "é",
        ),
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)] + [
        "token: token: abcdefgh"
    ]
    records = (
        make_records([*texts, f"{'ab' * 12} " * 20_000])
        + edge_case_rows()
        + read_sample_rows(small_sample)
    )
    result_df = secret_scan(spark, write_corpus(tmp_path, records))

    expected = []
    for doc_id, text, *_ in records:
        spans = reference_credential_spans(text or "")
        sorted_spans = sorted(
            (start, kind, end) for kind in range(3) for start, end in spans[kind]
        )
        serialized = ",".join(
            f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted_spans
        )
        expected.append(
            (
                doc_id,
                *map(len, spans),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    strong_spans_expr = "array_join(filter(split(spans, ','), s -> s RLIKE '^(assign|access|hex):'), ',')"
    assert_rows(
        result_df.selectExpr(*result_df.columns[:5], strong_spans_expr), expected
    )
    assert [dtype for _, dtype in result_df.dtypes[:6]] == ["bigint"] * 4 + [
        "string"
    ] * 2


def test_weak_candidates_require_complementary_match_in_same_scope(spark):
    cases = {
        "user=ann": [],
        "pwd=x1": [],
        f"see {FAKE_SECRET} at https://example.org/": [],
        "user=ann host=db.example.org": [],
        "user=ann\n\npwd=x1": [],
        "[one]\nuser=ann\n[two]\npwd=x1": [],
        "user=ann bypass=1": [],
        "\U0001f600 user=ann\npwd=x1": [
            ("account", "user=ann", True),
            ("weak_password", "pwd=x1", True),
        ],
        "Server=db;Password=abc": [
            ("host", "Server=db", True),
            ("weak_password", "Password=abc", True),
        ],
        FAKE_ACCESS_KEY: [("access", FAKE_ACCESS_KEY, False)],
        f"{FAKE_ACCESS_KEY},{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY, True),
            ("opaque", FAKE_SECRET, True),
        ],
        "login: ann password=abcdef": [
            ("account", "login: ann", True),
            ("assign", "password=abcdef", True),
        ],
        "pg://ann:x1@db/shop": [
            ("url", "pg://ann:x1@db", True),
            ("url_login", "ann:x1", True),
        ],
    }
    assert reported(spark, list(cases)) == list(cases.values())


def test_interval_join_matches_brute_force(spark):
    rng, max_gap = random.Random(2), 12
    roles = {
        "pwd=x": SECRET,
        "pin=" + "q" * 40: SECRET,
        "uid=y": "identifier",
        "host=z": "endpoint",
    }
    texts, expected = [], []
    for _ in range(60):
        text, candidates = "", []
        for content in rng.choices(list(roles), k=25):
            text += rng.choice([" " * rng.randint(1, 2 * max_gap)] * 8 + ["\n\n"])
            candidates.append(
                (len(text), len(text) + len(content), text.count("\n\n"), content)
            )
            text += content
        texts.append(text)
        expected.append(
            [
                content
                for start, end, scope, content in candidates
                if any(
                    (roles[content] == SECRET) != (roles[other_content] == SECRET)
                    and scope == other_scope
                    and max(other_start - end, start - other_end) <= max_gap
                    for other_start, other_end, other_scope, other_content in candidates
                )
            ]
        )
    actual = reported(spark, texts, reach=max_gap)
    assert [[content for _, content, _ in spans] for spans in actual] == expected


def test_find_credentials_handles_empty_input(spark):
    assert find_credentials(make_documents_df(spark, [])).collect() == []
