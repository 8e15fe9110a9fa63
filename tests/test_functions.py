import csv
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from playtrace.functions.clock import DAY, SECOND, week_start, span_minutes, utc_date
from playtrace.functions.csv_cells import split_cells
from playtrace.functions.parsing import to_integer, to_micros
from tests.made_up import make_df
from tests.support import assert_rows


def assert_maps(spark, expression, expected: dict, input_type: str = "string") -> None:
    input_df = make_df(spark, [(value,) for value in expected], f"value {input_type}")
    assert_rows(input_df.select("value", expression), expected.items())


def test_to_integer_accepts_only_digits_with_optional_sign_and_spaces(spark):
    valid = {
        "7": 7,
        "007": 7,
        " 7 ": 7,
        "+7": 7,
        "-7": -7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    malformed = [
        None,
        "",
        " ",
        "+",
        "2.0",
        "2.",
        "1e3",
        "1 2",
        "+-1",
        "\t7",
        "7\n",
        "7L",
        "٧",
    ]
    assert_maps(
        spark, to_integer("value"), valid | dict.fromkeys([*malformed, str(2**63)])
    )


def test_to_integer_returns_null_on_int_overflow(spark):
    assert_maps(
        spark, to_integer("value", "int"), {"2147483647": 2**31 - 1, "2147483648": None}
    )


def reference_micros(text: str) -> int | None:
    if not re.fullmatch(
        r" *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})? *", text, re.ASCII
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    return (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def test_to_micros_accepts_only_valid_timestamps_in_expected_format(spark):
    inputs = [
        "2024-02-29 23:59:59.999999",
        " 2024-01-01 00:00:00.5  ",
        "1969-12-31 23:59:59.999",
        "0001-01-01 00:00:00",
        "0000-01-01 00:00:00.000",
        "2023-02-29 10:00:00.000",
        "2024-01-01 24:00:00.000",
        "2024-01-01 10:00:60.000",
        "2024-01-01 10:00:00.",
        "2024-01-01 10:00:00.1234567",
        "2024-01-01 10:00:00.12Z",
        "2024-01-01 10:00:00.UTC",
        "2024-01-01 10:00:00.1+1",
        "2024-01-01 10:00:0Z.000",
        "20240-1-01 10:00:00.000",
        "2024-01-01T10:00:00.000",
        "2024-01-01",
        "now",
    ]
    assert_maps(
        spark,
        to_micros("value"),
        {None: None} | {t: reference_micros(t) for t in inputs},
    )


def test_to_micros_matches_reference_parser_on_fuzzed_input(spark):
    rng = random.Random(0)
    inputs = set()
    for _ in range(6000):
        characters = list(
            rng.choice(["2024-01-15 10:20:30.456", "2024-11-05 01:02:03"])
        )
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(characters))
            characters[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", *"019 -+:.TZ\t\x7fé"]
            )
        inputs.add("".join(characters))
    assert_maps(
        spark, to_micros("value"), {text: reference_micros(text) for text in inputs}
    )


def test_utc_date_handles_times_before_and_after_epoch(spark):
    expected = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        DAY - 1: date(1970, 1, 1),
        None: None,
    }
    assert_maps(spark, utc_date("value"), expected, "bigint")


def test_weeks_start_on_monday(spark):
    expected = {date(2024, 1, 7): date(2024, 1, 1), date(2024, 1, 8): date(2024, 1, 8)}
    assert_maps(spark, week_start("value"), expected, "date")


def test_span_minutes_truncates_endpoints_to_whole_seconds(spark):
    expected = {
        SECOND - 1: Decimal("0.000000"),
        SECOND: Decimal("0.016667"),
        61 * SECOND: Decimal("1.016667"),
        None: None,
    }
    assert_maps(spark, span_minutes(f"{SECOND - 1}L", "value"), expected, "bigint")


def test_split_cells_matches_csv_module(spark):
    long_cell = '"' + 'a,""' * 20_000 + '"'
    lines = [
        "a,b",
        ",,",
        " a , b ",
        '"a,b",c',
        '"say ""hi""",',
        'a"b,c',
        '"",é',
        long_cell,
    ]
    assert_maps(
        spark, split_cells(col("value")), {x: next(csv.reader([x])) for x in lines}
    )
