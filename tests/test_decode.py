import pytest

from playtrace.operators import decode
from playtrace.operators.decode import DuplicateKeyError
from playtrace.plans.dictionaries import publish_dictionary
from playtrace.sources.dictionaries import decoder_from_csv, read_code_dictionary
from playtrace.sources.labels import churn_by_account, read_labels, survival_by_account
from playtrace.sources.schemas import CONSOLIDATED_SCHEMA
from tests.made_up import (
    ACTIONS,
    ACTIONS_CSV,
    CODES,
    decoder,
    make_event,
    write_folder,
    make_log_df,
)
from tests.support import assert_rows

LOG = [
    make_event("a", 0, "DuelEnd(PC)", "02", seq="padded", logid=" 05"),
    make_event("a", 0, "DuelEnd(PC)", "2.0", seq="not an integer"),
    make_event("a", 0, "DuelEnd(PC)", 9, seq="unlisted code"),
    make_event("a", 0, "Die", 2, seq="code of another category"),
    make_event(None, 0, "Mine", 2, seq="no category", time="never"),
    make_event("a", 0, "Die", seq="unlisted action", logid="77"),
    make_event("a", 0, "Die", seq="no action", logid=None),
]
DECODED = [
    ("padded", "DuelEnd(PC)", 2, "Lose "),
    ("not an integer", "DuelEnd(PC)", None, None),
    ("unlisted code", "DuelEnd(PC)", None, None),
    ("code of another category", "Die", None, None),
    ("no category", "Mine", None, None),
]


def decode_log(spark, log_decoder):
    consolidated_df = log_decoder.consolidate(make_log_df(spark, LOG))
    assert consolidated_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in CONSOLIDATED_SCHEMA
    ]
    return consolidated_df.select("seq", "logname_en", "code", "code_description")


def test_drops_unknown_actions_and_keeps_rows_with_unknown_codes(spark):
    assert_rows(decode_log(spark, decoder(spark)), DECODED)


@pytest.mark.parametrize("limit", [decode.BROADCAST_MAX_ROWS, 2])
@pytest.mark.parametrize(
    "dictionaries",
    [
        {"actions": [*ACTIONS, ("05", "Other", None)]},
        {"codes": [*CODES, ("Outcome", 2, "Lost")]},
    ],
)
def test_rejects_duplicate_dictionary_keys(spark, monkeypatch, dictionaries, limit):
    monkeypatch.setattr(decode, "BROADCAST_MAX_ROWS", limit)
    with pytest.raises(DuplicateKeyError):
        decode_log(spark, decoder(spark, **dictionaries))


@pytest.mark.parametrize("limit", ["BROADCAST_MAX_ROWS", "BROADCAST_MAX_BYTES"])
def test_large_dictionary_is_joined_without_broadcast(
    spark, monkeypatch, capsys, limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(decode, limit, 2)
    result = decode_log(session, decoder(session))
    result.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_rows(result, DECODED)


# Synthetic CSV that mimics a file edited by hand in a spreadsheet.
DRAFT_CODES_CSV = (
    "\ufeffCategory,Code,Code_Description\r\n"
    'Outcome,3,"tie, draw"\r\n'
    "\r\n"
    "Outcome,02,Lose \r\n"
    "Outcome,2,Lose \r\n"
    "Outcome,1,Win\r\n"
    "Outcome,1,Victory\r\n"
    "Outcome,4.0,défaite\r\n"
    ",5,\r\n"
)


def test_publish_dictionary_rejects_invalid_and_conflicting_entries(
    spark, tmp_path, out
):
    input_dir = write_folder(tmp_path, {"codes.csv": DRAFT_CODES_CSV.encode()})
    publish_dictionary(read_code_dictionary(spark, f"{input_dir}/codes.csv"), out)
    assert_rows(
        spark.read.parquet(f"{out}/dictionary"),
        [("Outcome", 3, "tie, draw"), ("Outcome", 2, "Lose ")],
    )
    assert_rows(
        spark.read.parquet(f"{out}/rejected"),
        [
            ("Outcome", 1, "Win", "conflict"),
            ("Outcome", 1, "Victory", "conflict"),
            ("Outcome", None, "défaite", "invalid"),
            (None, 5, None, "invalid"),
        ],
    )


def test_decoding_fails_on_conflicting_csv_dictionary_entries(spark, tmp_path):
    input_dir = write_folder(
        tmp_path, {"a.csv": ACTIONS_CSV.encode(), "c.csv": DRAFT_CODES_CSV.encode()}
    )
    with pytest.raises(DuplicateKeyError, match="Outcome"):
        decode_log(
            spark, decoder_from_csv(spark, f"{input_dir}/a.csv", f"{input_dir}/c.csv")
        )


def test_error_reports_missing_dictionary_column(spark, tmp_path):
    input_dir = write_folder(tmp_path, {"codes.csv": b"Category,Code\nOutcome,1\n"})
    with pytest.raises(ValueError, match="Code_Description"):
        read_code_dictionary(spark, f"{input_dir}/codes.csv")


def test_excludes_conflicting_and_invalid_labels(spark, tmp_path):
    labels_csv = (
        "survival_time,Actor_Account_ID,churn_yn\n"
        "184+,007,0\n184+,007,0\n3,b,1\n4,b,0\nx,c,Y\n9,c,1\n5,,1\n"
    )
    labels_df = read_labels(
        spark,
        f"{write_folder(tmp_path, {'labels.csv': labels_csv.encode()})}/labels.csv",
    )
    assert_rows(churn_by_account(labels_df), [("007", 0), ("c", 1)])
    assert_rows(survival_by_account(labels_df), [("007", 184, True), ("c", 9, False)])
