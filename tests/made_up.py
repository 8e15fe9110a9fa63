"""Test data builders for a small game. All accounts, events and files are synthetic."""

import gzip
import io
import itertools
import random
import tarfile
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playtrace.operators.decode import Decoder
from playtrace.sources.schemas import LOG_SCHEMA, LOG_FIELDS, TABLE_SCHEMAS

START = datetime(2024, 1, 1)

ACTIONS = [
    ("1", "SignIn", None),
    ("2", "LeaveWorld", None),
    ("3", "Die", "Harm"),
    ("4", "ResultOfTransform", "Outcome"),
    ("5", "DuelEnd(PC)", "Outcome"),
    ("6", "DuelEnd(Team)", "Outcome"),
    ("7", "Fish", "NoCodes"),
    ("8", "Fish", "Outcome"),
    ("9", "Mine", None),
]
CODES = [
    ("Outcome", 1, "Win"),
    ("Outcome", 2, "Lose "),
    ("Outcome", 3, "tie, draw"),
    ("Harm", 0, "fall"),
]
ACTIONS_CSV = "logID,LogName_EN,Log_Detail_Code\n" + "".join(
    f"{logid},{name},{category or ''}\n" for logid, name, category in ACTIONS
)
CODES_CSV = "Category,Code,Code_Description\n" + "".join(
    f'{category},{code},"{description}"\n' for category, code, description in CODES
)

_LOGIDS = {name: logid for logid, name, _ in ACTIONS}
_seq_counter = itertools.count()


def make_event(
    account: str | None, offset: float | timedelta, action: str, code=None, **overrides
) -> dict:
    """Build a log row at START + `offset` (seconds or timedelta), applying column `overrides`."""
    event_time = START + (
        offset if isinstance(offset, timedelta) else timedelta(seconds=offset)
    )
    return {
        "seq": f"n{next(_seq_counter)}",
        "time": f"{event_time:%Y-%m-%d %H:%M:%S.%f}",
        "logid": _LOGIDS[action],
        "actor_account_id": account,
        "log_detail_code": None if code is None else str(code),
        "source_file": "made_up.csv.gz",
        "received_at": event_time.replace(tzinfo=UTC) + timedelta(hours=1),
        **overrides,
    }


def make_log_df(spark: SparkSession, events: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(events, to_arrow_schema(LOG_SCHEMA))
    )


def make_df(spark: SparkSession, records: Sequence[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(spark.createDataFrame([], schema).schema)
    return spark.createDataFrame(_to_arrow_table(records, arrow_schema))


def decoder(spark: SparkSession, actions=ACTIONS, codes=CODES) -> Decoder:
    return Decoder(
        make_df(
            spark, actions, "logid string, logname_en string, log_detail_name string"
        ),
        make_df(spark, codes, "category string, code int, code_description string"),
    )


def make_events_df(spark: SparkSession, events: Sequence[dict]) -> DataFrame:
    return decoder(spark).events(make_log_df(spark, events))


def write_game_data(
    output_dir: Path, added_to: str | None = None, **tables: Sequence
) -> str:
    """Write all input tables as Parquet, prepending rows from the `added_to` dataset if given."""
    output_dir.mkdir(parents=True, exist_ok=True)
    tables = {"action_dictionary": ACTIONS, "code_dictionary": CODES, **tables}
    for name, schema in TABLE_SCHEMAS.items():
        table = _to_arrow_table(tables.get(name, []), to_arrow_schema(schema))
        if added_to is not None:
            base = pq.read_table(f"{added_to}/{name}.parquet", columns=schema.names)
            table = pa.concat_tables([base.cast(table.schema), table])
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=5000)
    return str(output_dir)


def edge_case_tables() -> dict[str, list]:
    log = edge_case_log(seed=1, size=1500)
    rng = random.Random(2)
    corrections = [
        row | {"seq": rng.choice(log)["seq"], "received_at": _DAY_OF_REDELIVERY}
        for row in edge_case_log(seed=3, size=60)
    ]
    labels = [
        (account, rng.choice("0011Y"), rng.choice(["0", "5", "5+", "40", "x", None]))
        for account in [*_ACCOUNTS, *_ACCOUNTS[:8], "never played"]
    ]
    revisions = [
        (
            *rng.choice(labels),
            10**9 + n,
            n % 4 == 0,
            _DAY_OF_REDELIVERY + timedelta(n % 2),
        )
        for n in range(20)
    ]
    return {
        "action_log": log,
        "log_redelivery": [
            *corrections,
            *corrections[:5],
            *log[:20],
            *edge_case_log(seed=4, size=80),
        ],
        "churn_labels": labels,
        "label_revisions": revisions,
    }


_DAY_OF_REDELIVERY = datetime(2024, 3, 11, tzinfo=UTC)
# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_ACCOUNTS = [
    None,
    "",
    "a",
    "A",
    " a",
    "007",
    'x,"y"',
    *"bcdefghijk",
    "\ufb01",
    "\U0001d518",
]
_BAD_TIMES = [
    None,
    "",
    "2024-02-30 10:00:00",
    "01/02/2024 10:00",
    "2024-01-05T10:00:00",
]
_GAP_SECONDS = [
    0,
    0,
    1e-6,
    1,
    5,
    10,
    10.000001,
    60,
    300,
    1800,
    1800.000001,
    7 * 86400,
    7 * 86400 + 1,
]


def edge_case_log(seed: int, size: int) -> list[dict]:
    """Generate event bursts across hour and day boundaries, with ties, duplicates and malformed values."""
    rng = random.Random(seed)
    action_names = [*_LOGIDS, "LeaveWorld", "LeaveWorld", "Die", "DuelEnd(PC)"]
    log = []
    while len(log) < size:
        account = rng.choice([*_ACCOUNTS, *["bot"] * 8])
        start = (
            rng.randrange(45) * 86400 + rng.choice([0, 3600]) - rng.choice([0, 5, 10])
        )
        offset = timedelta(seconds=start)
        for _ in range(rng.randint(1, 8)):
            row = make_event(
                account,
                offset,
                rng.choice(action_names),
                rng.choice([1, 2, 2, 3, 9, None]),
            )
            row["seq"] = f"{seed}-{len(log)}"
            row["source_file"] = f"made_up_{rng.randrange(4)}.csv.gz"
            row["link_id"] = rng.choice([None] * 8 + [f"link{rng.randrange(300)}"])
            row |= rng.choice(
                [
                    *[{}] * 20,
                    {"seq": None},
                    {"seq": rng.choice(["x", "y", ""])},
                    {"time": rng.choice(_BAD_TIMES)},
                    {"time": f" {row['time'].removesuffix('.000000')} "},
                    {
                        "logid": rng.choice(
                            [None, "77", "2.0", f" 0{row['logid']}", "+2"]
                        )
                    },
                    {"log_detail_code": rng.choice(["02", " 2 ", "2.0", "two", "\t2"])},
                    {
                        "received_at": row["received_at"]
                        + timedelta(rng.randint(-1, 20))
                    },
                ]
            )
            log += [row] * rng.choice([1] * 10 + [2, 3])
            offset += timedelta(
                seconds=rng.choice(_GAP_SECONDS[:-2] * 6 + _GAP_SECONDS)
            )
    return log


def make_log_file(events: Sequence[dict]) -> bytes:
    """Serialize events as a gzipped CSV log. Values are not quoted or escaped."""
    lines = [
        LOG_FIELDS,
        *([row.get(field) or "" for field in LOG_FIELDS] for row in events),
    ]
    return gzip.compress("".join(",".join(cells) + "\n" for cells in lines).encode())


def make_archive(name: str, members: Mapping[str, bytes]) -> tuple[str, bytes]:
    """Build a zip or tar archive, choosing the format from the extension of `name`."""
    buffer = io.BytesIO()
    if name.endswith(".zip"):
        with zipfile.ZipFile(buffer, "w") as archive:
            for member, content in members.items():
                archive.writestr(member, content)
    else:
        with tarfile.open(
            fileobj=buffer, mode="w:gz" if name.endswith("gz") else "w"
        ) as archive:
            for member, content in members.items():
                entry = tarfile.TarInfo(member)
                entry.size = len(content)
                archive.addfile(entry, io.BytesIO(content))
    return name, buffer.getvalue()


def write_folder(output_dir: Path, files: Mapping[str, bytes]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def _to_arrow_table(records: Sequence[tuple | dict], schema: pa.Schema) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, schema)
