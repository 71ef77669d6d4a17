"""Small versions of all input tables, crowded with the rows that tend to break things.

Everything here, the corrupted CSV text included, is made up for the tests.
"""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lowtide import schema
from lowtide.schema import CHANNELS, ID, LABEL, TEXT_COLUMNS

NAN, INF = math.nan, math.inf
TYPES = {
    field.name: field.dataType.simpleString() for field in schema.snapshot_schema()
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
LEVELS = [
    None,
    "",
    "Unknown",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "～",
    "😀",
    "x=y",
    "it's \\ ${x}",
    'say "hi", ok',
]
TEST_IDS = [f"T{number}" for number in range(24)] + [
    "a,b",
    'q"q',
    " pad ",
    "NA",
    "#1",
    "t0",
]
TRAIN_IDS = [f"R{number}" for number in range(61)]


def _build_table(rows, columns: str) -> pa.Table:
    types = {
        name: ARROW_TYPES[kind] for name, kind in map(str.split, columns.split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], pa.schema(types)
    )


def _build_snapshots(ids, labelled: bool, pick: random.Random) -> pa.Table:
    """An empty row, two equal rows and, in training, constant columns and one without a finite value."""

    def cell(name):
        if name in TEXT_COLUMNS:
            return pick.choice(LEVELS if labelled else [*LEVELS[:6], "unseen"])
        if TYPES[name] == "bigint":
            return pick.choice([None, 0, 0, -1, 1, 2, 3, 40])
        ordinary = [round(pick.uniform(-5, 90), 2) for _ in range(25)]
        return pick.choice([None, NAN, 0.0, -0.0, INF, -INF, 1e-9, *ordinary])

    columns = schema.snapshot_schema(labelled)
    rows = [
        {
            **{name: cell(name) for name in columns.names},
            ID: key,
            LABEL: int(pick.random() < 0.3),
        }
        for key in ids
    ]
    rows[0] = {ID: ids[0], LABEL: 1}
    rows[1] = {**rows[2], ID: ids[1]}
    if labelled:
        for row in rows:
            row["m3_daily_avg_bal"] = pick.choice([None, NAN, INF])
            row["m2_deposit_agents"] = 0.1
            row["age"] = pick.choice([30, None])
    return pa.Table.from_pylist(rows, to_arrow_schema(columns))


def _build_dictionary() -> pa.Table:
    """The entries in reverse order."""
    kinds = {
        "string": "object",
        "bigint": "int64",
        "double": "float64",
        "int": "binary",
    }
    groups = {ID: "identifier", LABEL: "target"}
    rows = [
        (name, number, kinds[kind], groups.get(name, "behaviour"))
        for number, (name, kind) in enumerate(TYPES.items(), 1)
    ]
    return _build_table(
        rows[::-1],
        "column_name string, column_no int, data_type string, feature_group string",
    )


def _build_delivery_lines() -> pa.Table:
    """Odd numbers, broken lines, missing or strange headers, short families, and deliveries out of order."""
    numbers = [
        "3.0",
        "1e3",
        "12.5",
        " +40 ",
        ".5",
        "3.",
        "2.5E-1",
        "1d",
        "0x1F",
        '"1,250.00"',
        "inf",
        "-inf",
        "Inf",
    ]
    numbers += ["NA", '"NA"', " NA", "", '""']
    numbers += [
        "9007199254740993",
        "9223372036854775808",
        "1e999",
        "-0",
        "\t1",
        "1e",
        ".",
    ]
    families = "id,m6_x,m1_x,m3_x,m1_y,m2_y,m1_z,m2_z,m4_z,m5_z,M1_Z,m7_x,m1_,m2_,m3_"
    deliveries = {
        1: ["ID,Age,arpu,region,stress_next_30d"]
        + [f"N{n},{x},{x},{x},{n % 2}" for n, x in enumerate(numbers)],
        2: [
            "stress_next_30d,id,gender,note,gender, age",
            '1.0,R1,"a ""b"", c",x,ignored,1',
            "2,R2,F,,,2",
            '0,N1,M,"' + 'long, ""long"" ' * 3000 + '",,3',
            "",
            "1,R3",
            "1,R3,F,,,,",
            '1,"R3,F,,,',
            '1,R"3,F,,,',
            '1,"R3"x,F,,,',
            "1,null,F,,,",
            "0, R4 ,7,,,4",
            "1,R1,later,,,5",
            ",R1,unlabelled,,,6",
        ],
        3: ['id,"open', "R5,1"],
        4: ["arpu,age", "1,2", ""],
        5: ["id,age"],
        6: [
            families,
            "F1,1,2,4,1,1,5,,inf,2,9,9,1,2,3",
            "F2,,x,4,1,1,-inf,inf,1,2,9,9,1,2,3",
            "F3,,,,,,,,,,,,,,",
        ],
        7: [
            ",".join(TYPES),
            ",".join(["R6"] + ["1"] * (len(TYPES) - 1)),
            ",".join(["R1"] + ["0"] * (len(TYPES) - 1)),
        ],
        8: ["", "x", ""],
    }
    days = {7: 1}
    rows = [
        (delivery, number, datetime(2025, 1, days.get(delivery, 5)), text)
        for delivery, texts in deliveries.items()
        for number, text in enumerate(texts, 1)
    ]
    rows += rows[::3] + [(9, 2, datetime(2025, 1, 9), "R7,headless")]
    return _build_table(rows, schema.DELIVERY_LINES_SCHEMA)


def _build_ledger(pick: random.Random) -> pa.Table:
    """Times on both sides of every period edge and clock change, invalid rows, and many copies of one row."""
    tick = timedelta(microseconds=1)
    edge_days = [(3, 1), (4, 6), (6, 1), (6, 3), (8, 1), (8, 4), (9, 1), (9, 7)]
    edges = [datetime(2025, month, day) for month, day in edge_days]
    times = [
        None,
        datetime(2000, 1, 1),
        datetime(1969, 12, 31, 5),
        *edges,
        *(edge - tick for edge in edges),
    ]
    channels = [channel.name for channel in CHANNELS] * 3 + [
        None,
        "",
        " Deposit ",
        "PAYBILL",
        "pay bill",
        "\tdeposit",
    ]
    delays = [
        timedelta(0),
        timedelta(hours=-5),
        timedelta(hours=72),
        timedelta(hours=72) + tick,
        timedelta(days=40),
    ]
    rows = []
    for number in range(700):
        time = pick.choice(
            [
                pick.choice(times),
                datetime(2025, 1, 1) + timedelta(hours=pick.randrange(6000)),
            ]
        )
        ordinary = [f"{pick.uniform(1, 900):.2f}" for _ in range(15)]
        amount = pick.choice([None, "0", "-3.50", "0.01", "9999999999.99", *ordinary])
        customer = pick.choice([1, 1, 1, 2, 3, 77, 12345678901, None])
        posted_at = (time or datetime(2025, 5, 5)) + pick.choice(delays)
        channel, counterparty = pick.choice(channels), pick.choice([None, 1, 1, 2, 3])
        memo = pick.choice([None, "two\nlines"])
        rows.append(
            (
                number,
                customer,
                time,
                posted_at,
                channel,
                counterparty,
                amount and Decimal(amount),
                memo,
            )
        )
    return _build_table(rows + rows[::7] + [rows[3]] * 200, schema.LEDGER_SCHEMA)


def _build_profiles(pick: random.Random) -> pa.Table:
    """Four customers with transactions, and many idle ones who tie in everything."""
    rows = [
        (
            customer,
            pick.choice([None, NAN, INF, 4.5]),
            pick.choice([None, 31]),
            *pick.choices(LEVELS, k=5),
            opening,
        )
        for customer, opening in [
            (1, Decimal("10.50")),
            (2, None),
            (3, Decimal("-7")),
            (12345678901, Decimal(0)),
        ]
    ]
    rows += [(customer, *[None] * 8) for customer in range(100, 125)]
    texts = ", ".join(f"{name} string" for name in TEXT_COLUMNS)
    return _build_table(
        rows,
        f"customer_id bigint, arpu double, age bigint, {texts}, opening_balance decimal(18,2)",
    )


def _build_holdout(pick: random.Random) -> pa.Table:
    """One useful model, one that is often sure and wrong, and one that nearly always says the same."""
    rows = []
    for key in TRAIN_IDS[5:] + [f"H{number}" for number in range(150)]:
        label = int(pick.random() < 0.3)
        useful = round(pick.random() * 0.7 + 0.3 * label, 2)
        rash = pick.choice([0.0, -0.0, 1.0, 1e-9, 0.5, useful])
        rows.append((key, label, useful, rash, pick.choice([0.1, 0.1, 0.1, 0.3])))
    return _build_table(
        rows, f"id string, {LABEL} int, p1 double, p2 double, p3 double"
    )


def _build_score_log(pick: random.Random) -> pa.Table:
    """Failed and repeated scores, rescoring at the same instant, and unknown ids and models."""
    ids = [*TEST_IDS, "stray"]
    models = ["p1", "p2", "p3", "P1"]
    scores = [None, NAN, -1.0, 1.5, INF, 0.0, 1.0, 0.1, 0.2, 0.3, 0.5, 0.7]
    times = [datetime(2025, 1, day) for day in (1, 2, 3)]
    rows = [tuple(map(pick.choice, (ids, models, scores, times))) for _ in range(450)]
    rows += rows[::5] + [
        ("failed", "broken", None, times[0]),
        ("stray", "lonely", 0.4, times[0]),
    ]
    return _build_table(rows, schema.SCORE_LOG_SCHEMA)


def _build_training_logs(pick: random.Random) -> pa.Table:
    """Runs with gaps, ties and unusable values, and two that end right at the edge of their patience."""
    rows = []
    for run, split in product(range(25), ("valid", "learn", "Valid")):
        for step in pick.sample(range(600), pick.choice([1, 5, 20, 80])):
            auc = pick.choice([None, NAN, INF, 0.0, 0.5, round(pick.random(), 1)])
            rows.append((run, split, step, 900 + step, auc, round(pick.random(), 2)))
    just_in_time = {0: 0.5, 120: 0.6, 239: 0.6, 240: 0.6, 241: 0.9}
    rows += [(30, "valid", step, 700, auc, None) for step, auc in just_in_time.items()]
    rows += [(31, "valid", step, 100, 0.5, 0.5) for step in (0, 119)]
    columns = "run_id bigint, split_name string, iter int, round_limit int, auc double, logloss double"
    return _build_table(rows + rows[::4], columns)


def _build_scorecard(pick: random.Random) -> pa.Table:
    """Levels that need quoting, features that name nothing, and a weight of 0."""
    features = ["intercept", "no such column"]
    features += [
        "arpu",
        "age",
        "m1_daily_avg_bal",
        "m2_deposit_volume",
        "x_90_d_activity_rate",
    ]
    features += [f"region={level}" for level in LEVELS[1:]] + [
        "gender=a",
        "colour=red",
        "gender",
    ]
    rows = [
        (
            name,
            1.0,
            pick.random(),
            1e9 if "bal" in name else pick.uniform(1, 30),
            pick.uniform(-2, 2),
        )
        for name in features
    ]
    rows.append(("m1_paybill_volume", 0.0, 1.0, 1.0, 0.0))
    return _build_table(
        rows,
        "feature string, fill_value double, center double, spread double, weight double",
    )


def build_all(seed: int = 7) -> dict[str, pa.Table]:
    """Every table by name."""
    pick = random.Random(seed)
    template = [(key, None, 0.5) for key in [*TEST_IDS[2:], "no snapshot"]]
    outcomes = [
        (key, pick.choice([0, 0, 1, 1, None, 2]), None)
        for key in [*TEST_IDS[:-1], "unknown"]
    ]
    return {
        "train_snapshots": _build_snapshots(TRAIN_IDS, True, pick),
        "test_snapshots": _build_snapshots(TEST_IDS, False, pick),
        "column_dictionary": _build_dictionary(),
        "snapshot_lines": _build_delivery_lines(),
        "wallet_txns": _build_ledger(pick),
        "wallet_profiles": _build_profiles(pick),
        "holdout_scores": _build_holdout(pick),
        "model_scores": _build_score_log(pick),
        "score_template": _build_table(
            template, "id string, target_logloss double, target_rauc double"
        ),
        "test_outcomes": _build_table(outcomes, schema.OUTCOME_SCHEMA),
        "training_logs": _build_training_logs(pick),
        "scorecard": _build_scorecard(pick),
    }


def write_all(folder: Path, seed: int = 7) -> None:
    """Write every table into a data folder."""
    for name, table in build_all(seed).items():
        pq.write_table(table, folder / f"{name}.parquet")
