"""Small input tables covering edge cases. All ids, payments and files are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from txscore.schema import (
    AMOUNTS,
    LABELLED_PAYMENT_SCHEMA,
    MASTER_KEYS,
    TABLE_SCHEMAS,
    TEST,
    TRAIN,
    csv_name,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
}
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.7]
_TIMESTAMP_STRINGS = [
    "2024-03-09 14:05:59",
    "2024-03-09T23:30:00-05:00",
    " 2024-03-10 00:10:00.25+02:00 ",
    "2024-03-11",
    "2024-03-12T01:02:03Z",
    "1969-12-31 23:59:59.5",
    "2024-02-30 10:00:00",
    "2024-03-09 24:00:00",
    "clock not set",
    "",
    "  ",
    None,
]


def write_table(path, name, rows):
    """Write dict ``rows`` to Parquet using the schema of table ``name``. Missing keys become null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, tables) -> str:
    for name, rows in tables.items():
        write_table(Path(folder, f"{name}.parquet"), name, rows)
    return str(folder)


def read_table(folder, name) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def csv_line(values) -> str:
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(map(format_field, values))


def make_edge_case_tables(seed=7) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, non-finite numbers, duplicates, a hot key and malformed lines."""
    rng = random.Random(seed)
    row_counts = {
        "b": 130,
        "a": 90,
        "É": 60,
        "genuine": 9,
        "single": 1,
        "unlabelled": 3,
    }
    train = [
        {**_random_payment(rng), "source_file": f"{TRAIN}_{name}.csv"}
        for name, n_rows in row_counts.items()
        for _ in range(n_rows)
    ]
    train += [{**row, "source_file": "backup.csv"} for row in train[:25]]
    for i, row in enumerate(train):
        row["row_no"] = i**3 - 50
        if "genuine" in row["source_file"] or "single" in row["source_file"]:
            row["tx_fraud"] = 0
        if "unlabelled" in row["source_file"]:
            row.update(tx_fraud=None, card_brand="Only unlabelled")
    rng.shuffle(train)

    test = [_random_payment(rng) for _ in range(150)]
    test += test[:10] + [{**test[0], "card_brand": "Unseen", "tx_amount": 1e19}]
    return {
        TRAIN: train,
        TEST: test,
        **{
            name: _make_master_rows(rng, name, key) for name, key in MASTER_KEYS.items()
        },
        "csv_lines": _make_inbox_lines(rng),
        "saved_weights": _make_saved_weights(),
        "saved_tree": _make_saved_tree(),
    }


def _random_number(rng, max_value):
    return (
        rng.choice(_EDGE_CASE_NUMBERS)
        if rng.random() < 0.12
        else round(rng.uniform(0, max_value), 1)
    )


def _random_payment(rng):
    amount = _random_number(rng, 300)
    fraud_probability = 0.7 if (amount or 0) > 200 else 0.12
    return {
        "tx_id": rng.choice(
            [*(f"X{n}" for n in range(120)), None, "", " X1", 'X"2,', "#3"]
        ),
        "tx_ts": rng.choice(_TIMESTAMP_STRINGS),
        **{
            key: rng.choice(
                ["K0"] * 8 + [*(f"K{n}" for n in range(14)), "k1", " K1", "", None]
            )
            for key in MASTER_KEYS.values()
        },
        AMOUNTS[0]: amount,
        AMOUNTS[1]: rng.choice([amount, _random_number(rng, 300)]),
        AMOUNTS[2]: rng.choice([0.0, 0.0, 20.0, None]),
        "card_expiry_date": "01/30",
        "card_brand": rng.choice(
            ["Alpha", "alpha", " Alpha", "Émber", "", "nan", None]
        ),
        "transaction_type": rng.choice(
            ["Purchase", "Refund", "it's `odd`. {0}\\", "\N{CREDIT CARD}", "ｚ"]
        ),
        "transaction_status": "Settled",
        "failure_code": rng.choice([None, None, 'said "no", twice']),
        "transaction_currency": rng.choice(["EUR", "GBP", None]),
        "card_country_code": None,
        "is_recurring_transaction": rng.choice([True, False, False, None]),
        "cardholder_auth_method": rng.choice(["PIN", ""]),
        "tx_fraud": (
            rng.choice([None, 2])
            if rng.random() < 0.05
            else int(rng.random() < fraud_probability)
        ),
    }


def _make_master_rows(rng, name, join_key):
    def make_row(key_value):
        values = {
            column: _random_number(rng, 100)
            for column in TABLE_SCHEMAS[name]
            if column != join_key
        }
        if "mcc_code" in values:
            values["mcc_code"] = rng.choice([5411, 5812, 7995, None])
        return {join_key: key_value, **values}

    rows = [
        make_row(value)
        for value in [*(f"K{n}" for n in range(12)), "K3", "unused", None, None]
    ]
    return rows + rows[5:6]


def _make_inbox_lines(rng):
    columns = list(LABELLED_PAYMENT_SCHEMA)

    def make_data_lines(column_order, count, **overrides):
        payments = ({**_random_payment(rng), **overrides} for _ in range(count))
        return [
            csv_line(payment.get(column, "extra") for column in column_order)
            for payment in payments
        ]

    def make_file_lines(column_order, count):
        return [
            csv_line(map(csv_name, column_order)),
            *make_data_lines(column_order, count),
        ]

    shuffled_columns = rng.sample([*columns, "note", "tx_amount"], len(columns) + 2)
    amounts = [
        " 1.5 ",
        "+.5",
        "5.",
        "-1e3",
        "1,5",
        "0x10",
        "1d",
        "NA",
        " NA",
        "٣",
        ".",
        "1e999",
    ]
    # These lines are corrupted on purpose.
    malformed_lines = [
        'X1,"cut off',
        '"X1"x,2024',
        'X"1",a"',
        '"",""""',
        "," * 30,
        ",",
        " ",
        "X9",
        '"NA"',
    ]
    files = {
        f"{TRAIN}_plain.csv": make_file_lines(columns, 30)
        + malformed_lines
        + make_file_lines(columns, 2),
        f"{TRAIN}_windows.csv": [
            "",
            None,
            "\r",
            BYTE_ORDER_MARK,
            *(
                BYTE_ORDER_MARK + line + "\r"
                for line in make_file_lines(shuffled_columns, 20)
            ),
        ],
        f"{TRAIN}_values.csv.bak": [
            '"TX_AMOUNT",IS_RECURRING_TRANSACTION,TX_FRAUD,tx_id',
            *(csv_line([amount, "TRUE", 1]) for amount in amounts),
            "1,yes,2",
            "1, true,0",
            "1,fAlSe,1.0",
            '"2","false","0",x\r\r',
        ],
        f"{TRAIN}_types.csv": [
            "A,B,C,D,E,",
            "1,1,9223372036854775808,true,NA,",
            " -2 ,,1,FALSE",
            "+3,3,2,,,x",
        ],
        f"{TRAIN}_long.csv": [
            *make_file_lines(columns, 0),
            *make_data_lines(columns, 2, failure_code='a,"' * 9000),
        ],
        f"{TRAIN}_header_only.csv": make_file_lines(columns, 0),
        f"{TRAIN}_blank.csv": ["", None],
        f"{TRAIN}_bad_header.csv": ['TX_ID,"TX_TS', "X1,2024-01-01", '"X2'],
        f"{TEST}_full.csv": make_file_lines(shuffled_columns, 40) + malformed_lines,
        f"{TEST}_lacking.csv": make_file_lines(columns[:6], 5),
        "Transactions_Train.csv": make_file_lines(columns, 3),
        "transactionsXtrain.csv": make_file_lines(columns, 3),
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return rng.sample(lines, len(lines))


def _make_saved_weights():
    weights = {
        "bias": -150.0,
        "tx_amount": 0.75,
        "transaction_goods_and_services_amount": 0.125,
        "transaction_cashback_amount": math.nan,
        "is_recurring_transaction": -40.5,
        "card_brand_": 5.0,
        "card_brand_Alpha": 20.0,
        "card_brand_Gone": 99.0,
        "card_brand_nan": 150.0,
        "transaction_type_Refund": None,
        "transaction_currency_GBP": -0.625,
        "names_no_input": 1000.0,
    }
    return [
        {"feature": feature, "slot": len(weights) - i, "weight": weight}
        for i, (feature, weight) in enumerate(weights.items())
    ]


def _make_saved_tree():
    nodes = [
        ("T", False, "tx_amount", 200.0, True, 900, 100),
        ("TL", False, "mcc_code", 5812.0, False, 820, 40),
        ("TLL", True, "", 0.0, False, 730, 30),
        ("TLR", True, "", 0.0, False, 90, 10),
        ("TR", False, "x_customer_id", 50.0, True, 80, 60),
        ("TRL", False, "y_terminal__id", 1e9, True, 30, 40),
        ("TRLL", True, "", 0.0, False, 25, 40),
        ("TRLR", True, "", 0.0, False, 5, 0),
        ("TRR", True, "", 0.0, False, 50, 20),
    ]
    return [dict(zip(TABLE_SCHEMAS["saved_tree"], node)) for node in nodes]
