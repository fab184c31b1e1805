"""Input table schemas and the feature columns for each model."""

from __future__ import annotations

from collections.abc import Mapping

LABEL = "tx_fraud"
RECURRING = "is_recurring_transaction"

AMOUNTS = (
    "tx_amount",
    "transaction_goods_and_services_amount",
    "transaction_cashback_amount",
)

# Map coordinates, despite their names. The last one is spelled with two underscores in the data.
COORDINATES = ("x_customer_id", "y_customer_id", "x_terminal_id", "y_terminal__id")

# Decision tree features. Order matters: ties between splits go to the earlier feature.
TREE_FEATURES = (
    *AMOUNTS,
    "mcc_code",
    *COORDINATES,
    "annual_turnover_card",
    "average_ticket_sale_amount",
    "payment_percentage_face_to_face",
    "payment_percentage_ecom",
    "deposit_percentage",
)

# Categorical columns that are one-hot encoded for the perceptron, in input order.
CATEGORICALS = (
    "card_brand",
    "transaction_type",
    "transaction_status",
    "transaction_currency",
)

# Each master table and its join key, in join order.
MASTER_KEYS = {
    "customers": "customer_id",
    "merchants": "merchant_id",
    "terminals": "terminal_id",
}
JOIN_KEYS = tuple(MASTER_KEYS.values())

PAYMENT_SCHEMA = {
    "tx_id": "string",
    "tx_ts": "string",
    "customer_id": "string",
    "merchant_id": "string",
    "terminal_id": "string",
    "tx_amount": "double",
    "transaction_goods_and_services_amount": "double",
    "transaction_cashback_amount": "double",
    "card_expiry_date": "string",
    "card_brand": "string",
    "transaction_type": "string",
    "transaction_status": "string",
    "failure_code": "string",
    "transaction_currency": "string",
    "card_country_code": "string",
    "is_recurring_transaction": "boolean",
    "cardholder_auth_method": "string",
}
LABELLED_PAYMENT_SCHEMA = {**PAYMENT_SCHEMA, LABEL: "int"}

TRAIN = "transactions_train"
TEST = "transactions_test"

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    TRAIN: {"row_no": "bigint", "source_file": "string", **LABELLED_PAYMENT_SCHEMA},
    TEST: PAYMENT_SCHEMA,
    "customers": {
        "customer_id": "string",
        "x_customer_id": "double",
        "y_customer_id": "double",
    },
    "merchants": {
        "merchant_id": "string",
        "mcc_code": "int",
        "annual_turnover_card": "double",
        "average_ticket_sale_amount": "double",
        "payment_percentage_face_to_face": "double",
        "payment_percentage_ecom": "double",
        "deposit_percentage": "double",
    },
    "terminals": {
        "terminal_id": "string",
        "x_terminal_id": "double",
        "y_terminal__id": "double",
    },
    "csv_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "saved_weights": {"feature": "string", "slot": "int", "weight": "double"},
    "saved_tree": {
        "node_path": "string",
        "is_leaf": "boolean",
        "feature": "string",
        "threshold": "double",
        "missing_left": "boolean",
        "n0": "bigint",
        "n1": "bigint",
    },
}

_UPPER_CASE_COLUMNS = {
    column for table in TABLE_SCHEMAS.values() for column in table
} - set(COORDINATES)


def csv_name(column: str) -> str:
    """Return a column's CSV header name: upper case, unless it is a coordinate or undeclared."""
    return column.upper() if column in _UPPER_CASE_COLUMNS else column


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
