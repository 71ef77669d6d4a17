"""Column names, schemas and column roles shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID = "id"
LABEL = "stress_next_30d"
ACTIVITY_RATE = "x_90_d_activity_rate"
TEXT_COLUMNS = ("gender", "region", "smartphone", "segment", "earning_pattern")
UNKNOWN_CATEGORY = "Unknown"

# Month 1 is the most recent month of a snapshot, month 6 the oldest.
MONTHS = (1, 2, 3, 4, 5, 6)


@dataclass(frozen=True)
class Channel:
    """A transaction channel for wallet inflows or outflows."""

    name: str
    counterparties: str
    inflow: bool

    def columns(self, month: int) -> list[str]:
        """Return the snapshot column names for the month's count, total, maximum amount and counterparties."""
        measures = ("volume", "total_value", "highest_amount", self.counterparties)
        return [f"m{month}_{self.name}_{measure}" for measure in measures]


# Channels in snapshot column order, each with the suffix of its counterparty column.
CHANNELS = (
    Channel("paybill", "companies", inflow=False),
    Channel("merchantpay", "merchants", inflow=False),
    Channel("transfer_from_bank", "banks", inflow=True),
    Channel("mm_send", "recipients", inflow=False),
    Channel("received", "senders", inflow=True),
    Channel("deposit", "agents", inflow=True),
    Channel("withdraw", "agents", inflow=False),
)

# Maps data dictionary type names to Spark types.
DICTIONARY_TYPES = {
    "string": StringType(),
    "object": StringType(),
    "int64": LongType(),
    "float64": DoubleType(),
    "binary": IntegerType(),
}

# Maps score table columns to their CSV headers.
SCORE_HEADERS = {
    ID: "ID",
    "target_logloss": "TargetLogLoss",
    "target_rauc": "TargetRAUC",
}
SCORE_SCHEMA = (
    StructType()
    .add(ID, StringType())
    .add("target_logloss", DoubleType())
    .add("target_rauc", DoubleType())
)

LEDGER_SCHEMA = (
    "txn_id bigint, customer_id bigint, ts timestamp_ntz, posted_at timestamp_ntz, "
    "channel string, counterparty_id bigint, amount decimal(18,2), memo string"
)
DELIVERY_LINES_SCHEMA = (
    "delivery_id bigint, line_no int, delivered_at timestamp_ntz, line_text string"
)
SCORE_LOG_SCHEMA = "id string, model_name string, score double, scored_at timestamp_ntz"
OUTCOME_SCHEMA = "id string, target_rauc int, observed_at timestamp_ntz"


def snapshot_schema(labelled: bool = True) -> StructType:
    """Return the wide customer snapshot schema: an id, 182 features and, for training, the label."""
    fields = [(ID, StringType()), ("arpu", DoubleType()), ("age", LongType())]
    fields += [(name, StringType()) for name in TEXT_COLUMNS]
    fields.append((ACTIVITY_RATE, DoubleType()))
    for channel in CHANNELS:
        for month in MONTHS:
            volume_column, *measure_columns = channel.columns(month)
            fields += [
                (volume_column, LongType()),
                *((name, DoubleType()) for name in measure_columns),
            ]
    fields += [(f"m{month}_daily_avg_bal", DoubleType()) for month in MONTHS]
    if labelled:
        fields.append((LABEL, IntegerType()))
    return StructType([StructField(name, data_type) for name, data_type in fields])


def get_column_role(name: str, data_type: DataType) -> str:
    """Return a column's modelling role: identifier, target, categorical or numeric."""
    if name == ID:
        return "identifier"
    if name == LABEL:
        return "target"
    return "categorical" if isinstance(data_type, StringType) else "numeric"


def columns_with_role(df: DataFrame, *roles: str) -> list[str]:
    """Return the names of columns with any of the given roles, in schema order."""
    return [
        field.name
        for field in df.schema
        if get_column_role(field.name, field.dataType) in roles
    ]


def feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except the id and the label."""
    return columns_with_role(df, "categorical", "numeric")


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the categorical (string) feature columns."""
    return columns_with_role(df, "categorical")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric feature columns."""
    return columns_with_role(df, "numeric")
