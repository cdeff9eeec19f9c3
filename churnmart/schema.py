"""Data model definitions: column groups, table schemas and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

SERVICE_FLAGS = (
    "phone_service",
    "multiple_lines",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
PLAN_COLUMNS = ("contract", "paperless_billing", "payment_method", "internet_service")
DEMOGRAPHICS = ("gender", "senior_citizen", "partner", "dependents")
AMOUNTS = ("monthly_charges", "total_charges")

REQUIRED_CATEGORIES = (*PLAN_COLUMNS, *SERVICE_FLAGS)
REQUIRED_COLUMNS = ("customer_id", *REQUIRED_CATEGORIES)
CATEGORICAL_FEATURES = (*DEMOGRAPHICS, *REQUIRED_CATEGORIES)
NUMERIC_FEATURES = ("tenure", *AMOUNTS)
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
CUSTOMER_COLUMNS = ("customer_id", "churn", *FEATURES)

LABELS = (0, 1)

# Accepted CSV header names for each column.
CSV_HEADER_NAMES = {
    name: (name.title().replace("_", ""),) for name in CUSTOMER_COLUMNS
} | {
    "customer_id": ("customerID", "customer_id"),
    "gender": ("gender",),
    "tenure": ("tenure",),
    "streaming_tv": ("StreamingTV",),
}

# Column names in raw tables have no underscores.
RAW_COLUMN_NAMES = {name.replace("_", ""): name for name in CUSTOMER_COLUMNS}

CUSTOMER_TYPES = dict.fromkeys(CUSTOMER_COLUMNS, "string") | {
    "churn": "int",
    "tenure": "int",
    "monthly_charges": "double",
    "total_charges": "double",
    "senior_citizen": "int",
}


def ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


@dataclass(frozen=True)
class Table:
    """A table definition with ordered columns and constraints.

    ``foreign_keys`` maps a column to its parent table, where the referenced column has the same
    name. ``domains`` maps a column to its allowed values. Both constraints allow nulls.
    """

    name: str
    types: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    domains: Mapping[str, tuple] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def ddl(self) -> str:
        return ddl(self.types)

    def array_of(self, *columns: str) -> str:
        """Return the DDL type for an array of structs with the given columns."""
        return f"array<struct<{ddl({name: self.types[name] for name in columns})}>>"


@dataclass(frozen=True)
class Dimension:
    """A dimension with a surrogate key per *member*, an observed combination of ``attributes``."""

    name: str
    attributes: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_sk"

    @property
    def table(self) -> Table:
        return Table(
            f"dim_{self.name}",
            {self.key: "bigint"} | dict.fromkeys(self.attributes, "string"),
            primary_key=(self.key,),
            not_null=self.attributes,
            unique=self.attributes,
        )


SERVICE_BUNDLE = Dimension("service_bundle", SERVICE_FLAGS)
DIMENSIONS = (
    Dimension("contract", ("contract", "paperless_billing")),
    Dimension("payment_method", ("payment_method",)),
    Dimension("internet_service", ("internet_service",)),
    SERVICE_BUNDLE,
)
DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
SURROGATE_KEYS = tuple(dimension.key for dimension in DIMENSIONS)

DIM_CUSTOMER = Table(
    "dim_customer",
    {name: CUSTOMER_TYPES[name] for name in ("customer_id", *DEMOGRAPHICS)},
    primary_key=("customer_id",),
)

FACT = Table(
    "fact_customer_churn",
    {
        "customer_id": "string",
        **dict.fromkeys(SURROGATE_KEYS, "bigint"),
        **{name: CUSTOMER_TYPES[name] for name in NUMERIC_FEATURES},
        "churn": "smallint",
    },
    primary_key=("customer_id",),
    not_null=SURROGATE_KEYS,
    foreign_keys={
        "customer_id": DIM_CUSTOMER.name,
        **{dimension.key: dimension.table.name for dimension in DIMENSIONS},
    },
    domains={"churn": LABELS},
)

STAR_TABLES = (DIM_CUSTOMER, *DIMENSION_TABLES, FACT)

SNAPSHOT = Table(
    "customer_features_snapshot",
    {"as_of_date": "date", **CUSTOMER_TYPES},
    primary_key=("as_of_date", "customer_id"),
    domains={"churn": LABELS},
)

NAMESPACES = {"dw": STAR_TABLES, "fs": (SNAPSHOT,)}

FEED = Table(
    "extract_feed",
    {
        "message_id": "bigint",
        "extract_date": "date",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(RAW_COLUMN_NAMES, "string"),
    },
)

FEED_QUARANTINE = Table(
    "feed_quarantine",
    {
        RAW_COLUMN_NAMES.get(name, name): data_type
        for name, data_type in FEED.types.items()
    }
    | {"faulty_columns": "string"},
)

LINE_ARCHIVE = Table(
    "extract_lines", {"file_name": "string", "line_no": "bigint", "raw_line": "string"}
)

FACT_STAGING = Table("fact_staging", {"staging_id": "bigint", **FACT.types})

SCORECARD_RULES = Table(
    "scorecard_rules",
    {
        "rule_id": "bigint",
        "model_version": "string",
        "feature": "string",
        "category": "string",
        "low_bound": "double",
        "high_bound": "double",
        "points": "int",
    },
)
