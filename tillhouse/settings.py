"""Deployment configuration: storage locations, quality rules, topics and access policy."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from tillhouse.sources.schemas import COLLECTION_FIELDS, CSV_COLUMNS, PAYLOAD_FIELDS

Rules = Mapping[str, str]

# Named quality rules per silver table, as SQL predicates that a row must satisfy to be retained.
DEFAULT_RULES: Mapping[str, Rules] = {
    "silver_stores": {"valid_store_id": "store_id IS NOT NULL"},
    "silver_products": {
        "valid_product_id": "product_id IS NOT NULL",
        "valid_price": "product_retail_price > 0",
    },
    "silver_orders": {
        "valid_quantity": "quantity > 0",
        "valid_customer_id": "customer_id IS NOT NULL",
    },
    "silver_inventory": {"valid_stock_count": "stock_on_hand >= 0"},
    "silver_transactions": {
        "valid_quantity": "quantity > 0",
        "valid_product_id": "product_id IS NOT NULL",
    },
}

# Data classification by column name, applied across all tables. Unlisted columns are public.
DEFAULT_CLASSIFICATIONS: Mapping[str, str] = {
    "customer_email": "PII",
    "customer_phone": "PII",
    "yearly_income": "Financial",
    "product_cost": "Financial",
}

DEFAULT_TOPICS: Mapping[str, str] = {
    "orders": "till-orders",
    "inventory": "shelf-levels",
}


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings. Stores only the names of the credential variables, never their values."""

    servers: str
    topics: Mapping[str, str] = field(default_factory=lambda: DEFAULT_TOPICS)
    user_variable: str | None = None
    password_variable: str | None = None
    max_offsets_per_batch: int | None = None


@dataclass(frozen=True)
class Settings:
    """Configuration for one lakehouse environment.

    `location` is the table storage directory and `landing` is the landing directory for incoming files. `folders`
    overrides the `landing` subdirectory of a feed or collection, which defaults to its name.
    `line_breaks` allows multiline CSV fields; large files can be split across tasks only when it is disabled.
    `period`, "day" or "month", is the partition granularity of the live sales and order velocity tables.
    """

    environment: str = "dev"
    location: str | None = None
    landing: str | None = None
    folders: Mapping[str, str] = field(default_factory=dict)
    line_breaks: bool = True
    broker: Broker | None = None
    period: str = "day"
    rules: Mapping[str, Rules] = field(default_factory=lambda: DEFAULT_RULES)
    classifications: Mapping[str, str] = field(
        default_factory=lambda: DEFAULT_CLASSIFICATIONS
    )
    privileged_groups: Sequence[str] = ("admins", "data_compliance")

    def __post_init__(self) -> None:
        if self.period not in ("day", "month"):
            raise ValueError(f"period must be 'day' or 'month', not {self.period!r}")
        if unknown := self.rules.keys() - DEFAULT_RULES.keys():
            raise ValueError(f"rules are given for unknown tables: {sorted(unknown)}")
        if unknown := self.folders.keys() - {
            *CSV_COLUMNS,
            *COLLECTION_FIELDS,
            *PAYLOAD_FIELDS,
        }:
            raise ValueError(f"folders are given for unknown feeds: {sorted(unknown)}")


DEFAULT_SETTINGS = Settings()


def load_settings(path: str | Path, environment: str | None = None) -> Settings:
    """Load settings from a TOML file. `[environments.<name>]` overrides top-level keys, which override the defaults."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    environments = config.pop("environments", {})
    default_environment = config.pop("environment", DEFAULT_SETTINGS.environment)
    environment = environment or default_environment
    if (
        environments
        and environment != default_environment
        and environment not in environments
    ):
        raise ValueError(f"{path} does not describe the environment {environment!r}")
    defaults = {"rules": DEFAULT_RULES, "classifications": DEFAULT_CLASSIFICATIONS}
    values = _merge_config(
        _merge_config(defaults, config), environments.get(environment, {})
    )
    if "broker" in values:
        values["broker"] = Broker(
            **_merge_config({"topics": DEFAULT_TOPICS}, values["broker"])
        )
    return Settings(environment=environment, **values)


def _merge_config(base: Mapping, overrides: Mapping) -> dict:
    merged = dict(base)
    for key, value in overrides.items():
        merged[key] = (
            _merge_config(base.get(key, {}), value)
            if isinstance(value, Mapping)
            else value
        )
    return merged
