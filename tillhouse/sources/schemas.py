"""Explicit schemas for every source. Nothing is inferred, so bad input cannot change the type of a column."""

from __future__ import annotations

from collections.abc import Mapping

Fields = Mapping[str, str]


def to_ddl(fields: Fields) -> str:
    """Format column names and SQL types as a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {sql_type}" for name, sql_type in fields.items()
    )


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def text_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


CSV_COLUMNS = {
    "transactions": (
        "transaction_date",
        "stock_date",
        "product_id",
        "customer_id",
        "store_id",
        "quantity",
    ),
    "stores": (
        "store_id",
        "region_id",
        "store_name",
        "store_city",
        "store_state",
        "store_phone",
        "store_format",
    ),
    "regions": ("region_id", "sales_district", "sales_region"),
    "calendar": ("calendar_date",),
    "returns": ("return_date", "product_id", "store_id", "quantity"),
}

INGESTION_FIELDS = {"source_file_name": "string", "ingested_at": "timestamp"}

DOCUMENT_FIELDS = {"doc_id": "string", "snapshot_at": "timestamp", "doc_json": "string"}

CUSTOMER_FIELDS = {
    "customer_id": "string",
    "customer_name": "string",
    "customer_email": "string",
    "customer_phone": "string",
    "customer_city": "string",
    "customer_state_province": "string",
    "customer_postal_code": "string",
    "customer_country": "string",
    "marital_status": "string",
    "yearly_income": "string",
    "total_children": "int",
    "education": "string",
}

PRODUCT_FIELDS = {
    "product_id": "string",
    "product_name": "string",
    "product_brand": "string",
    "product_retail_price": "double",
    "product_cost": "double",
}

COLLECTION_FIELDS = {"customers": CUSTOMER_FIELDS, "products": PRODUCT_FIELDS}

ENVELOPE_FIELDS = {
    "msg_key": "binary",
    "msg_value": "binary",
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_timestamp": "timestamp",
    "timestamp_type": "int",
    "ingested_at": "timestamp",
}

ORDER_FIELDS = {
    "order_id": "string",
    "transaction_date": "string",
    "stock_date": "string",
    "product_id": "string",
    "customer_id": "string",
    "store_id": "string",
    "quantity": "int",
    "unit_price": "double",
    "event_timestamp": "timestamp",
}

READING_FIELDS = {
    "event_id": "string",
    "store_id": "string",
    "product_id": "string",
    "stock_level": "int",
    "reorder_threshold": "int",
    "restock_flag": "boolean",
    "event_timestamp": "timestamp",
}

PAYLOAD_FIELDS = {"orders": ORDER_FIELDS, "inventory": READING_FIELDS}

FLOW_EVENT_FIELDS = {
    "event_id": "bigint",
    "event_timestamp": "timestamp",
    "event_type": "string",
    "message": "string",
    "origin": "struct<pipeline_id: string, update_id: string, flow_name: string>",
    "details": "string",
}

AUDIT_FIELDS = {
    "log_timestamp": "timestamp",
    "environment": "string",
    "pipeline_name": "string",
    "step_name": "string",
    "status": "string",
    "records_processed": "bigint",
    "execution_time_seconds": "double",
    "error_message": "string",
    "metadata": "string",
}

USER_REGION_FIELDS = {"user_email": "string", "mapped_region": "string"}
