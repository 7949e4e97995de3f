"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# The business columns of an order line. Together they form the deduplication key.
ORDER_LINE_SCHEMA: Schema = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "price": "double",
    "customer_id": "bigint",
    "country": "string",
}

# Maps each business column to its header in the retailer's raw exports.
RAW_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "order_lines": {
        **ORDER_LINE_SCHEMA,
        "sheet_name": "string",
        "loaded_at": "timestamp_ntz",
    },
    "extract_files": {
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "rfm_histories": {
        "customer_id": "bigint",
        "frequency": "bigint",
        "recency": "bigint",
        "t": "bigint",
        "monetary_value": "double",
        "test_frequency": "bigint",
    },
    "backtest_scores": {
        "customer_id": "bigint",
        "fold": "string",
        "churned": "int",
        "is_one_time_buyer": "int",
        "days_since_last_purchase": "bigint",
        "p_alive": "double",
        "score_a": "double",
        "score_b": "double",
    },
    "customer_values": {
        "customer_id": "bigint",
        "predicted_purchases_holdout": "double",
        "p_alive": "double",
        "expected_avg_value": "double",
        "clv_12m": "double",
    },
    "risk_scores": {
        "customer_id": "bigint",
        "p_churn": "double",
        "fold": "string",
        "recency_ratio": "double",
        "purchase_rate": "double",
    },
    "parameter_draws": {
        "draw_id": "bigint",
        **dict.fromkeys(("r", "alpha", "a", "b", "p", "q", "v"), "double"),
    },
    "retention_playbook": {
        "clv_tercile": "string",
        "risk_tercile": "string",
        "recommended_action": "string",
    },
}

# Columns required by the baselines and reports. A feature table may contain additional numeric features.
REQUIRED_FEATURES = (
    "customer_id",
    "churned",
    "frequency",
    "recency",
    "t",
    "monetary_value",
    "days_since_last_purchase",
    "is_one_time_buyer",
    "is_new_cohort",
    "p_alive",
)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
