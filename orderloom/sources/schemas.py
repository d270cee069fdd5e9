"""Schemas, keys and constraints for the tables that the library reads and writes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from orderloom.functions.money import AMOUNT_TYPE, CATALOG_PRICE_TYPE, LINE_PRICE_TYPE

# `stock_num` identifies a product type, so the product key also needs the manufacturer.
PRODUCT_KEY = ["stock_num", "manu_code"]
PERMISSION_KEY = ["customer_num", "manu_code", "stock_num"]

# Columns whose values are compared ignoring case and trailing spaces.
CODE_COLUMNS = ("manu_code", "state")

SMALLINT_RANGE = (-32768, 32767)


@dataclass(frozen=True)
class Schema:
    """A table's column types, primary key and value constraints."""

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


_PRODUCT_KEY_COLUMNS = {"stock_num": "bigint", "manu_code": "string"}
_PERMISSION_COLUMNS = {
    "customer_num": "bigint",
    "manu_code": "string",
    "stock_num": "bigint",
}
_FEED_METADATA_COLUMNS = {"seq": "bigint", "batch_id": "bigint"}
_MAKER_COLUMNS = {"manu_code": "string", "manu_name": "string", "lead_time": "int"}
_CUSTOMER_COLUMNS = {
    "customer_num": "bigint",
    "fname": "string",
    "lname": "string",
    "company": "string",
    "address1": "string",
    "address2": "string",
    "city": "string",
    "state": "string",
    "zipcode": "string",
    "phone": "string",
}
_CUSTOMER_CHANGE_COLUMNS = {
    "customer_num": "bigint",
    "lname": "string",
    "fname": "string",
    "company": "string",
}
_CUSTOMER_STATS_COLUMNS = {
    "customer_num": "bigint",
    "order_count": "bigint",
    "last_order_date": "date",
    "distinct_types": "bigint",
}
_ORDER_LINE_COLUMNS = {
    "order_num": "bigint",
    "item_num": "int",
    **_PRODUCT_KEY_COLUMNS,
    "quantity": "int",
    "unit_price": LINE_PRICE_TYPE,
}
_PRICED_PRODUCT_COLUMNS = {
    **_PRODUCT_KEY_COLUMNS,
    "unit_price": CATALOG_PRICE_TYPE,
    "unit_code": "int",
}
_PRICE_CHANGE_COLUMNS = {
    **_PRODUCT_KEY_COLUMNS,
    "changed_at": "timestamp_ntz",
    "changed_by": "string",
    "old_price": CATALOG_PRICE_TYPE,
    "new_price": CATALOG_PRICE_TYPE,
}
_PRICE_HISTORY_COLUMNS = {
    "history_id": "bigint",
    **_PRICE_CHANGE_COLUMNS,
    "status": "string",
}
_CATALOG_COLUMNS = {
    "stock_num": "bigint",
    "description": "string",
    "manu_code": "string",
    "manu_name": "string",
    "unit_price": CATALOG_PRICE_TYPE,
}
_INCOMING_LINE_COLUMNS = {
    **_FEED_METADATA_COLUMNS,
    "entered_at": "timestamp_ntz",
    **_ORDER_LINE_COLUMNS,
}

BASE_TABLES = {
    "customers": Schema(
        {**_CUSTOMER_COLUMNS, "status": "string"},
        key=("customer_num",),
        widths={
            "fname": 15,
            "lname": 15,
            "company": 20,
            "address1": 20,
            "address2": 20,
            "city": 15,
            "state": 2,
            "zipcode": 5,
            "phone": 18,
        },
        allowed={"status": ("P",)},
    ),
    "sales_orders": Schema(
        {"order_num": "bigint", "customer_num": "bigint", "order_date": "date"},
        key=("order_num",),
    ),
    "order_lines": Schema(_ORDER_LINE_COLUMNS),
    "products": Schema(
        {**_PRICED_PRODUCT_COLUMNS, "status": "string"},
        key=tuple(PRODUCT_KEY),
        allowed={"status": ("A",)},
    ),
    "product_types": Schema(
        {"stock_num": "bigint", "description": "string"}, key=("stock_num",)
    ),
    "manufacturers": Schema(_MAKER_COLUMNS, key=("manu_code",)),
}

FEEDS = {
    "customer_changes": Schema(
        {"seq": "bigint", **_CUSTOMER_CHANGE_COLUMNS},
        widths={"lname": 15, "fname": 15, "company": 20},
    ),
    "product_updates": Schema(
        {
            "statement_id": "bigint",
            "side": "string",
            **_PRICED_PRODUCT_COLUMNS,
            "updated_at": "timestamp_ntz",
            "updated_by": "string",
        }
    ),
    "catalog_inserts": Schema(
        {**_FEED_METADATA_COLUMNS, **_CATALOG_COLUMNS},
        widths={"description": 15, "manu_code": 3, "manu_name": 15},
    ),
    "incoming_lines": Schema(
        _INCOMING_LINE_COLUMNS,
        widths={"manu_code": 3},
        ranges={"item_num": SMALLINT_RANGE, "quantity": SMALLINT_RANGE},
    ),
}

# Feeds in which each batch is accepted or rejected as a whole.
BATCH_FEEDS = ("catalog_inserts", "incoming_lines")

# Required inputs: reading a missing table raises an error.
INPUT_TABLES = {
    **BASE_TABLES,
    **FEEDS,
    "purchase_permissions": Schema(_PERMISSION_COLUMNS),
    "price_history": Schema(
        _PRICE_HISTORY_COLUMNS, key=("history_id",), allowed={"status": ("A", "I")}
    ),
    "permission_grants": Schema(
        {"seq": "bigint", "granted_at": "timestamp_ntz", **_PERMISSION_COLUMNS}
    ),
    "catalog_snapshots": Schema(
        {"taken_at": "timestamp_ntz", **_PRICED_PRODUCT_COLUMNS, "status": "string"}
    ),
    "history_deletes": Schema({"history_id": "bigint"}),
}

# Tables that jobs maintain across runs: a missing table is read as empty.
DERIVED_TABLES = {
    # Statistics, segments and the customer feed
    "customer_stats": Schema(_CUSTOMER_STATS_COLUMNS, key=("customer_num",)),
    "customers_home": Schema(_CUSTOMER_COLUMNS),
    "customers_high": Schema(_CUSTOMER_COLUMNS),
    "customers_low": Schema(_CUSTOMER_COLUMNS),
    "segment_violations": Schema(
        {"customer_num": "bigint", "reason": "string", "message": "string"}
    ),
    "customer_audit": Schema(
        {
            "audit_id": "bigint",
            "seq": "bigint",
            "operation": "string",
            **_CUSTOMER_CHANGE_COLUMNS,
        },
        allowed={"operation": ("I", "M")},
    ),
    "customer_change_rejects": Schema(
        {"seq": "bigint", **_CUSTOMER_CHANGE_COLUMNS, "reason": "string"}
    ),
    "customer_merges": Schema(
        {"customer_num": "bigint", "survivor_num": "bigint", "moved_orders": "bigint"}
    ),
    # Repricing
    "repriced_products": Schema(
        {"run": "string", **_PRICED_PRODUCT_COLUMNS, "tier": "string"}
    ),
    "price_list_high": Schema(_PRICED_PRODUCT_COLUMNS, key=tuple(PRODUCT_KEY)),
    "price_list_low": Schema(_PRICED_PRODUCT_COLUMNS, key=tuple(PRODUCT_KEY)),
    "reprice_rejects": Schema(
        {
            **_PRODUCT_KEY_COLUMNS,
            "tier": "string",
            "unit_price": CATALOG_PRICE_TYPE,
            "attempted_price": LINE_PRICE_TYPE,
            "overflowed": "boolean",
        }
    ),
    # Product feed
    "statement_price_changes": Schema(
        {"statement_id": "bigint", **_PRICE_HISTORY_COLUMNS}
    ),
    "image_pairs": Schema(
        {
            "statement_id": "bigint",
            **_PRICE_CHANGE_COLUMNS,
            "has_before": "boolean",
            "has_after": "boolean",
        }
    ),
    "latest_product_images": Schema(
        {
            **_PRICED_PRODUCT_COLUMNS,
            "status": "string",
            "statement_id": "bigint",
            "listed": "boolean",
        },
        key=tuple(PRODUCT_KEY),
    ),
    "snapshot_verdicts": Schema(
        {
            "taken_at": "timestamp_ntz",
            "row_count": "bigint",
            "bad_keys": "bigint",
            "outcome": "string",
        }
    ),
    # Catalog feed
    "catalog_batches": Schema(
        {
            "batch_id": "bigint",
            "row_count": "bigint",
            "accepted": "boolean",
            "new_makers": "bigint",
        }
    ),
    "admitted_catalog_rows": Schema({**_FEED_METADATA_COLUMNS, **_CATALOG_COLUMNS}),
    "created_makers": Schema({**_FEED_METADATA_COLUMNS, **_MAKER_COLUMNS}),
    "catalog_violations": Schema(
        {**_FEED_METADATA_COLUMNS, **_PRODUCT_KEY_COLUMNS, "reason": "string"}
    ),
    "quarantined_catalog_rows": Schema(
        {**_FEED_METADATA_COLUMNS, **_CATALOG_COLUMNS, "reason": "string"}
    ),
    # Purchase permission checks
    "line_batches": Schema(
        {
            "batch_id": "bigint",
            "line_count": "bigint",
            "violation_count": "bigint",
            "accepted": "boolean",
        }
    ),
    "line_violations": Schema(
        {
            **_FEED_METADATA_COLUMNS,
            "order_num": "bigint",
            **_PRODUCT_KEY_COLUMNS,
            "customer_num": "bigint",
            "reason": "string",
            "message": "string",
        }
    ),
    "admitted_lines": Schema({**_FEED_METADATA_COLUMNS, **_ORDER_LINE_COLUMNS}),
    "quarantined_lines": Schema(
        {
            **_INCOMING_LINE_COLUMNS,
            "customer_num": "bigint",
            "outcome": "string",
            "reason": "string",
        }
    ),
    # Running totals
    "product_ranking": Schema(
        {
            **_PRODUCT_KEY_COLUMNS,
            "description": "string",
            "manu_name": "string",
            "revenue": AMOUNT_TYPE,
            "units": "bigint",
        },
        key=tuple(PRODUCT_KEY),
    ),
    "totals_by_source": Schema(
        {
            "source_table": "string",
            "product_type": "bigint",
            "maker": "string",
            "revenue": AMOUNT_TYPE,
            "units": "bigint",
        }
    ),
    "daily_intake": Schema(
        {
            "entry_date": "date",
            "manu_code": "string",
            "line_count": "bigint",
            "violation_count": "bigint",
            "offered_value": AMOUNT_TYPE,
        },
        key=("entry_date", "manu_code"),
    ),
    # State and output tables for the customer purchase streams
    "arrived_orders": Schema(
        {"order_num": "bigint", "customer_num": "bigint", "order_date": "date"}
    ),
    "arrived_stats": Schema(_CUSTOMER_STATS_COLUMNS, key=("customer_num",)),
    "waiting_lines": Schema({"order_num": "bigint", "stock_num": "bigint"}),
    "customer_types": Schema({"customer_num": "bigint", "stock_num": "bigint"}),
    "range_progress": Schema({"customer_num": "bigint", "stock_num": "bigint"}),
    "range_announcements": Schema(
        {"customer_num": "bigint", "lname": "string", "range_size": "bigint"}
    ),
}

SCHEMAS = {**INPUT_TABLES, **DERIVED_TABLES}


class UnknownTable(LookupError):
    """No table of this name is declared or has been written."""


def get_column_types(name: str) -> dict[str, str]:
    """Return the declared column types of a table."""
    if name not in SCHEMAS:
        raise UnknownTable(name)
    return dict(SCHEMAS[name].columns)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
