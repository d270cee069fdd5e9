"""A combined, human-readable log of validation errors in the customer and order line feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import NUMBER_WIDTH, pad_number, concat_message
from orderloom.jobs.customer_feed import change_validation_rules
from orderloom.jobs.line_gate import validate_lines
from orderloom.operators.admission import validate_rows
from orderloom.sources.tables import Tables

_ERROR_MESSAGES = {
    "null_key": "the change names no customer",
    "lname_too_wide": "the last name is too long",
    "fname_too_wide": "the first name is too long",
    "company_too_wide": "the company name is too long",
    "unknown_order": "the order is missing or unknown",
    "no_customer": "the order has no customer",
    "not_permitted": "the customer may not buy this product",
}


def feed_error_log(
    tables: Tables, feeds: Tables, width: int = NUMBER_WIDTH
) -> DataFrame:
    """Return a message for each invalid feed row. Numbers are padded to `width`, not truncated."""
    invalid_changes = validate_rows(
        feeds["customer_changes"], change_validation_rules()
    ).refused
    invalid_lines = validate_lines(feeds["incoming_lines"], tables).dropna(
        subset="reason"
    )
    common_columns = ["seq", "customer_num", "reason"]
    errors = (
        invalid_changes.select(
            F.lit("customer_changes").alias("table_name"), *common_columns
        )
        .distinct()
        .unionByName(
            invalid_lines.select(
                F.lit("incoming_lines").alias("table_name"),
                *common_columns,
                "stock_num",
            ),
            allowMissingColumns=True,
        )
    )
    customer_text = pad_number("customer_num", width)
    type_text = pad_number("stock_num", width)
    message = F.concat_ws(
        " | ",
        concat_message("customer ", customer_text),
        concat_message("type ", type_text),
        "reason",
    )
    return errors.replace(_ERROR_MESSAGES, subset="reason").select(
        "table_name",
        "seq",
        customer_text.alias("customer_text"),
        type_text.alias("type_text"),
        message.alias("message"),
    )
