"""Generate command-line options from a library function's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from orderloom.sources.tables import Tables
from orderloom.sources.warehouse import Warehouse

# Keyed by parameter name, since a name has the same meaning in every function that uses it.
OPTION_HELP = {
    # Runs
    "run_id": "name of this run; under the same name it resumes, or does nothing once finished",
    "every": "interval of a stream that keeps running, such as '1 minute'; default: catch up once",
    "at": "time to put on new history entries; default: now",
    "user": "user to put on new history entries; default: the one that Spark runs as",
    "names": "tables to work on",
    "last_id": "highest id that is already in use",
    "width": "characters to which numbers are padded",
    # Customers
    "first_customer": "lowest customer number to include",
    "last_customer": "highest customer number to include",
    "range_size": "how many consecutive customer numbers succeed or fail together",
    "home_state": "state whose customers form the home segment, in upper case",
    "spend_above": "spend that a customer must exceed for the high segment",
    "checked": "columns whose declared widths are enforced",
    "zip_prefix": "how the zip codes of the area begin",
    "min_orders": "fewest orders with lines that a customer must have",
    # Prices
    "rate": "price rise as a fraction, so 0.035 for 3.5 percent",
    "first_maker": "lowest maker code to include, in upper case",
    "last_maker": "highest maker code to include, in upper case",
    "times": "how many repricings follow each other",
    "moment": "a time without zone, such as 2024-01-01T00:00",
    # Permission checks
    "unknown_orders_pass": "do not object to lines whose order is missing or unknown",
    "per_order": "let an offending line refuse only its order, not its whole batch",
    # Products and makers
    "makers": "codes of the makers whose types form the range, in upper case",
    "min_products": "fewest products that a maker must list to be ranked",
    "units_above": "units that a product must exceed to be shown",
    "a_share": "share of all revenue that class A covers",
    "b_share": "share of all revenue that classes A and B cover",
    "min_share": "smallest share of the whole that is reported, as a fraction",
    "max_types": "most product types in a bundle",
    "max_picks": "most makers to pick",
    # Estimates and models
    "tolerance": "largest error of an estimate, as a fraction of all lines",
    "percents": "quantiles to estimate, from 0 to 100",
    "clusters": "how many segments to learn",
    "seed": "seed for the random start",
    "horizon_days": "days within which another order counts",
    "ahead": "predict the time after the data ends, in place of a held-out part of it",
    "before": "learn only from orders before this date; default: all dated orders",
    "suggestions": "how many types to offer each customer",
}


def add_options(command: argparse.ArgumentParser, function: Callable) -> list[str]:
    """Add an option for each non-table parameter of `function` and return the parameter names."""
    hints, names = get_type_hints(function), []
    for name, parameter in inspect.signature(function).parameters.items():
        hint = hints[name]
        if isinstance(hint, UnionType):
            (hint,) = set(get_args(hint)) - {NoneType}
        if hint in (Tables, Warehouse, DataFrame):
            continue
        help_text = OPTION_HELP[name]
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        else:
            option_kwargs = {"default": parameter.default}
            if parameter.default is not None and hint is not bool:
                help_text += "; default: %(default)s"
        flag = "--" + name.replace("_", "-")
        command.add_argument(
            flag, help=help_text, **option_kwargs, **_argparse_kwargs(hint)
        )
        names.append(name)
    return names


def _argparse_kwargs(hint: type) -> dict:
    if hint is bool:
        return {"action": "store_true"}
    if get_origin(hint) is Sequence:
        return {"nargs": "*", "type": get_args(hint)[0]}
    parsers = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        Decimal: _parse_decimal,
    }
    return {"type": parsers.get(hint, hint)}


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a number: {text}") from None
