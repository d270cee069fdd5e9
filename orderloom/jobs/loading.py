"""Load and compact tables, and assign surrogate keys to order lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from orderloom.operators.windows import assign_ids
from orderloom.sources.schemas import BASE_TABLES
from orderloom.sources.tables import Tables, normalize_codes
from orderloom.sources.warehouse import Warehouse


def load_base_tables(warehouse: Warehouse) -> None:
    """Load the six base tables from the source directory, unchanged except for code normalization.

    All schemas are validated before anything is written. Reloading overwrites the tables.
    """
    import_tables(warehouse, feeds=warehouse)


def import_tables(
    warehouse: Warehouse, feeds: Tables, names: Sequence[str] = tuple(BASE_TABLES)
) -> None:
    """Overwrite tables with data from another directory, such as a database's CSV export.

    If any table cannot be read with its declared schema, none is overwritten.
    """
    normalized = {name: normalize_codes(feeds.verified(name)) for name in names}
    warehouse.together(
        *(partial(warehouse.replace, name, df) for name, df in normalized.items())
    )


def compact_tables(warehouse: Warehouse, names: Sequence[str]) -> None:
    """Compact tables fragmented across directories by small appends, without changing any rows."""
    warehouse.together(*(partial(warehouse.compact, name) for name in names))


def number_order_lines(warehouse: Warehouse, last_id: int = 0) -> None:
    """Write the order lines to `numbered_order_lines`, with gapless IDs starting at `last_id + 1`.

    IDs are assigned by sorting on all columns, so they do not depend on the physical layout.
    Duplicate lines get consecutive IDs.
    """
    with warehouse.atomic():
        lines = warehouse.stored("order_lines")
        # Break ties on the file row index so that a large group of duplicates can span several tasks.
        indexed = lines.withColumn(
            "copy", lines.metadataColumn("_metadata")["row_index"]
        )
        numbered = assign_ids(indexed, indexed.columns, "line_id", last_id)
        warehouse.replace("numbered_order_lines", numbered.drop("copy"))
