"""Where the ids of a growing log go on."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderloom.sources.warehouse import Warehouse


def last_id(warehouse: Warehouse, log: str, column: str) -> int:
    """The highest id in a log, or 0 if it is empty.

    The search starts from the last answer, so Parquet's statistics let it skip all older files.
    """
    step = f"last_id/{log}"
    with warehouse.atomic():
        ids, highest = warehouse.stored(log).select(column), None
        if (known := warehouse.position(step)) is not None:
            (highest,) = ids.filter(F.col(column) >= known).agg(F.max(column)).first()
        if highest is None:
            (highest,) = ids.agg(F.zeroifnull(F.max(column))).first()
        warehouse.mark(step, highest)
    return highest
