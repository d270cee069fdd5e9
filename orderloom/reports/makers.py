"""Reports that compare manufacturers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.facts import get_sales_with_state, product_totals
from orderloom.operators.top import top_groups
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables

_PICKS_SCHEMA = pa.schema(
    {
        "pick_num": pa.int32(),
        "manu_code": pa.string(),
        "added_lines": pa.int64(),
        "covered_lines": pa.int64(),
    }
)


def extreme_maker_sales(
    tables: Tables, units_above: int = 2, totals: DataFrame | None = None
) -> DataFrame:
    """Return units per product for the manufacturers with the most and the fewest units sold.

    Every `manu_code` in the order lines is ranked, so a null or unknown code can be selected and
    then yields no rows. `units_above` filters out low-volume products but does not affect which
    manufacturers are selected. Pass materialized product `totals` to avoid scanning the lines.
    """
    if totals is None:
        totals = materialize(product_totals(tables["order_lines"]).drop("revenue"))
    best = top_groups(totals, "manu_code", F.sum("units"))
    worst = top_groups(totals, "manu_code", F.sum("units"), lowest=True)
    manufacturers = tables["manufacturers"].join(
        best.union(worst), "manu_code", "left_semi"
    )
    return (
        totals.filter(F.col("units") > units_above)
        .join(manufacturers, "manu_code")
        .join(tables["product_types"], "stock_num")
        .select("manu_code", "manu_name", "stock_num", "description", "units")
        .orderBy(F.desc("manu_code"), F.desc("units"), "stock_num")
    )


def extreme_makers_by_state(tables: Tables) -> DataFrame:
    """Return the manufacturers with the most and the fewest units sold per state and year.

    Ties are broken by the lowest `manu_code`.
    """
    totals = (
        get_sales_with_state(tables)
        .dropna(subset=["manu_code", "quantity", "order_date", "state"])
        .groupBy("state", F.year("order_date").alias("order_year"), "manu_code")
        .agg(F.sum("quantity").alias("units"))
    )
    units = F.col("units")
    return totals.groupBy("state", "order_year").agg(
        F.min_by("manu_code", F.struct(-units, "manu_code")).alias("best_maker"),
        F.max(units).alias("best_units"),
        F.min_by("manu_code", F.struct(units, "manu_code")).alias("worst_maker"),
        F.min(units).alias("worst_units"),
        F.count("*").alias("maker_count"),
    )


def makers_covering_demand(tables: Tables, max_picks: int = 10) -> DataFrame:
    """Select manufacturers by greedy maximum coverage of order lines.

    Each iteration picks the manufacturer that covers the most remaining lines. A line is covered
    once a selected manufacturer lists its product type, regardless of who sold it. The lines are
    scanned once; iterations read only the demand aggregated by each type's set of manufacturers.
    """
    demand = tables["order_lines"].groupBy("stock_num").agg(F.count("*").alias("lines"))
    # Each set is bounded by the number of manufacturers, which does not grow with data volume.
    manufacturer_sets = (
        tables["products"]
        .groupBy("stock_num")
        .agg(F.sort_array(F.collect_set("manu_code")).alias("makers"))
    )
    uncovered = materialize(
        manufacturer_sets.join(demand, "stock_num")
        .groupBy("makers")
        .agg(F.sum("lines").alias("lines"))
    )

    picks, covered_lines = [], 0
    for pick_num in range(1, max_picks + 1):
        gains = uncovered.select(F.explode("makers").alias("manu_code"), "lines")
        best = top_groups(gains, "manu_code", F.sum("lines")).first()
        if best is None:
            break
        covered_lines += best.measure
        picks.append(
            dict(
                zip(
                    _PICKS_SCHEMA.names,
                    (pick_num, best.manu_code, best.measure, covered_lines),
                )
            )
        )
        uncovered = uncovered.filter(~F.array_contains("makers", best.manu_code))
    return uncovered.sparkSession.createDataFrame(
        pa.Table.from_pylist(picks, _PICKS_SCHEMA)
    )
