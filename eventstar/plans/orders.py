"""The generic dimension and fact builders applied to orders: a second, unrelated star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.operators.dimensions import Dimension, build_dimension
from eventstar.operators.lookups import Lookup, lookup
from eventstar.sources.warehouse import Warehouse

DIM_ORDER_STATUS = Dimension(
    name="dim_order_status",
    key="status_id",
    columns=("o_orderstatus",),
    sources=({"o_orderstatus": "o_orderstatus"},),
    types={"o_orderstatus": "string"},
    default={"o_orderstatus": ""},
)

DIM_ORDER_PRIORITY = Dimension(
    name="dim_order_priority",
    key="priority_id",
    columns=("o_orderpriority",),
    sources=({"o_orderpriority": "o_orderpriority"},),
    types={"o_orderpriority": "string"},
    default={"o_orderpriority": ""},
)

ORDER_FACT = "fact_orders"


def orders_star(orders: DataFrame, wh: Warehouse, mode: str = "error") -> DataFrame:
    """Write the status and priority dimensions and the order fact; return the fact."""
    wh.create_namespaces()
    status = wh.save(build_dimension(orders, DIM_ORDER_STATUS), wh.dw(DIM_ORDER_STATUS.name), mode)
    priority = wh.save(build_dimension(orders, DIM_ORDER_PRIORITY), wh.dw(DIM_ORDER_PRIORITY.name), mode)
    base = orders.select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate", "o_orderstatus", "o_orderpriority")
    fact = lookup(base, status, Lookup("status_id", {"o_orderstatus": "o_orderstatus"}, "status_id"))
    fact = lookup(fact, priority, Lookup("priority_id", {"o_orderpriority": "o_orderpriority"}, "priority_id"))
    fact = fact.select(
        "o_orderkey", "o_custkey", "o_totalprice", F.col("o_orderdate").cast("timestamp_ntz").alias("o_orderdate"),
        "status_id", "priority_id",
    )
    return wh.save(fact, wh.dw(ORDER_FACT), mode)
