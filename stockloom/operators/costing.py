"""Inventory costing: FIFO lot tracing, purchase price variance and monthly value roll-forward."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.dates import week_start
from stockloom.functions.sorting import count_at_most
from stockloom.functions.stock import coalesce_false, coalesce_zero
from stockloom.operators.ordered import running_totals
from stockloom.operators.purchasing import receipt_day
from stockloom.operators.repeats import deduplicate_by_id
from stockloom.policy import NEGLIGIBLE_QTY
from stockloom.schemas import PANEL_KEY
from stockloom.sources.scratch import materialize, materialize_as_parquet

_VALUE_MOVEMENT_COLUMNS = (
    "initial_value",
    "received_value",
    "used_value",
    "revaluation",
    "transfer_value",
    "adjustment_value",
)


def _get_received_lots(receipts: DataFrame, *extra_columns: str) -> DataFrame:
    deliveries = receipts.filter(F.col("qty_received") > 0)
    base_columns = ("sku_id", "received_at", "qty_received", "unit_cost")
    return deduplicate_by_id(deliveries, "receipt_id", *base_columns, *extra_columns)


def lot_consumption_trace(panel: DataFrame, receipts: DataFrame) -> DataFrame:
    """Allocate each week's usage to opening stock and then to received lots in FIFO order.

    A week can consume stock received through its Sunday; any excess usage is untraced and is not
    carried forward. Each lot and each week's traced usage maps to an interval of the SKU's
    cumulative supply. The allocated quantity is the overlap between the two intervals.
    """
    lots = materialize(_get_received_lots(receipts, "expiry_date"))
    usage_intervals = materialize(_cumulative_usage_intervals(panel, lots))
    lot_end = F.col("opening") + F.col("running_qty")
    lot_start = F.col("opening") + coalesce_zero("before_qty")

    # Binary search finds the weeks that overlap a lot, so per-lot cost is independent of lot count.
    first_idx, last_idx = (
        count_at_most(F.col("ends"), bound) for bound in (lot_start, lot_end)
    )
    overlap_qty = F.least("end", "lot_end") - F.greatest("start", "lot_start")
    lot_allocations = (
        running_totals(
            lots, ["received_at", "receipt_id"], {"qty": lots.qty_received}, ["sku_id"]
        )
        .join(usage_intervals, "sku_id")
        .withColumns(
            {
                "lot_start": lot_start,
                "lot_end": lot_end,
                "first": first_idx,
                "last": last_idx,
            }
        )
        .select("*", F.inline(F.expr("slice(weeks, first + 1, last - first + 1)")))
        .select(
            *PANEL_KEY,
            F.lit("lot").alias("source"),
            "receipt_id",
            overlap_qty.alias("qty_issued"),
            (overlap_qty * F.col("unit_cost")).alias("issued_value"),
            coalesce_false(F.col("expiry_date") <= F.col("week_start_date")).alias(
                "past_expiry"
            ),
        )
    )
    non_lot_allocations = usage_intervals.select(
        "sku_id", "opening", F.inline("weeks")
    ).selectExpr(
        *PANEL_KEY,
        "stack(2, 'opening', least(end, opening) - start, 'untraced', untraced)"
        " AS (source, qty_issued)",
    )
    allocations = lot_allocations.unionByName(
        non_lot_allocations, allowMissingColumns=True
    )
    return allocations.filter(F.col("qty_issued") > NEGLIGIBLE_QTY)


def _cumulative_usage_intervals(panel: DataFrame, lots: DataFrame) -> DataFrame:
    """Return each SKU's ``opening`` stock, sorted usage intervals (``weeks``) and their ``ends``."""
    lots_by_week = lots.groupBy(
        "sku_id", week_start(lots.received_at).alias("week_start_date")
    )
    movements = panel.select(
        *PANEL_KEY, "qty_used", coalesce_zero("beginning_stock").alias("stock")
    )
    movements = movements.unionByName(
        lots_by_week.agg(F.sum("qty_received").alias("arrived")), True
    )

    sku_window = Window.partitionBy("sku_id")
    history_window = sku_window.orderBy("week_start_date")
    full_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    zero = F.lit(0.0)
    cumulative_supply = F.col("opening") + F.sum(coalesce_zero("arrived")).over(
        history_window
    )
    # Cumulative untraced usage is the running maximum of cumulative usage in excess of supply.
    cumulative_untraced = F.greatest(F.max("deficit").over(history_window), zero)
    usage_interval = F.struct(
        "week_start_date",
        F.lag("end", 1, 0.0).over(history_window).alias("start"),
        "end",
        (F.col("lost") - F.lag("lost", 1, 0.0).over(history_window)).alias("untraced"),
    )
    return (
        movements.withColumn(
            "opening", F.greatest(F.first("stock", True).over(full_window), zero)
        )
        .withColumn("usage", F.sum(F.greatest("qty_used", zero)).over(history_window))
        .withColumn("deficit", F.col("usage") - cumulative_supply)
        .filter(F.col("qty_used") > 0)
        .withColumn("lost", cumulative_untraced)
        .withColumn("end", F.col("usage") - F.col("lost"))
        .withColumn("week", usage_interval)
        .groupBy("sku_id", "opening")
        .agg(F.sort_array(F.collect_list("week")).alias("weeks"))
        .withColumn("ends", F.col("weeks.end"))
    )


def purchase_price_variance(
    receipts: DataFrame, orders: DataFrame, panel: DataFrame
) -> DataFrame:
    """Compare prices paid with standard cost, grouped by the order's supplier and receipt quarter.

    Standard cost is the SKU's latest known cost in the panel as of the receipt date. Receipts
    missing a price or a standard cost are counted as unpriced and excluded from the value totals.
    """
    previous_cost = F.lag("unit_cost").over(
        Window.partitionBy("sku_id").orderBy("week_start_date")
    )
    standard_costs = (
        panel.filter(F.col("unit_cost").isNotNull())
        .withColumn("is_new", ~previous_cost.eqNullSafe(F.col("unit_cost")))
        .filter("is_new")
        .groupBy("sku_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("week_start_date", "unit_cost"))
            ).alias("costs")
        )
        .selectExpr(
            "sku_id", "costs.week_start_date AS since", "costs.unit_cost AS standards"
        )
    )
    # Materialize first: Spark cannot split a skewed SKU's partition if the join stage also
    # computes this aggregate.
    standard_costs = materialize_as_parquet(standard_costs, "standard-costs")
    qty = F.col("qty_received")
    price = F.col("unit_cost")
    standard_cost = F.col("standard")
    variance = qty * (price - standard_cost)

    def sum_if_priced(value: Column, name: str) -> Column:
        return coalesce_zero(F.sum(F.when(variance.isNotNull(), value))).alias(name)

    return (
        _get_received_lots(receipts, "order_id")
        .join(standard_costs, "sku_id", "left")
        .withColumn(
            "standard",
            F.get("standards", count_at_most(F.col("since"), receipt_day()) - 1),
        )
        .join(orders.select("order_id", "supplier_id"), "order_id", "left")
        .groupBy(
            "supplier_id", F.trunc(receipt_day(), "quarter").alias("quarter_start")
        )
        .agg(
            F.count("*").alias("receipt_count"),
            F.count_if(variance.isNull()).alias("unpriced_count"),
            sum_if_priced(qty * price, "paid_value"),
            sum_if_priced(qty * standard_cost, "standard_value"),
            sum_if_priced(variance, "price_variance"),
            sum_if_priced(F.greatest(variance, F.lit(0.0)), "overpaid_value"),
        )
        .withColumn("variance_rate", F.try_divide("price_variance", "standard_value"))
    )


def stock_value_rollforward(panel: DataFrame) -> DataFrame:
    """Roll forward each warehouse's monthly stock value from opening to closing balance.

    A cost change revalues stock on hand, and a warehouse change transfers the SKU's value. Any
    change not explained by receipts and usage is an adjustment, or initial value in a SKU's first
    week. Null warehouse, cost and stock values are forward-filled.
    """
    history_window = Window.partitionBy("sku_id").orderBy("week_start_date")

    def forward_fill(column: str) -> Column:
        return F.last(column, ignorenulls=True).over(history_window)

    state = F.struct(
        forward_fill("warehouse_id").alias("warehouse_id"),
        coalesce_zero(forward_fill("ending_stock")).alias("stock"),
        coalesce_zero(forward_fill("unit_cost")).alias("cost"),
    )
    current, previous = F.col("now"), F.col("before")
    qty_received = coalesce_zero("qty_received")
    qty_used = coalesce_zero("qty_used")
    unexplained_value = (
        current.stock - coalesce_zero(previous.stock) - qty_received + qty_used
    ) * current.cost
    transfer_value = F.when(
        ~current.warehouse_id.eqNullSafe(previous.warehouse_id),
        previous.stock * previous.cost,
    )

    def build_entry(warehouse: Column, **values: Column) -> Column:
        amounts = (
            coalesce_zero(values.get(name, F.lit(0.0))).alias(name)
            for name in _VALUE_MOVEMENT_COLUMNS
        )
        return F.struct(warehouse.alias("warehouse_id"), *amounts)

    current_entry = build_entry(
        current.warehouse_id,
        initial_value=F.when(previous.isNull(), unexplained_value),
        received_value=qty_received * current.cost,
        used_value=qty_used * current.cost,
        revaluation=previous.stock * (current.cost - previous.cost),
        transfer_value=transfer_value,
        adjustment_value=F.when(previous.isNotNull(), unexplained_value),
    )
    transfer_out_entry = build_entry(
        previous.warehouse_id, transfer_value=-transfer_value
    )
    entries = F.slice(
        F.array(current_entry, transfer_out_entry),
        1,
        1 + transfer_value.isNotNull().cast("int"),
    )

    warehouse_window = Window.partitionBy("warehouse_id").orderBy("month_start")
    net_change = sum(
        F.col(name) * (-1 if name == "used_value" else 1)
        for name in _VALUE_MOVEMENT_COLUMNS
    )
    return (
        panel.withColumn("now", state)
        .withColumn("before", F.lag("now").over(history_window))
        .select(
            F.trunc("week_start_date", "month").alias("month_start"), F.inline(entries)
        )
        .groupBy("warehouse_id", "month_start")
        .agg(*(F.sum(name).alias(name) for name in _VALUE_MOVEMENT_COLUMNS))
        .withColumn("closing_value", F.sum(net_change).over(warehouse_window))
        .withColumn(
            "opening_value", F.lag("closing_value", 1, 0.0).over(warehouse_window)
        )
        .select(
            "warehouse_id",
            "month_start",
            "opening_value",
            *_VALUE_MOVEMENT_COLUMNS,
            "closing_value",
        )
    )
