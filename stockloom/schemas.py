"""Schemas of the input tables and of the published marts."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas``, then ``columns``; a duplicate name overrides the type in place."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The panel holds at most one snapshot per key. A SKU's row count is therefore bounded by the
# number of weeks, so per-SKU windows and arrays are safe regardless of the number of SKUs.
PANEL_KEY = ("sku_id", "week_start_date")

PANEL = build_schema(
    week_start_date=DATE,
    sku_id=STRING,
    sku_name=STRING,
    category=STRING,
    warehouse_id=STRING,
    supplier_id=LONG,
    beginning_stock=DOUBLE,
    qty_received=DOUBLE,
    qty_used=DOUBLE,
    ending_stock=DOUBLE,
    unit_cost=DOUBLE,
    lead_time_days=DOUBLE,
    min_order_qty=LONG,
    expiry_date=STRING,
)

INPUT_TABLES = {
    "inventory_weekly": PANEL,
    "inventory_csv_lines": build_schema(
        line_id=LONG, file_name=STRING, line_text=STRING
    ),
    "snapshot_updates": build_schema(
        build_schema(
            update_id=LONG,
            changed_at=TIMESTAMP,
            received_at=TIMESTAMP,
            is_delete=BOOLEAN,
        ),
        PANEL,
    ),
    "stock_movements": build_schema(
        movement_id=LONG,
        sku_id=STRING,
        warehouse_id=STRING,
        moved_at=TIMESTAMP,
        recorded_at=TIMESTAMP,
        qty_received=DOUBLE,
        qty_used=DOUBLE,
        note=STRING,
    ),
    "purchase_orders": build_schema(
        order_id=LONG,
        sku_id=STRING,
        supplier_id=LONG,
        order_date=DATE,
        order_qty=DOUBLE,
        lead_time_days=DOUBLE,
    ),
    "goods_receipts": build_schema(
        receipt_id=LONG,
        order_id=LONG,
        sku_id=STRING,
        received_at=TIMESTAMP,
        qty_received=DOUBLE,
        unit_cost=DOUBLE,
        expiry_date=DATE,
    ),
    "planned_flows": build_schema(
        plan_line_id=LONG,
        sku_id=STRING,
        week_start_date=DATE,
        qty_received=DOUBLE,
        demand=DOUBLE,
    ),
    "sku_master": build_schema(
        sku_id=STRING,
        category=STRING,
        supplier_id=LONG,
        base_demand=DOUBLE,
        min_order_qty=LONG,
    ),
    "sku_watchlist": build_schema(sku_id=STRING, desk=STRING, added_on=DATE),
    "supplier_terms": build_schema(
        supplier_id=LONG,
        supplier_name=STRING,
        lead_time_avg_days=DOUBLE,
        lead_time_std_days=DOUBLE,
    ),
    "category_terms": build_schema(
        category=STRING, shelf_life_days=INT, order_cost=DOUBLE, holding_rate=DOUBLE
    ),
}

STAGED_PANEL = build_schema(
    PANEL, expiry_date=DATE, stock_value=DOUBLE, is_stockout=INT
)

SKU_AGGREGATES = build_schema(
    sku_id=STRING,
    sku_name=STRING,
    category=STRING,
    warehouse_id=STRING,
    supplier_id=LONG,
    unit_cost=DOUBLE,
    avg_weekly_demand=DOUBLE,
    demand_std=DOUBLE,
    lead_time_avg_days=DOUBLE,
    lead_time_std_days=DOUBLE,
    total_qty_used=DOUBLE,
    total_value_used=DOUBLE,
    weeks_stockout_count=LONG,
    weeks_recorded=LONG,
    avg_stock_level=DOUBLE,
)

# Summary inputs computed from a single SKU's snapshots; the rest depend on other SKUs.
SKU_OWN_FIGURES = build_schema(SKU_AGGREGATES, last_week=DATE, last_stock=DOUBLE)

SKU_SUMMARY = build_schema(
    SKU_AGGREGATES,
    current_stock=DOUBLE,
    lead_time_weeks=DOUBLE,
    safety_stock=DOUBLE,
    reorder_point=DOUBLE,
    eoq=DOUBLE,
    turnover_ratio=DOUBLE,
    days_of_stock_remaining=DOUBLE,
)

SKU_SUMMARY_FINAL = build_schema(
    SKU_SUMMARY,
    abc_class=STRING,
    cum_pct_value=DOUBLE,
    is_slow_mover=BOOLEAN,
    stock_status=STRING,
)

SUPPLIER_PERFORMANCE = build_schema(
    supplier_id=LONG,
    sku_count=LONG,
    avg_lead_time_days=DOUBLE,
    lead_time_std_days=DOUBLE,
    max_lead_time_days=DOUBLE,
)

EXPIRY_RISK = build_schema(
    sku_id=STRING,
    sku_name=STRING,
    category=STRING,
    warehouse_id=STRING,
    current_stock=DOUBLE,
    expiry_date=DATE,
    days_to_expiry=LONG,
    potential_loss_value=DOUBLE,
    expiry_bucket=STRING,
)

WEEKLY_TREND = build_schema(
    week_start_date=DATE,
    total_qty_used=DOUBLE,
    total_qty_received=DOUBLE,
    total_stock_value=DOUBLE,
    stockout_sku_count=LONG,
    active_sku_count=LONG,
)
