"""Order statuses, result classes, error types and value tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PENDING = "PENDING"
PROCESSING = "PROCESSING"
SHIPPED = "SHIPPED"
DELIVERED = "DELIVERED"
CANCELLED = "CANCELLED"
INVALID = "INVALID"
DUPLICATE = "DUPLICATE"
NO_INVENTORY_RECORD = "NO_INVENTORY_RECORD"
INSUFFICIENT_STOCK = "INSUFFICIENT_STOCK"
ERROR = "ERROR"

# Result classes of one processed order.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

# Statuses that count as fulfilled in reports, and as failures in the
# fulfilment-rate report (a missing stock record is not counted as failed).
FULFILLED_STATUSES = [SHIPPED, DELIVERED]
REPORT_FAILED_STATUSES = [INVALID, INSUFFICIENT_STOCK, ERROR]
TERMINAL_STATUSES = [DELIVERED, CANCELLED]
# Statuses of stored orders whose ids are already accepted.
ACCEPTED_STATUSES = [PROCESSING, SHIPPED, DELIVERED]

# Error log types and the outcome statuses that produce them.
ERROR_TYPE_BY_STATUS = {
    INVALID: "VALIDATION",
    NO_INVENTORY_RECORD: "STOCK",
    INSUFFICIENT_STOCK: "STOCK",
    ERROR: "SYSTEM",
    DUPLICATE: "DUPLICATE",
}

# Messages attached to refused and failed orders.
MSG_DUPLICATE = "Duplicate order ID"
MSG_NO_INVENTORY = "No inventory record found for product/warehouse combination"
MSG_UNEXPECTED_PREFIX = "Unexpected error: "

# Stock health classes, tested in this order.
OUT_OF_STOCK = "OUT_OF_STOCK"
REORDER_NOW = "REORDER_NOW"
LOW_STOCK = "LOW_STOCK"
HEALTHY = "HEALTHY"

# Run audit statuses.
RUN_SUCCESS = "SUCCESS"
RUN_PARTIAL = "PARTIAL"
RUN_FAILED = "FAILED"


def status_in(col: Column, statuses: list[str]) -> Column:
    """Exact, case-sensitive membership that is false (not null) for null."""
    return F.coalesce(col.isin(statuses), F.lit(False))


def result_of(status: Column) -> Column:
    """SUCCESS for SHIPPED, SKIPPED for DUPLICATE, FAILED for anything else."""
    return (F.when(status == SHIPPED, F.lit(SUCCESS))
            .when(status == DUPLICATE, F.lit(SKIPPED))
            .otherwise(F.lit(FAILED)))


def customer_tier(order_count: Column, lifetime_value: Column) -> Column:
    """Value tier: the first of PLATINUM, GOLD, SILVER, BRONZE that holds."""
    return (F.when((order_count >= 10) & (lifetime_value >= F.lit(100000).cast("decimal(12,2)")), "PLATINUM")
            .when((order_count >= 5) & (lifetime_value >= F.lit(50000).cast("decimal(12,2)")), "GOLD")
            .when(order_count >= 2, "SILVER")
            .otherwise("BRONZE"))


def stock_health(effective: Column, threshold: Column) -> Column:
    """Health class of a stock record; a comparison with null falls through."""
    return (F.when(effective == 0, OUT_OF_STOCK)
            .when(effective <= threshold, REORDER_NOW)
            .when(effective <= threshold * 2, LOW_STOCK)
            .otherwise(HEALTHY))


def run_status(success: Column, failed: Column) -> Column:
    """SUCCESS if nothing failed, FAILED if all that ran failed, else PARTIAL."""
    return (F.when(failed == 0, RUN_SUCCESS)
            .when(success == 0, RUN_FAILED)
            .otherwise(RUN_PARTIAL))
