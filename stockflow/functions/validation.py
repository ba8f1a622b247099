"""Column expressions for order validation and table rules.

All of these are built-in expressions, so they stay inside whole-stage
codegen and apply to any DataFrame with the order columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.schemas import ORDERS_TABLE_LENGTHS

# "Blank" follows Java's String.isBlank: empty, or made only of characters
# for which Character.isWhitespace holds.  Tab and U+2003 are whitespace; the
# no-break spaces U+00A0, U+2007 and U+202F are not.  Java regex offers that
# class directly as \p{javaWhitespace}.
_NON_WHITESPACE = r"\P{javaWhitespace}"

# Validation messages, in the order the rules are checked.
MSG_MISSING_ORDER_ID = "Missing orderId"
MSG_MISSING_CUSTOMER_ID = "Missing customerId"
MSG_MISSING_PRODUCT_ID = "Missing productId"
MSG_BAD_QUANTITY_PREFIX = "Quantity must be > 0 (got: "
MSG_BAD_UNIT_PRICE = "Unit price must be > 0"
MSG_MISSING_WAREHOUSE_ID = "Missing warehouseId"

# Names of the six validation rules, in order, as used by the quality report.
RULE_NAMES = [
    "missing_order_id",
    "missing_customer_id",
    "missing_product_id",
    "bad_quantity",
    "bad_unit_price",
    "missing_warehouse_id",
]


def is_blank(col: Column) -> Column:
    """True when ``col`` is null or consists only of whitespace; never null.

    Nearly every id starts with a printable ASCII character (code 33-126),
    which a comparison of bytes settles without the regular expression; only the rest
    are matched against the Unicode whitespace class.
    """
    return (F.when(col.isNull(), F.lit(True))
            .when((col >= "!") & (col < "\x7f"), F.lit(False))
            .otherwise(~col.rlike(_NON_WHITESPACE)))


def bad_quantity(quantity: Column) -> Column:
    return quantity.isNull() | (quantity <= 0)


def bad_unit_price(unit_price: Column) -> Column:
    return unit_price.isNull() | (unit_price <= 0)


def rule_flags() -> list[tuple[str, Column]]:
    """The six validation rules as (name, broken?) pairs, in check order."""
    return [
        ("missing_order_id", is_blank(F.col("order_id"))),
        ("missing_customer_id", is_blank(F.col("customer_id"))),
        ("missing_product_id", is_blank(F.col("product_id"))),
        ("bad_quantity", bad_quantity(F.col("quantity"))),
        ("bad_unit_price", bad_unit_price(F.col("unit_price"))),
        ("missing_warehouse_id", is_blank(F.col("warehouse_id"))),
    ]


def validation_messages() -> Column:
    """Every broken rule's message, in rule order; empty for a valid order."""
    quantity_text = F.coalesce(F.col("quantity").cast("string"), F.lit("null"))
    messages = [
        F.lit(MSG_MISSING_ORDER_ID),
        F.lit(MSG_MISSING_CUSTOMER_ID),
        F.lit(MSG_MISSING_PRODUCT_ID),
        F.concat(F.lit(MSG_BAD_QUANTITY_PREFIX), quantity_text, F.lit(")")),
        F.lit(MSG_BAD_UNIT_PRICE),
        F.lit(MSG_MISSING_WAREHOUSE_ID),
    ]
    checks = [F.when(broken, msg) for (_, broken), msg in zip(rule_flags(), messages)]
    return F.array_compact(F.array(*checks))


def is_valid_five_rules() -> Column:
    """The five-rule validity test that does not look at the warehouse."""
    ok = None
    for name, broken in rule_flags():
        if name == "missing_warehouse_id":
            continue
        ok = ~broken if ok is None else ok & ~broken
    return ok


def is_valid_all_rules() -> Column:
    """True when no validation rule is broken."""
    broken_any = None
    for _, broken in rule_flags():
        broken_any = broken if broken_any is None else broken_any | broken
    return ~broken_any


# Column rules of the stored orders table, in report order: required columns,
# positive amounts, then string lengths.
ROW_RULE_REQUIRED = ["order_id", "customer_id", "product_id", "warehouse_id",
                     "quantity", "unit_price"]


def row_rule_checks() -> list[tuple[str, Column]]:
    """(violation name, broken?) pairs for the orders table's column rules.

    Blank strings are allowed by the table; lengths count characters.
    """
    checks = [(f"{c}_null", F.col(c).isNull()) for c in ROW_RULE_REQUIRED]
    checks.append(("quantity_not_positive", F.coalesce(F.col("quantity") <= 0, F.lit(False))))
    checks.append(("unit_price_not_positive", F.coalesce(F.col("unit_price") <= 0, F.lit(False))))
    for column, limit in ORDERS_TABLE_LENGTHS.items():
        checks.append((f"{column}_too_long",
                       F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False))))
    return checks


def row_violations() -> Column:
    """Names of the broken orders-table rules, in fixed order."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in row_rule_checks()]))


# The same rules in DuckDB SQL, for the SQL statements that state what the
# order checks return.  RE2 has no Java whitespace class, so the characters
# for which Character.isWhitespace holds are listed.
SQL_JAVA_WHITESPACE = r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"


def sql_blank(column: str) -> str:
    return f"({column} IS NULL OR NOT regexp_matches({column}, '[^{SQL_JAVA_WHITESPACE}]'))"


def sql_valid(prefix: str = "") -> str:
    p = prefix
    return (f"NOT ({sql_blank(p + 'order_id')} OR {sql_blank(p + 'customer_id')} OR {sql_blank(p + 'product_id')}"
            f" OR {p}quantity IS NULL OR {p}quantity <= 0 OR {p}unit_price IS NULL OR {p}unit_price <= 0"
            f" OR {sql_blank(p + 'warehouse_id')})")


def sql_messages() -> str:
    return f"""list_filter([
      CASE WHEN {sql_blank('order_id')} THEN 'Missing orderId' END,
      CASE WHEN {sql_blank('customer_id')} THEN 'Missing customerId' END,
      CASE WHEN {sql_blank('product_id')} THEN 'Missing productId' END,
      CASE WHEN quantity IS NULL OR quantity <= 0
           THEN 'Quantity must be > 0 (got: ' || coalesce(CAST(quantity AS VARCHAR), 'null') || ')' END,
      CASE WHEN unit_price IS NULL OR unit_price <= 0 THEN 'Unit price must be > 0' END,
      CASE WHEN {sql_blank('warehouse_id')} THEN 'Missing warehouseId' END], lambda x: x IS NOT NULL)"""
