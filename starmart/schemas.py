"""Declared schemas of the landed feeds and of every stored table.

Tables are always read with these schemas, so an empty table (which leaves
no Parquet footer to infer from) still has the right columns and types.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


S, D, I, F, L, TS = (T.StringType(), T.DateType(), T.IntegerType(), T.FloatType(),
                     T.LongType(), T.TimestampType())

# The twenty columns of a Sales_*.csv file, bound by position.
SALES_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", S), ("order_date", D), ("shipping_date", D), ("aging", S),
    ("ship_mode", S), ("product_category", S), ("product", S), ("sales", F),
    ("quantity", I), ("discount", F), ("profit", F), ("shipping_cost", F),
    ("order_priority", S), ("customer_id", S), ("customer_name", S),
    ("segment", S), ("city", S), ("state", S), ("country", S), ("region", S),
]
SALES_COLUMNS = [name for name, _ in SALES_FIELDS]
SALES_CSV = _struct(SALES_FIELDS)

# A landed sales row: the file's columns plus where and when it landed.
SALES_ROWS = _struct(SALES_FIELDS + [("file_name", S), ("landed_ts", TS)])

# Header names of a Returns_*.csv file and the columns they bind to.
RETURNS_HEADER = {
    "Order_ID": "order_id",
    "Return": "return_flag",
    "Customer_Name": "customer_name",
    "Sales_Amount": "sales_amount",
}
RETURN_COLUMNS = ["order_id", "return_flag", "customer_name", "sales_amount"]
RETURN_ROWS = _struct([(c, S) for c in RETURN_COLUMNS] + [("file_name", S), ("landed_ts", TS)])

CUSTOMER_ATTRIBUTES = ["customer_name", "segment", "city", "state", "country", "region"]
AUDIT = [("created_ts", TS), ("modified_ts", TS)]

BRONZE_SALES = _struct(SALES_FIELDS + [("return_flag", S), ("order_year", I),
                                       ("order_month", I)] + AUDIT)
ORDER_RETURN = _struct([("order_id", S), ("return_flag", S), ("order_year", I),
                        ("order_month", I)] + AUDIT)
DIM_ORDER_PRIORITY = _struct([("order_priority_id", L), ("order_priority", S)] + AUDIT)
DIM_SHIP_MODE = _struct([("ship_mode_id", L), ("ship_mode", S)] + AUDIT)
DIM_DATE = _struct([("business_date", D), ("business_year", I), ("business_month", I),
                    ("business_quarter", I), ("business_week", I)])
DIM_CUSTOMER = _struct([("customer_id", S)] + [(c, S) for c in CUSTOMER_ATTRIBUTES] + AUDIT)
DIM_PRODUCT = _struct([("product_id", L), ("product_category", S), ("product", S)] + AUDIT)
FACT_SALES = _struct([
    ("order_id", S), ("price", F), ("quantity", F), ("sales", F), ("discount", F),
    ("profit", F), ("shipping_cost", F), ("order_date", D), ("shipping_date", D),
    ("product_id", L), ("order_priority_id", L), ("ship_mode_id", L), ("customer_id", S),
    ("order_year", I), ("order_month", I),
] + AUDIT)

BRONZE_PARTITION_STATS = _struct([("order_year", I), ("order_month", I), ("rows", L), ("returned", L),
                                  ("first_order_date", D), ("last_order_date", D),
                                  ("last_modified_ts", TS)])

LANDED_FILES = _struct([("file_name", S), ("folder", S), ("size_bytes", L), ("modified_ts", TS)])
CSV_LINES = _struct([("file_name", S), ("line_no", I), ("line", S)])


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
