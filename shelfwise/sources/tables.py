"""The ERP extract: one Parquet file (or folder) per table under a root path.

Schemas are declared, never inferred, so a job sees the same types at every
scale and a malformed file fails fast at the scan instead of deep in a plan.
Reads are lazy: Catalyst prunes columns and pushes filters into the Parquet
scan for whatever the job selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "shops": "store_id bigint, name string, city string, opened_date date",
    "staff": "seller_id bigint, store_id bigint, name string, active boolean",
    "categories": "category_id bigint, name string",
    "providers": "supplier_id bigint, tax_id string, name string, state string",
    "import_runs": (
        "log_id bigint, tenant string, imported_ts timestamp_ntz, "
        "processed_ts timestamp_ntz, message string"
    ),
    "shoppers": (
        "customer_id bigint, person_type string, name string, email string, phone string, "
        "city string, state string, cpf string, cnpj string, created_ts timestamp_ntz"
    ),
    "skus": (
        "product_id bigint, name string, category_id bigint, brand string, code string, "
        "barcode string, created_ts timestamp_ntz, price decimal(18,2), cost decimal(18,2), "
        "lead_days int, active boolean, deleted boolean"
    ),
    "sale_orders": (
        "sale_id bigint, customer_id bigint, store_id bigint, seller_id bigint, "
        "sale_ts timestamp_ntz, total decimal(18,2), sale_type string, status string, "
        "loaded_ts timestamp_ntz, notes string"
    ),
    "order_lines": (
        "line_id bigint, sale_id bigint, product_id bigint, quantity decimal(18,3), "
        "unit_price decimal(18,2), discount decimal(18,2), line_total decimal(18,2), "
        "item_type string"
    ),
    "purchase_lines": (
        "purchase_id bigint, supplier_id bigint, purchase_ts timestamp_ntz, "
        "product_id bigint, unit_price decimal(18,2), quantity decimal(18,3)"
    ),
    "stock_moves": (
        "movement_id bigint, product_id bigint, store_id bigint, movement_ts timestamp_ntz, "
        "seq bigint, movement_type string, origin string, purchase_id bigint, "
        "quantity decimal(18,3), balance_after decimal(18,3)"
    ),
    "stock_counts": (
        "product_id bigint, store_id bigint, snapshot_ts timestamp_ntz, "
        "on_hand decimal(18,3), cost decimal(18,2), default_supplier_id bigint"
    ),
    "web_accounts": (
        "account_id bigint, name string, email string, phone string, tax_id string, "
        "city string, created_ts timestamp_ntz"
    ),
    "feed_lines": "feed_line_id bigint, file_name string, text string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of the extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Extract:
    """Lazy handles on every table of one extract root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
