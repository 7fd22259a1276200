"""The retail warehouse: five bronze, four silver and four gold tables under one folder."""

import functools
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, struct, when

from strataloom.functions.dates import as_utc, utc_date
from strataloom.operators import conform, dimensions, facts, quality, reports, sessions
from strataloom.operators.dimensions import CUSTOMER, PRODUCT
from strataloom.operators.relational import null_safe_isin, union_all
from strataloom.plans.ingest import FileSource, create_if_absent, load_new_files
from strataloom.runtime import materialize_with_metric, run_concurrently
from strataloom.sources import files, schemas
from strataloom.sources.filesystem import Folder
from strataloom.sources.tables import KeyedTable, AppendOnlyTable, StoredTable

Audit = Callable[[str, DataFrame], None]
"""Callback that receives a table's name and written rows before they are published. Raising aborts the load."""

SOURCES = {
    "stg_orders": FileSource(files.read_parquet, schemas.ORDERS),
    "stg_order_items": FileSource(files.read_parquet, schemas.ORDER_ITEMS),
    "stg_customers_raw": FileSource(files.read_csv, schemas.CUSTOMERS),
    "stg_products_nested": FileSource(files.read_json_lines, schemas.PRODUCTS),
    "stg_web_clickstream": FileSource(files.read_json_lines, schemas.CLICKSTREAM),
}

# Each table's layer, and the column whose sum is its control total.
TABLES = {
    **dict.fromkeys(SOURCES, ("bronze", None)),
    "customers_master": ("silver", "customer_id"),
    "products_catalog": ("silver", "unit_price"),
    "orders_enriched": ("silver", "gross_sales_line_total"),
    "user_sessions": ("silver", "session_duration_sec"),
    "dim_product": ("gold", "product_sk"),
    "dim_customer_scd2": ("gold", "customer_sk"),
    "fact_sales_transactions": ("gold", "sales_amount"),
    "agg_regional_daily": ("gold", "total_sales"),
}

_RUN_LABEL = "run-%Y%m%dT%H%M%S.%fZ"
_MERGED_DATES = "absorbed_dates"


class Warehouse:
    """Provides access to the tables in a warehouse folder."""

    def __init__(self, spark: SparkSession, folder: str, audit: Audit | None = None):
        self.spark = spark
        self.folder = folder
        self._audit = audit

    def table(self, name: str) -> StoredTable:
        """Return one of :data:`TABLES`. The fact table is partitioned by month; the aggregate is keyed by date."""
        path = f"{self.folder}/{TABLES[name][0]}/{name}"
        audit = self._audit and functools.partial(self._audit, name)
        if name in ("stg_orders", "stg_order_items"):
            return AppendOnlyTable(self.spark, path, "order_id", audit=audit)
        if name == "agg_regional_daily":
            return KeyedTable(self.spark, path, ["order_date"], audit=audit)
        return StoredTable(
            self.spark,
            path,
            ["month_key"] if name == "fact_sales_transactions" else [],
            audit=audit,
        )

    def quarantine(self, name: str) -> StoredTable:
        """Return a quarantine table for invalid rows."""
        return StoredTable(self.spark, f"{self.folder}/quarantine/{name}")

    def staging(self, name: str) -> StoredTable:
        """Return a staging table for changes that have been computed but not yet applied."""
        return StoredTable(self.spark, f"{self.folder}/staging/{name}")

    def products(self) -> DataFrame:
        """Return the product dimension, creating an empty one if it does not exist."""
        return create_if_absent(self.table("dim_product"), schemas.PRODUCT_DIMENSION)

    def customers(self) -> DataFrame:
        """Return the customer dimension, creating an empty one if it does not exist."""
        return create_if_absent(
            self.table("dim_customer_scd2"), schemas.CUSTOMER_DIMENSION
        )

    def adopt(self, **tables: DataFrame) -> None:
        """Import externally maintained tables as a one-time migration."""
        writes = [
            functools.partial(self.table(name).replace, df, "adopted")
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)

    def ingest(
        self, name: str, landing_folder: str, label: str | None = None
    ) -> DataFrame:
        """Append the new files of one of the :data:`SOURCES` to its bronze table and return that table."""
        quarantine_table = self.quarantine(f"unreadable_{name}")
        return load_new_files(
            landing_folder, SOURCES[name], self.table(name), quarantine_table, label
        )

    def summary(self) -> DataFrame:
        """Return ``(layer, table_name, row_count, total)`` for every stored table."""
        return union_all(
            self.table(name)
            .read()
            .agg(
                lit(layer).alias("layer"),
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                reports.money_sum(total_col or lit(None)).alias("total"),
            )
            for name, (layer, total_col) in TABLES.items()
        )


class Run:
    """The idempotent steps of one load. Each writes its table once under the run's label and returns it."""

    def __init__(self, warehouse: Warehouse, run_time: datetime | None = None):
        self.warehouse = warehouse
        self.time = as_utc(run_time)
        self.label = self.time.strftime(_RUN_LABEL)

    def _rebuild(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = self.warehouse.table(name)
        return (
            table.read()
            if table.has(self.label)
            else table.replace(build(), self.label)
        )

    def customer_master(self, raw: DataFrame) -> DataFrame:
        """Rebuild ``customers_master``, quarantining rows with invalid IDs."""
        quarantine_table = self.warehouse.quarantine("invalid_customers")
        master, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self._rebuild(
                "customers_master", lambda: conform.conform_customers(raw, self.time)
            ),
            lambda: quarantine_table.replace(
                raw.filter(conform.has_invalid_id()), self.label
            ),
        )
        return master

    def product_catalog(self, raw: DataFrame) -> DataFrame:
        """Rebuild ``products_catalog``, reporting records whose price cannot be parsed."""
        quarantine_table = self.warehouse.quarantine("unpriced_products")
        catalog, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self._rebuild(
                "products_catalog", lambda: conform.standardize_products(raw, self.time)
            ),
            lambda: quarantine_table.replace(
                raw.filter(conform.parse_list_price().isNull()), self.label
            ),
        )
        return catalog

    def enriched_orders(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        """Rebuild ``orders_enriched``."""
        return self._rebuild(
            "orders_enriched", lambda: conform.enrich_orders(orders, items, self.time)
        )

    def user_sessions(self, clicks: DataFrame) -> DataFrame:
        """Rebuild ``user_sessions``."""
        return self._rebuild(
            "user_sessions", lambda: sessions.summarize_sessions(clicks, self.time)
        )

    def append_products(self, catalog: DataFrame) -> DataFrame:
        """Stage the catalog's new products, then append them to ``dim_product``; existing rows never change."""
        dimension = self.warehouse.table("dim_product")
        if not dimension.has(self.label):
            inserts = dimensions.build_new_members(
                conform.get_latest_products(catalog), self.warehouse.products(), PRODUCT
            )
            dimension.append(
                self.warehouse.staging("new_products").replace(inserts), self.label
            )
        return dimension.read()

    def upsert_products(self, catalog: DataFrame) -> DataFrame:
        """Upsert products into ``dim_product`` (SCD Type 1) and return the dimension with each row's ``outcome``."""
        staging = self.warehouse.staging("product_outcomes")
        if not staging.has(self.label):
            latest = conform.get_latest_products(catalog)
            staging.replace(
                dimensions.upsert_scd1(latest, self.warehouse.products(), PRODUCT),
                self.label,
            )
        outcomes = staging.read_labelled(self.label)
        self._rebuild("dim_product", lambda: outcomes.drop("outcome"))
        return outcomes

    def stage_customer_changes(
        self, master: DataFrame, versions: DataFrame
    ) -> DataFrame:
        """Stage the customers that are new or differ from their current version, effective on the run date."""
        snapshot = master.withColumn("effective_date", lit(self.time.date()))
        changes = dimensions.detect_changes(snapshot, versions, CUSTOMER)
        return self.warehouse.staging("customer_changes").replace(changes)

    def merge_customers(self, master: DataFrame) -> DataFrame:
        """Merge the customer master into ``dim_customer_scd2``, expiring and inserting versions in one atomic write."""

        def build_dimension() -> DataFrame:
            versions = self.warehouse.customers()
            return dimensions.apply_changes(
                versions, self.stage_customer_changes(master, versions), CUSTOMER
            )

        return self._rebuild("dim_customer_scd2", build_dimension)

    def sales_fact(
        self,
        lines: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        as_of: bool = False,
    ) -> DataFrame:
        """Rebuild the fact table using current customer versions or, with ``as_of``, those valid on the order date."""
        build = facts.sales_fact_as_of if as_of else facts.sales_fact
        return self._rebuild(
            "fact_sales_transactions", lambda: build(lines, customers, products)
        )

    def daily_sales(self, lines: DataFrame) -> DataFrame:
        """Rebuild ``agg_regional_daily``."""
        return self._rebuild("agg_regional_daily", lambda: reports.daily_sales(lines))


def load_warehouse(
    spark: SparkSession,
    source_folders: Mapping[str, str],
    warehouse_folder: str,
    run_time: datetime | None = None,
    audit: Audit | None = None,
) -> Warehouse:
    """Run the end-to-end load, given a landing folder for each of the :data:`SOURCES`.

    New files are appended to bronze, the dimensions are merged, and the other tables are rebuilt. A run is identified
    by its timestamp. If the previous run did not finish, this call resumes it instead, reusing its timestamp and
    skipping completed steps. Repeating a finished run is a no-op.
    """
    if missing := SOURCES.keys() - source_folders.keys():
        raise ValueError(f"No landing folder for {', '.join(sorted(missing))}.")
    run_log = Folder(spark, f"{warehouse_folder}/runs")
    unfinished = sorted(
        set(run_log.children("started")) - set(run_log.children("finished"))
    )
    warehouse = Warehouse(spark, warehouse_folder, audit)
    run = Run(
        warehouse,
        datetime.strptime(unfinished[0], _RUN_LABEL) if unfinished else run_time,
    )
    if run_log.exists(f"finished/{run.label}"):
        return warehouse
    if not unfinished:
        run_log.write_text(f"started/{run.label}")

    def ingest(name: str) -> DataFrame:
        return warehouse.ingest(name, source_folders[name], run.label)

    def load_order_lines() -> DataFrame:
        orders, items = run_concurrently(
            spark, lambda: ingest("stg_orders"), lambda: ingest("stg_order_items")
        )
        return run.enriched_orders(orders, items)

    def load_sales() -> None:
        lines, customers, products = run_concurrently(
            spark,
            load_order_lines,
            lambda: run.merge_customers(
                run.customer_master(ingest("stg_customers_raw"))
            ),
            lambda: run.append_products(
                run.product_catalog(ingest("stg_products_nested"))
            ),
        )
        run.sales_fact(lines, customers, products)
        run.daily_sales(lines)

    run_concurrently(
        spark, load_sales, lambda: run.user_sessions(ingest("stg_web_clickstream"))
    )
    run_log.write_text(f"finished/{run.label}")
    return warehouse


def backfill_customers(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Backfill the customer dimension with exports after the last merged date, as if each was loaded on its own date.

    All dates are merged in one pass and committed atomically with the metadata that marks them as merged.
    """
    dimension = warehouse.table("dim_customer_scd2")
    versions = warehouse.customers()
    export_date = utc_date(col("exported_at"))
    if merged_dates := dimension.notes(_MERGED_DATES):
        raw = raw.filter(export_date > lit(max(merged_dates)).cast("date"))
    pending_dates = sorted(
        day.isoformat() for (day,) in raw.select(export_date).distinct().collect()
    )
    if not pending_dates:
        return versions
    changes = dimensions.detect_changes(
        conform.daily_customer_snapshots(raw), versions, CUSTOMER
    )
    staged = warehouse.staging("customer_changes").replace(changes)
    return dimension.replace(
        dimensions.apply_changes(versions, staged, CUSTOMER),
        notes={_MERGED_DATES: pending_dates},
    )


def repair_facts(warehouse: Warehouse) -> DataFrame:
    """Resolve unknown-member keys in the fact table against the latest dimensions, marking updated rows ``repaired``.

    Only rows with an unknown member are looked up, and only month partitions with changed rows are rewritten.
    """
    table = warehouse.table("fact_sales_transactions")
    existing = table.read()
    unresolved = existing.filter(facts.has_unknown_member())
    retried, changed_partitions = materialize_with_metric(
        facts.resolve_unknown_members(
            unresolved, warehouse.customers(), warehouse.products()
        ),
        collect_set(when(col("resolved"), struct("month_key"))),
    )
    if not changed_partitions:
        return existing
    months = [month for (month,) in changed_partitions]
    flagged = retried.withColumn("repaired", col("repaired") | col("resolved")).drop(
        "resolved"
    )
    repaired = existing.filter(~facts.has_unknown_member()).unionByName(flagged)
    return table.replace_partitions(
        repaired.filter(null_safe_isin(col("month_key"), months)), months
    )


def validate_sources(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Quarantine raw rows that violate a data quality rule, and return ``(table_name, rule, bad_rows, total_rows)``."""

    def validate_source(name: str, checked: quality.CheckedRows) -> DataFrame:
        invalid_rows = warehouse.quarantine(f"invalid_{name}").replace(
            checked.offenders()
        )
        counts = quality.count_broken_rules(invalid_rows, checked.rules, sources[name])
        return counts.select(lit(name).alias("table_name"), "*")

    tasks = [
        functools.partial(validate_source, *source)
        for source in quality.check_raw_sources(sources).items()
    ]
    return union_all(run_concurrently(warehouse.spark, *tasks))
