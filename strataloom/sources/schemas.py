"""Declared schemas of landing files, streams and dimensions."""

ORDERS = "order_id bigint, customer_id bigint, order_date timestamp, account_type string, landed_at timestamp"

ORDER_ITEMS = "order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), landed_at timestamp"

CUSTOMERS = "customer_id string, email string, phone string, full_address_messy string, exported_at timestamp"

# ``specs`` is nested in the source files; declaring it as a string keeps it as JSON text.
PRODUCTS = "product_id bigint, product_name string, category string, specs string, exported_at timestamp"

CLICKSTREAM = (
    "cookie_id string, timestamp_utc timestamp, page_url string, received_at timestamp"
)

PRODUCT_DIMENSION = """
    product_sk bigint, product_id bigint, product_name string, category string, current_price decimal(10,2)
"""

CUSTOMER_DIMENSION = """
    customer_sk bigint, customer_id bigint, email string, city string, country string,
    start_date date, end_date date, is_current boolean
"""

MESSAGES = "conv_id bigint, turn bigint, app string, speaker string, content string, sent_at timestamp"

NODES = "array<struct<id: string, type: string, properties: map<string, string>>>"

RELATIONSHIPS = "array<struct<source: string, target: string, type: string, properties: map<string, string>>>"

GRAPH_DOCUMENTS = f"doc_id bigint, nodes {NODES}, relationships {RELATIONSHIPS}, extracted_at timestamp"

MANIFESTS = """
    manifest_id bigint, script_name string, dialect string, layer string,
    lineage array<struct<
        step_id: int, operation: string, source_name: string, source_type: string,
        target_name: string, target_type: string, logic: string,
        attributes: array<struct<source_attribute: string, target_attribute: string, transformation: string>>>>,
    captured_at timestamp
"""
