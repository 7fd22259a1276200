"""DuckDB reference SQL for the queries in :mod:`strataloom.queries.warehouse`."""

_RUN_TIME = "TIMESTAMP '2024-02-01 00:00:00'"

CLEAN_CUSTOMERS = """
SELECT CAST(trim(customer_id, ' ') AS BIGINT) AS customer_id, email,
       coalesce(nullif(phone, ''), 'N/A') AS cleaned_phone,
       CASE WHEN full_address_messy IS NOT NULL THEN trim(split_part(full_address_messy, ',', 2), ' ') END AS city,
       CASE WHEN full_address_messy IS NOT NULL THEN trim(split_part(full_address_messy, ',', 3), ' ') END AS country,
       make_timestamp(epoch_us(exported_at)) AS exported_at
FROM stg_customers_raw WHERE regexp_full_match(customer_id, ' *[+-]?[0-9]{1,18} *')
"""

_CUSTOMER_ORDER = "exported_at DESC, email NULLS LAST, cleaned_phone, city NULLS LAST, country NULLS LAST"

LATEST_CUSTOMERS = f"""
SELECT * FROM ({CLEAN_CUSTOMERS}) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_CUSTOMER_ORDER}) = 1
"""

CUSTOMER_MASTER = f"SELECT * EXCLUDE (exported_at), {_RUN_TIME} AS ingestion_dt FROM ({LATEST_CUSTOMERS})"

_PRODUCT_RECORDS = """
SELECT product_id, product_name,
       CASE WHEN category IN ('Cell Phones', 'Mobile Devs') THEN 'Electronics - Mobile'
            ELSE coalesce(category, 'Uncategorized') END AS standardize_cat,
       TRY_CAST(json_extract_string(CASE WHEN json_valid(specs) THEN specs END, '$.price') AS DECIMAL(10, 2))
           AS unit_price,
       exported_at
FROM stg_products_nested
"""

PRODUCT_CATALOG = f"SELECT * EXCLUDE (exported_at), {_RUN_TIME} AS ingestion_dt FROM ({_PRODUCT_RECORDS})"

LATEST_PRODUCTS = f"""
SELECT product_id, product_name, standardize_cat AS category, unit_price AS current_price FROM ({_PRODUCT_RECORDS})
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY exported_at DESC, product_name NULLS LAST, standardize_cat, unit_price NULLS LAST) = 1
"""

KNOWN_PRODUCT_CATEGORIES = f"""
SELECT product_id, nullif(nullif(category, ''), 'Uncategorized') AS known_category FROM ({LATEST_PRODUCTS})
"""

ENRICHED_ORDERS = f"""
SELECT order_id, customer_id, product_id, CAST(make_timestamp(epoch_us(order_date)) AS DATE) AS order_date,
       quantity, unit_price,
       CAST(CAST(unit_price AS DECIMAL(21, 2)) * quantity AS DECIMAL(21, 2)) AS gross_sales_line_total,
       {_RUN_TIME} AS ingestion_dt
FROM stg_orders JOIN stg_order_items USING (order_id) WHERE account_type IS DISTINCT FROM 'test'
"""

SESSIONIZED_VIEWS = """
SELECT cookie_id, make_timestamp(micros) AS timestamp_utc, page_url,
       1 + count(*) FILTER (pause > 1800000000) OVER (PARTITION BY cookie_id ORDER BY micros) AS session_seq_id
FROM (SELECT *, micros - lag(micros) OVER (PARTITION BY cookie_id ORDER BY micros) AS pause
      FROM (SELECT cookie_id, epoch_us(timestamp_utc) AS micros, page_url FROM stg_web_clickstream)
      WHERE cookie_id IS NOT NULL AND micros IS NOT NULL)
"""

SESSIONS = f"""
SELECT cookie_id || '-' || session_seq_id AS unique_session_id, cookie_id,
       min(timestamp_utc) AS session_start_utc, max(timestamp_utc) AS session_end_utc,
       count(DISTINCT page_url) AS total_pages_viewed,
       date_diff('second', min(timestamp_utc), max(timestamp_utc)) AS session_duration_sec, {_RUN_TIME} AS ingestion_dt
FROM ({SESSIONIZED_VIEWS}) GROUP BY cookie_id, session_seq_id
"""

EXACT_ROLLING_VISITORS = f"""
WITH views AS (SELECT *, CAST(timestamp_utc AS DATE) AS day FROM ({SESSIONIZED_VIEWS}))
SELECT day, count(*), count(DISTINCT cookie_id), count(DISTINCT page_url),
       (SELECT count(DISTINCT cookie_id) FROM views w WHERE w.day BETWEEN v.day - 6 AND v.day)
FROM views v GROUP BY day ORDER BY day
"""

DAILY_SESSION_DURATIONS = f"""
SELECT CAST(session_start_utc AS DATE) AS day, list_sort(list(session_duration_sec)) AS durations
FROM ({SESSIONS}) GROUP BY day
"""

DAILY_SALES = f"""
SELECT order_date, 'USA' AS country_code_simulated, count(DISTINCT order_id) AS total_orders,
       sum(gross_sales_line_total) AS total_sales
FROM ({ENRICHED_ORDERS}) GROUP BY order_date
"""

_NEW_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY product_id) + (SELECT coalesce(max(product_sk), 0) FROM dim_product) AS product_sk, *
FROM ({LATEST_PRODUCTS}) WHERE product_id NOT IN (SELECT product_id FROM dim_product)
"""

APPENDED_PRODUCT_DIMENSION = f"SELECT * FROM dim_product UNION ALL {_NEW_PRODUCTS}"

UPSERTED_PRODUCT_DIMENSION = f"""
WITH latest AS ({LATEST_PRODUCTS})
SELECT d.product_sk, l.*,
       CASE WHEN d.product_name IS DISTINCT FROM l.product_name OR d.category IS DISTINCT FROM l.category
              OR d.current_price IS DISTINCT FROM l.current_price THEN 'updated' ELSE 'unchanged' END AS outcome
FROM dim_product d JOIN latest l ON d.product_id = l.product_id
UNION ALL SELECT *, 'unchanged' FROM dim_product ANTI JOIN latest USING (product_id)
UNION ALL SELECT *, 'inserted' FROM ({_NEW_PRODUCTS})
"""

_CURRENT_VERSIONS = """
SELECT * FROM dim_customer_scd2 WHERE is_current
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) = 1
"""

CUSTOMER_CHANGES = f"""
SELECT m.customer_id, CASE WHEN v.customer_sk IS NULL THEN 'new' ELSE 'changed' END AS change_type,
       m.email, m.city, m.country, v.customer_sk AS existing_sk_to_expire
FROM ({LATEST_CUSTOMERS}) m LEFT JOIN ({_CURRENT_VERSIONS}) v ON m.customer_id = v.customer_id
WHERE m.customer_id NOT IN (SELECT customer_id FROM dim_customer_scd2)
   OR v.customer_sk IS NOT NULL AND [m.email, m.city, m.country] IS DISTINCT FROM [v.email, v.city, v.country]
"""

# Apply the ``changes`` CTE to the SCD2 dimension. Each row holds a customer's new values, effective from ``day``.
_APPLY_CHANGES = """
SELECT customer_sk, customer_id, email, city, country, start_date,
       CASE WHEN is_current AND day IS NOT NULL THEN day - 1 ELSE end_date END AS end_date,
       is_current AND day IS NULL AS is_current
FROM dim_customer_scd2 LEFT JOIN (SELECT customer_id, min(day) AS day FROM changes GROUP BY ALL) USING (customer_id)
UNION ALL
SELECT row_number() OVER (ORDER BY day, customer_id) + (SELECT coalesce(max(customer_sk), 0) FROM dim_customer_scd2),
       customer_id, email, city, country, day, coalesce(lead(day) OVER later - 1, DATE '9999-12-31'),
       lead(day) OVER later IS NULL
FROM changes WINDOW later AS (PARTITION BY customer_id ORDER BY day)
"""

MERGED_CUSTOMER_DIMENSION = f"""
WITH changes AS (SELECT *, DATE '2024-02-01' AS day FROM ({CUSTOMER_CHANGES})) {_APPLY_CHANGES}
"""

BACKFILLED_CUSTOMER_DIMENSION = f"""
WITH exports AS (
    SELECT *, CAST(exported_at AS DATE) AS day FROM ({CLEAN_CUSTOMERS})
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY {_CUSTOMER_ORDER}) = 1),
states AS (
    SELECT customer_id, email, city, country, day FROM exports
    WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer_scd2 GROUP BY ALL HAVING NOT bool_or(is_current))
    UNION ALL SELECT customer_id, email, city, country, NULL FROM ({_CURRENT_VERSIONS})),
changes AS (
    SELECT * FROM states QUALIFY day IS NOT NULL AND [email, city, country] IS DISTINCT FROM
        lag([email, city, country]) OVER (PARTITION BY customer_id ORDER BY day NULLS FIRST))
{_APPLY_CHANGES}
"""

SCD2_VIOLATIONS = """
SELECT customer_id, problem, version_count FROM (
    UNPIVOT (
        SELECT customer_id, count(*) AS version_count, NOT bool_or(is_current) AS no_current,
               count_if(is_current) > 1 AS several_current, bool_or(end_date < start_date) AS ends_before_start,
               bool_or(start_date <= previous_end) AS overlap, bool_or(start_date - previous_end > 1) AS gap
        FROM (SELECT *, lag(end_date) OVER (PARTITION BY customer_id ORDER BY start_date, customer_sk) AS previous_end
              FROM dim_customer_scd2)
        GROUP BY customer_id)
    ON no_current, several_current, ends_before_start, overlap, gap INTO NAME problem VALUE found)
WHERE found
"""

_FACT = f"""
SELECT order_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key,
       (SELECT coalesce(max(customer_sk), -1) FROM dim_customer_scd2 d
        WHERE d.customer_id = l.customer_id AND is_current) AS customer_sk,
       (SELECT coalesce(max(product_sk), -1) FROM dim_product d WHERE d.product_id = l.product_id) AS product_sk,
       quantity, gross_sales_line_total AS sales_amount, customer_id, product_id, order_date
FROM ({ENRICHED_ORDERS}) l
"""

SALES_FACT = f"SELECT * EXCLUDE (customer_id, product_id, order_date) FROM ({_FACT})"

SALES_FACT_AS_OF = f"""
SELECT order_id, date_key,
       (SELECT coalesce(max(d.customer_sk), -1) FROM dim_customer_scd2 d
        WHERE d.customer_id = f.customer_id AND f.order_date BETWEEN start_date AND end_date) AS customer_sk,
       product_sk, quantity, sales_amount
FROM ({_FACT}) f
"""

FACT_WITH_OLD_AND_NEW_KEYS = f"""
SELECT f.*, coalesce(c.sk, -1) AS new_customer_sk, coalesce(p.sk, -1) AS new_product_sk FROM ({_FACT}) f
LEFT JOIN (SELECT customer_id, max(customer_sk) AS sk FROM ({MERGED_CUSTOMER_DIMENSION})
           WHERE is_current GROUP BY ALL) c USING (customer_id)
LEFT JOIN (SELECT product_id, max(product_sk) AS sk FROM ({APPENDED_PRODUCT_DIMENSION}) GROUP BY ALL) p
    USING (product_id)
"""

REPAIRED_SALES_FACT = f"""
SELECT order_id, date_key, if(f.customer_sk = -1, new_customer_sk, f.customer_sk) AS customer_sk,
       if(f.product_sk = -1, new_product_sk, f.product_sk) AS product_sk, quantity, sales_amount,
       f.customer_sk = -1 AND new_customer_sk != -1 OR f.product_sk = -1 AND new_product_sk != -1 AS repaired
FROM ({FACT_WITH_OLD_AND_NEW_KEYS}) f
"""

SALES_BY_COUNTRY_CATEGORY = f"""
SELECT date_key // 100 AS month_key, country, category, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS units,
       sum(sales_amount) AS sales_amount
FROM ({SALES_FACT}) LEFT JOIN dim_customer_scd2 USING (customer_sk) LEFT JOIN dim_product USING (product_sk)
GROUP BY ALL
"""

ORDER_LINE_RECONCILIATION = """
SELECT landed_on,
       CASE WHEN orphan THEN 'orphan' WHEN copies = 0 THEN 'test_account' WHEN copies = 1 THEN 'loaded'
            ELSE 'multiplied' END AS fate,
       count(*) AS raw_rows, sum(amount) AS raw_amount, CAST(sum(copies) AS BIGINT) AS fact_rows,
       sum(amount * copies) AS fact_amount
FROM (SELECT CAST(make_timestamp(epoch_us(landed_at)) AS DATE) AS landed_on,
             coalesce(CAST(unit_price AS DECIMAL(21, 2)) * quantity, 0) AS amount,
             order_id NOT IN (SELECT order_id FROM stg_orders) AS orphan,
             (SELECT count(*) FROM stg_orders o
              WHERE o.order_id = i.order_id AND account_type IS DISTINCT FROM 'test') AS copies
      FROM stg_order_items i)
GROUP BY ALL
"""

TRAFFIC_AND_SALES = f"""
SELECT report_date, coalesce(t.sessions, 0) AS sessions, coalesce(visitors, 0) AS visitors,
       coalesce(single, 0) AS single_page_sessions, mean_duration_sec, coalesce(s.total_orders, 0) AS total_orders,
       total_sales, coalesce(s.total_orders, 0) / t.sessions AS orders_per_session
FROM (SELECT CAST(session_start_utc AS DATE) AS report_date, count(*) AS sessions,
             count(DISTINCT cookie_id) AS visitors, count(*) FILTER (total_pages_viewed = 1) AS single,
             avg(session_duration_sec) AS mean_duration_sec
      FROM ({SESSIONS}) GROUP BY ALL) t
FULL JOIN (SELECT order_date AS report_date, * FROM ({DAILY_SALES}) WHERE order_date IS NOT NULL) s USING (report_date)
"""

_RULES = {
    ("stg_orders", "no_customer"): "customer_id IS NULL",
    ("stg_orders", "no_date"): "order_date IS NULL",
    (
        "stg_orders",
        "repeated_order",
    ): "order_id IN (SELECT order_id FROM stg_orders GROUP BY ALL HAVING count(*) > 1)",
    (
        "stg_orders",
        "no_lines",
    ): "order_id NOT IN (SELECT order_id FROM stg_order_items)",
    (
        "stg_order_items",
        "no_order",
    ): "order_id NOT IN (SELECT order_id FROM stg_orders)",
    ("stg_order_items", "no_product"): "product_id IS NULL",
    ("stg_order_items", "no_amount"): "quantity IS NULL OR unit_price IS NULL",
    (
        "stg_customers_raw",
        "invalid_id",
    ): "regexp_full_match(customer_id, ' *[+-]?[0-9]{1,18} *') IS NOT TRUE",
    (
        "stg_products_nested",
        "no_price",
    ): "TRY_CAST(TRY_CAST(specs AS JSON) ->> 'price' AS DECIMAL(10, 2)) IS NULL",
    (
        "stg_web_clickstream",
        "no_cookie_or_time",
    ): "cookie_id IS NULL OR timestamp_utc IS NULL",
}

RULE_VIOLATION_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER ({predicate}) AS bad_rows, count(*) AS total_rows "
    f"FROM {table}"
    for (table, rule), predicate in _RULES.items()
)

EXACT_COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{table}', name, counts[1], counts[2], counts[3] FROM (UNPIVOT ("
    f"SELECT [count(*), count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {table}) "
    "ON COLUMNS(*) INTO NAME name VALUE counts)"
    for table in dict.fromkeys(table for table, _ in _RULES)
)
