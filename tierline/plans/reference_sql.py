"""Reference SQL (DuckDB dialect) stating what the named jobs compute, used as test oracles.

Each constant is a complete query over the source tables registered as views under their
names. Shared steps (rule checks, tie collapse, history, dimensions, fact) are CTE
fragments composed into the queries. DuckDB differs from Spark in a few spots, handled
here: ``upper`` does not map ``ß`` to ``SS``; a double is cast to decimal from its binary
value, so prices go through their shortest text first; timestamps are read in UTC.
"""

from __future__ import annotations

_ORDER_TIES = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("customer_id", "product_id", "amount", "country_code", "order_status", "referrer_campaign")
)
_CUSTOMER_TIES = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("first_name", "last_name", "email", "phone", "_rescued_data", "_file_path", "_ingestion_ts")
)

_VALID_COUNTRY = "coalesce(regexp_full_match(country_code, '[A-Z]{2}'), false)"
_POSITIVE_AMOUNT = "coalesce(CAST(amount AS DECIMAL(12,2)) > 0, false)"
_VALID_EMAIL = "coalesce(email LIKE '%@%', false)"

ORDER_HISTORY_CTES = f"""
checked_orders AS (
  SELECT order_id, customer_id, product_id, CAST(amount AS DECIMAL(12,2)) AS amount, country_code,
         order_status, updated_at, referrer_campaign
  FROM order_changes
  WHERE {_POSITIVE_AMOUNT} AND updated_at IS NOT NULL
),
order_versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, updated_at ORDER BY {_ORDER_TIES}) AS rn
    FROM checked_orders) WHERE rn = 1
),
order_history AS (
  SELECT *, updated_at AS __start_at,
         lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS __end_at
  FROM order_versions
)"""

CLEAN_CUSTOMERS_CTES = f"""
clean_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, {_CUSTOMER_TIES}) AS rn
    FROM customer_feed WHERE {_VALID_EMAIL} AND updated_at IS NOT NULL) WHERE rn = 1
)"""

DIM_PRODUCTS_CTES = """
dim_products AS (
  SELECT product_id, trim(product_name, ' ') AS product_name, coalesce(category, 'GENERAL') AS category,
         CAST(CAST(list_price AS VARCHAR) AS DECIMAL(10,2)) AS list_price, supplier_id,
         updated_at AS sync_timestamp
  FROM product_catalog
)"""

DIM_CUSTOMERS_CTES = """
dim_customers AS (
  SELECT customer_id, first_name, last_name,
         upper(replace(trim(first_name, ' '), 'ß', 'SS')) AS upper_first_name,
         upper(replace(trim(last_name, ' '), 'ß', 'SS')) AS upper_last_name,
         email AS email_address, updated_at AS last_updated_at
  FROM clean_customers
)"""

FACT_CTES = f"""{ORDER_HISTORY_CTES},{CLEAN_CUSTOMERS_CTES},{DIM_PRODUCTS_CTES},{DIM_CUSTOMERS_CTES},
fct_orders AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.amount AS gross_amount,
         CAST(o.amount * 0.08 AS DECIMAL(10,2)) AS estimated_tax,
         CAST(o.amount * 0.92 AS DECIMAL(10,2)) AS net_revenue,
         o.country_code, o.order_status, o.updated_at AS order_date,
         c.email_address AS customer_email, p.list_price AS baseline_price,
         current_timestamp AS _dw_processed_ts
  FROM (SELECT * FROM order_history WHERE __end_at IS NULL) o
  LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
  LEFT JOIN dim_products p ON o.product_id = p.product_id
)"""

SILVER_ORDERS_SCD2 = f"WITH {ORDER_HISTORY_CTES} SELECT * FROM order_history"

ORDERS_LATEST_SCD1 = f"WITH {ORDER_HISTORY_CTES} SELECT * EXCLUDE (__start_at, __end_at) FROM order_history WHERE __end_at IS NULL"

SILVER_ORDERS_CHECKED_STREAM = f"SELECT * FROM order_changes WHERE {_POSITIVE_AMOUNT}"

SILVER_CUSTOMERS_SCD1 = f"WITH {CLEAN_CUSTOMERS_CTES} SELECT * FROM clean_customers"

CUSTOMER_HISTORY_SCD2 = f"""
WITH versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, first_name, last_name, email, phone, updated_at,
           row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY first_name DESC NULLS LAST,
                              last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST) AS rn
    FROM customer_feed WHERE {_VALID_EMAIL} AND updated_at IS NOT NULL) WHERE rn = 1
)
SELECT *, updated_at AS __start_at,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS __end_at
FROM versions"""

GOLD_DIM_CUSTOMERS = f"WITH {CLEAN_CUSTOMERS_CTES},{DIM_CUSTOMERS_CTES} SELECT * FROM dim_customers"

GOLD_DIM_PRODUCTS = f"WITH {DIM_PRODUCTS_CTES} SELECT * FROM dim_products"

GOLD_FCT_ORDERS = f"WITH {FACT_CTES} SELECT * FROM fct_orders"

MASKED_FACT_ORDERS = f"""WITH {FACT_CTES}
SELECT * EXCLUDE (_dw_processed_ts) REPLACE (sha256(customer_email || 'salt-0425') AS customer_email)
FROM fct_orders"""

DAILY_REVENUE_BY_COUNTRY = f"""WITH {FACT_CTES}
SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_day, country_code, count(*) AS orders,
       sum(gross_amount) AS gross_amount, sum(estimated_tax) AS estimated_tax, sum(net_revenue) AS net_revenue
FROM fct_orders GROUP BY ALL"""

CUSTOMER_ORDER_TOTALS = f"""WITH {FACT_CTES}
SELECT f.customer_id, count(*) AS orders, sum(f.gross_amount) AS gross_amount,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
       any_value(d.email_address) AS customer_email
FROM fct_orders f LEFT JOIN dim_customers d ON f.customer_id = d.customer_id
GROUP BY f.customer_id"""

TOP_PRODUCTS_BY_CATEGORY = f"""WITH {FACT_CTES},
per_product AS (
  SELECT p.category, f.product_id, p.product_name, count(*) AS orders, sum(f.net_revenue) AS net_revenue
  FROM fct_orders f JOIN dim_products p ON f.product_id = p.product_id
  GROUP BY ALL
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, orders, net_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY net_revenue DESC NULLS LAST, product_id) AS rank
  FROM per_product) WHERE rank <= 5"""

CATEGORY_MONTHLY_REVENUE = f"""WITH {FACT_CTES}
SELECT CAST(date_trunc('month', timezone('UTC', f.order_date)) AS DATE) AS order_month, p.category,
       count(*) AS orders, sum(f.gross_amount) AS gross_amount, sum(f.net_revenue) AS net_revenue
FROM fct_orders f LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY ALL"""

CAMPAIGN_REVENUE = f"""WITH {ORDER_HISTORY_CTES}
SELECT referrer_campaign, count(*) AS orders, sum(amount) AS gross_amount
FROM order_history WHERE __end_at IS NULL GROUP BY ALL"""

LAYER_RECONCILIATION = f"""WITH {FACT_CTES}
SELECT (SELECT count(*) FROM order_changes) AS bronze_rows,
       (SELECT count(*) FILTER (WHERE NOT {_POSITIVE_AMOUNT}) FROM order_changes) AS dropped_rows,
       (SELECT count(*) FILTER (WHERE NOT {_VALID_COUNTRY}) FROM order_changes) AS warned_rows,
       (SELECT count(*) FROM order_history) AS versions,
       (SELECT count(*) FROM order_history WHERE __end_at IS NULL) AS current_orders,
       (SELECT count(*) FROM fct_orders) AS fact_rows,
       (SELECT count(*) FROM fct_orders WHERE customer_id IS NULL OR customer_id NOT IN
           (SELECT customer_id FROM dim_customers)) AS unmatched_customers,
       (SELECT count(*) FROM fct_orders WHERE product_id IS NULL OR product_id NOT IN
           (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)) AS unmatched_products"""

INGESTION_VOLUME_BY_DAY = """
SELECT CAST(timezone('UTC', _ingestion_ts) AS DATE) AS ingest_day, count(*) AS row_count,
       count(DISTINCT _file_path) AS files, count(DISTINCT order_id) AS orders,
       count(*) FILTER (WHERE epoch_us(_ingestion_ts) - epoch_us(updated_at) > 86400000000) AS late_rows,
       max(CAST(floor((epoch_us(_ingestion_ts) - epoch_us(updated_at)) / 1000000) AS BIGINT)) AS max_lag_seconds
FROM order_changes GROUP BY 1"""

ORDERS_AS_OF = f"""WITH {ORDER_HISTORY_CTES}
SELECT order_id, customer_id, product_id, amount, country_code, order_status, referrer_campaign, __start_at
FROM order_history
WHERE __start_at <= TIMESTAMPTZ '2025-02-15 00:00:00+00'
  AND (__end_at IS NULL OR __end_at > TIMESTAMPTZ '2025-02-15 00:00:00+00')"""

ORDER_HISTORY_CHECK = f"""WITH {ORDER_HISTORY_CTES},
linked AS (
  SELECT *, lead(__start_at) OVER (PARTITION BY order_id ORDER BY __start_at) AS next_start FROM order_history
)
SELECT order_id, count(*) AS versions, min(__start_at) AS first_start,
       max(__start_at) FILTER (WHERE __end_at IS NULL) AS current_start,
       count(*) FILTER (WHERE __end_at IS NULL) AS open_versions,
       count(*) FILTER (WHERE (next_start IS NOT NULL AND (__end_at IS NULL OR __end_at <> next_start))
                         OR (__end_at IS NOT NULL AND __end_at <= __start_at)) AS broken_links
FROM linked GROUP BY order_id"""

ORDER_STATUS_TRANSITIONS = f"""WITH {ORDER_HISTORY_CTES},
pairs AS (
  SELECT order_id, order_status AS from_status,
         lead(order_status) OVER (PARTITION BY order_id ORDER BY __start_at) AS to_status,
         lead(__start_at) OVER (PARTITION BY order_id ORDER BY __start_at) AS next_start
  FROM order_history
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM pairs WHERE next_start IS NOT NULL GROUP BY ALL"""

LITERAL_FACT_DUPLICATES = f"""WITH {ORDER_HISTORY_CTES}
SELECT order_id, count(*) AS versions, max(order_status) FILTER (WHERE __end_at IS NULL) AS current_order_status
FROM order_history GROUP BY order_id HAVING count(*) > 1"""

ORDER_RULE_METRICS = f"""
SELECT * FROM (
  SELECT 'pk_not_null' AS name, 'FAIL' AS action, count(*) FILTER (WHERE order_id IS NOT NULL) AS passed_records,
         count(*) FILTER (WHERE order_id IS NULL) AS failed_records FROM order_changes
  UNION ALL
  SELECT 'positive_amount', 'DROP', count(*) FILTER (WHERE {_POSITIVE_AMOUNT}),
         count(*) FILTER (WHERE NOT {_POSITIVE_AMOUNT}) FROM order_changes
  UNION ALL
  SELECT 'valid_country', 'WARN', count(*) FILTER (WHERE {_VALID_COUNTRY}),
         count(*) FILTER (WHERE NOT {_VALID_COUNTRY}) FROM order_changes)"""

CUSTOMER_RULE_METRICS = f"""
SELECT 'pk_not_null' AS name, 'FAIL' AS action, count(*) FILTER (WHERE customer_id IS NOT NULL) AS passed_records,
       count(*) FILTER (WHERE customer_id IS NULL) AS failed_records FROM customer_feed
UNION ALL
SELECT 'valid_email', 'DROP', count(*) FILTER (WHERE {_VALID_EMAIL}),
       count(*) FILTER (WHERE NOT {_VALID_EMAIL}) FROM customer_feed"""

RULE_METRICS_PER_FILE = f"""
WITH per_file AS (
  SELECT _file_path, count(*) AS n, min(_ingestion_ts) AS loaded_at,
         count(*) FILTER (WHERE order_id IS NULL) AS f1,
         count(*) FILTER (WHERE NOT {_POSITIVE_AMOUNT}) AS f2,
         count(*) FILTER (WHERE NOT {_VALID_COUNTRY}) AS f3
  FROM order_changes GROUP BY _file_path
)
SELECT _file_path, 'pk_not_null' AS name, 'FAIL' AS action, n - f1 AS passed_records, f1 AS failed_records, loaded_at FROM per_file
UNION ALL SELECT _file_path, 'positive_amount', 'DROP', n - f2, f2, loaded_at FROM per_file
UNION ALL SELECT _file_path, 'valid_country', 'WARN', n - f3, f3, loaded_at FROM per_file"""

ORDER_RULE_VIOLATIONS = f"""
SELECT order_id, customer_id, amount, country_code, updated_at, _file_path,
       list_filter([CASE WHEN order_id IS NULL THEN 'pk_not_null' END,
                    CASE WHEN NOT {_POSITIVE_AMOUNT} THEN 'positive_amount' END,
                    CASE WHEN NOT {_VALID_COUNTRY} THEN 'valid_country' END], lambda x: x IS NOT NULL) AS failed_rules,
       NOT {_POSITIVE_AMOUNT} AS dropped
FROM order_changes
WHERE order_id IS NULL OR NOT {_POSITIVE_AMOUNT} OR NOT {_VALID_COUNTRY}"""

CUSTOMER_RULE_VIOLATIONS = f"""
SELECT customer_id, email, updated_at, _file_path,
       list_filter([CASE WHEN customer_id IS NULL THEN 'pk_not_null' END,
                    CASE WHEN NOT {_VALID_EMAIL} THEN 'valid_email' END], lambda x: x IS NOT NULL) AS failed_rules,
       NOT {_VALID_EMAIL} AS dropped
FROM customer_feed
WHERE customer_id IS NULL OR NOT {_VALID_EMAIL}"""

ORDER_REFERENCE_GATE = """
SELECT 'has_customer' AS rule_name, count(*) FILTER (WHERE customer_id IS NULL) AS failed_records FROM order_changes
UNION ALL
SELECT 'has_product', count(*) FILTER (WHERE product_id IS NULL) FROM order_changes"""

REPEATED_CHANGE_REPORT = """
SELECT order_id, updated_at, count(*) AS occurrences,
       count(DISTINCT (customer_id, product_id, amount, country_code, order_status, referrer_campaign)) AS variants,
       count(DISTINCT (customer_id, product_id, amount, country_code, order_status, referrer_campaign)) > 1 AS conflicting
FROM order_changes WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY order_id, updated_at HAVING count(*) > 1"""

REDELIVERED_CUSTOMER_ROWS = """
SELECT customer_id, updated_at, _file_path, _ingestion_ts, count(*) AS copies
FROM customer_feed GROUP BY ALL HAVING count(*) > 1"""

LATE_ORDER_CHANGES = """
WITH seen AS (
  SELECT order_id, updated_at, _ingestion_ts,
         max(updated_at) OVER (PARTITION BY order_id ORDER BY epoch_us(_ingestion_ts)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
  FROM order_changes WHERE order_id IS NOT NULL
)
SELECT order_id, updated_at, _ingestion_ts, newest_seen,
       CAST(floor((epoch_us(newest_seen) - epoch_us(updated_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM seen WHERE newest_seen > updated_at"""

ORPHAN_FACT_ROWS = f"""WITH {FACT_CTES}
SELECT order_id, 'customer_id' AS reference, customer_id AS missing_value, gross_amount FROM fct_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT order_id, 'product_id', product_id, gross_amount FROM fct_orders
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)"""

GOLD_MODEL_TESTS = f"""WITH {FACT_CTES},
results AS (
  SELECT 'unique_dim_customers_customer_id' AS test_name, 'dim_customers' AS model, 'customer_id' AS column_name,
         (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_dim_customers_customer_id', 'dim_customers', 'customer_id',
         (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'unique_dim_products_product_id', 'dim_products', 'product_id',
         (SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null_dim_products_product_id', 'dim_products', 'product_id',
         (SELECT count(*) FROM dim_products WHERE product_id IS NULL)
  UNION ALL SELECT 'unique_fct_orders_order_id', 'fct_orders', 'order_id',
         (SELECT count(*) FROM (SELECT order_id FROM fct_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null_fct_orders_order_id', 'fct_orders', 'order_id',
         (SELECT count(*) FROM fct_orders WHERE order_id IS NULL)
  UNION ALL SELECT 'relationships_fct_orders_customer_id', 'fct_orders', 'customer_id',
         (SELECT count(*) FROM fct_orders f WHERE f.customer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id))
  UNION ALL SELECT 'relationships_fct_orders_product_id', 'fct_orders', 'product_id',
         (SELECT count(*) FROM fct_orders f WHERE f.product_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id))
)
SELECT test_name, model, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM results"""

MASK_EMAIL_CUSTOMERS = f"""WITH {CLEAN_CUSTOMERS_CTES}
SELECT customer_id, first_name, last_name, sha256(email || 'salt-0425') AS email, updated_at FROM clean_customers"""

MASK_PHONE_CUSTOMERS = f"""WITH {CLEAN_CUSTOMERS_CTES}
SELECT customer_id, 'XXX-XXX-' || right(phone, 4) AS phone_masked FROM clean_customers"""

SQL_MASK_FUNCTIONS = f"""WITH {CLEAN_CUSTOMERS_CTES}
SELECT customer_id, sha256(email || 'salt-0425') AS email_masked, 'XXX-XXX-' || right(phone, 4) AS phone_masked
FROM clean_customers"""

MASKED_CUSTOMER_VIEW = f"""WITH {CLEAN_CUSTOMERS_CTES}
SELECT 'analyst' AS reader, customer_id, first_name, last_name, sha256(email || 'salt-0425') AS email,
       'XXX-XXX-' || right(phone, 4) AS phone, updated_at FROM clean_customers
UNION ALL
SELECT 'admin', customer_id, first_name, last_name, email, phone, updated_at FROM clean_customers"""

AUDIT_SPEND = """
SELECT usage_date, sku_name, usage_metadata.cluster_id AS cluster_id, sum(usage_quantity) AS total_dbus,
       sum(usage_quantity * pricing.default_list_price) AS total_cost_usd
FROM billing_usage
WHERE billing_origin_product = 'CORE_PLATFORM' AND usage_date >= DATE '2025-03-02'
GROUP BY 1, 2, 3
ORDER BY total_cost_usd DESC NULLS LAST, usage_date NULLS FIRST, sku_name NULLS FIRST, cluster_id NULLS FIRST
LIMIT 50"""

SPEND_DAILY_TOTALS = """
SELECT usage_date, billing_origin_product, sku_name, sum(usage_quantity) AS total_units,
       sum(usage_quantity * pricing.default_list_price) AS total_cost, count(*) AS records
FROM billing_usage GROUP BY ALL"""

_RULE_RESULTS = """
rule_results AS (
  SELECT timestamp, json_extract_string(details, '$.flow_definition.flow_name') AS flow_name,
         json_extract_string(r.value, '$.name') AS rule_name,
         CAST(json_extract(r.value, '$.passed_records') AS BIGINT) AS passed_records,
         CAST(json_extract(r.value, '$.failed_records') AS BIGINT) AS failed_records
  FROM pipeline_events,
       json_each(CASE WHEN json_valid(details) THEN json_extract(details, '$.flow_progress.metrics.expectations') END) AS r
  WHERE event_type = 'flow_progress' AND json_valid(details)
)"""

_PERCENT = ("CASE WHEN passed_records + failed_records <> 0 THEN "
            "CAST(failed_records AS DOUBLE) / (passed_records + failed_records) * 100 END")

AUDIT_EXPECTATIONS = f"""WITH {_RULE_RESULTS}
SELECT timestamp, flow_name, rule_name, passed_records, failed_records,
       {_PERCENT} AS expectation_failure_percentage
FROM rule_results ORDER BY timestamp DESC"""

EXPECTATION_DAILY_TREND = f"""WITH {_RULE_RESULTS},
daily AS (
  SELECT CAST(timezone('UTC', timestamp) AS DATE) AS event_date, flow_name, rule_name,
         sum(passed_records) AS passed_records, sum(failed_records) AS failed_records, count(*) AS events
  FROM rule_results GROUP BY ALL
)
SELECT *, {_PERCENT} AS failure_percentage FROM daily"""

FLOW_FAILURE_SUMMARY = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS event_date,
       CASE WHEN json_valid(details) THEN json_extract_string(details, '$.flow_definition.flow_name') END AS flow_name,
       CASE WHEN json_valid(details) THEN json_extract_string(details, '$.flow_progress.status') END AS status,
       count(*) AS events,
       sum(CASE WHEN json_valid(details) THEN CAST(json_extract(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT) END) AS output_rows
FROM pipeline_events WHERE event_type = 'flow_progress' GROUP BY ALL"""

_SLOW = "start_time >= TIMESTAMPTZ '2025-03-25 00:00:00+00' AND total_duration_ms > 5000"

AUDIT_SLOW_QUERIES = f"""
SELECT query_id, user_name, statement_text, total_duration_ms, compilation_duration_ms, execution_duration_ms,
       metrics.cpuTimeMs AS cpu_time_ms, metrics.readBytesFromCache AS read_bytes_from_cache,
       metrics.readBytesFromCloud AS read_bytes_from_cloud,
       CASE WHEN metrics.readBytesFromCache + metrics.readBytesFromCloud <> 0 THEN
         CAST(metrics.readBytesFromCache AS DOUBLE) / (metrics.readBytesFromCache + metrics.readBytesFromCloud) * 100
       END AS cache_hit_ratio
FROM query_log WHERE {_SLOW}
ORDER BY total_duration_ms DESC, query_id LIMIT 100"""

SLOW_QUERY_USERS = f"""
WITH per_user AS (
  SELECT user_name, count(*) AS slow_queries, sum(total_duration_ms) AS total_duration_ms,
         max(total_duration_ms) AS max_duration_ms,
         CAST(coalesce(sum(metrics.readBytesFromCache), 0) AS BIGINT) AS cache_bytes,
         CAST(coalesce(sum(metrics.readBytesFromCloud), 0) AS BIGINT) AS cloud_bytes
  FROM query_log WHERE {_SLOW} GROUP BY user_name
)
SELECT *, CASE WHEN cache_bytes + cloud_bytes <> 0 THEN
            CAST(cache_bytes AS DOUBLE) / (cache_bytes + cloud_bytes) * 100 END AS cache_hit_ratio
FROM per_user"""

_SHARE = "service_name = 'catalog' AND action_name IN ('getShare', 'getTableInShare', 'accessShare')"

AUDIT_SHARE_ACCESS = f"""
SELECT event_time, action_name, request_params['recipient'] AS sharing_recipient,
       request_params['share'] AS share_name, request_params['table'] AS shared_table,
       response.status AS request_status
FROM access_audit WHERE {_SHARE} ORDER BY event_time DESC"""

SHARE_ACCESS_BY_RECIPIENT = f"""
SELECT request_params['recipient'] AS sharing_recipient, request_params['share'] AS share_name,
       request_params['table'] AS shared_table, count(*) AS requests,
       count(*) FILTER (WHERE response.status IS NULL OR response.status <> 'OK') AS failed_requests,
       min(event_time) AS first_access, max(event_time) AS last_access
FROM access_audit WHERE {_SHARE} GROUP BY ALL"""

FAILED_SHARE_REQUESTS = f"""
SELECT event_id, event_time, action_name, user_identity.email AS user_email,
       request_params['recipient'] AS sharing_recipient, request_params['share'] AS share_name,
       response.status AS request_status, response.status_code AS status_code,
       response.error_message AS error_message
FROM access_audit WHERE {_SHARE} AND (response.status IS NULL OR response.status <> 'OK')"""

_EXPIRED = """
FROM storage_files s
WHERE s.modified_at < TIMESTAMPTZ '2025-03-25 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM live_files l WHERE l.file_path = s.file_path)"""

EXPIRED_FILES = f"""
SELECT file_path, table_name, size_bytes, modified_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(modified_at)) / 3600000000) AS BIGINT) AS age_hours
{_EXPIRED}"""

TABLE_STORAGE_SUMMARY = """
WITH marked AS (
  SELECT s.*, EXISTS (SELECT 1 FROM live_files l WHERE l.file_path = s.file_path) AS live
  FROM storage_files s
)
SELECT table_name, count(*) AS files, sum(size_bytes) AS bytes,
       count(*) FILTER (WHERE live) AS live_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE live), 0) AS BIGINT) AS live_bytes,
       count(*) FILTER (WHERE live AND size_bytes < 33554432) AS small_files,
       count(*) FILTER (WHERE NOT live AND modified_at < TIMESTAMPTZ '2025-03-25 00:00:00+00') AS reclaimable_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT live AND modified_at < TIMESTAMPTZ '2025-03-25 00:00:00+00'), 0) AS BIGINT) AS reclaimable_bytes
FROM marked GROUP BY table_name"""

DANGLING_LIVE_FILES = """
SELECT file_path, table_name, table_version, added_at FROM live_files l
WHERE NOT EXISTS (SELECT 1 FROM storage_files s WHERE s.file_path = l.file_path)"""

NIGHTLY_TABLE_UPKEEP = f"""
SELECT file_path, table_name, size_bytes, modified_at
{_EXPIRED} AND s.table_name IN ('gold.fct_orders', 'gold.dim_customers', 'gold.dim_products')"""

CUSTOMER_HEADER_VARIANTS = """
WITH headers AS (SELECT file_path, line AS header FROM customer_landing WHERE line_number = 1),
files AS (
  SELECT file_path, min(landed_at) AS landed_at, count(*) FILTER (WHERE line_number > 1) AS data_lines
  FROM customer_landing GROUP BY file_path
)
SELECT h.header, CAST(len(string_split(h.header, ',')) AS INTEGER) AS column_count, count(*) AS files,
       sum(f.data_lines) AS data_lines, min(f.landed_at) AS first_landed_at
FROM headers h JOIN files f USING (file_path) GROUP BY h.header"""

ORDER_LANDING_QUARANTINE = """
SELECT file_path, line_number,
       CASE WHEN trim(line) = '' THEN 'empty' ELSE 'not_json' END AS reason, line
FROM order_landing
WHERE trim(line) = '' OR NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)"""

RESCUED_FIELD_REPORT = """
WITH fields AS (
  SELECT unnest(json_keys(_rescued_data)) AS field_name, _file_path, _ingestion_ts
  FROM customer_feed WHERE _rescued_data IS NOT NULL AND json_valid(_rescued_data)
)
SELECT field_name, count(*) AS rows, count(DISTINCT _file_path) AS files, min(_ingestion_ts) AS first_ingested_at
FROM fields GROUP BY field_name"""

ORDER_VERSIONS_WITH_CUSTOMER = f"""
WITH {ORDER_HISTORY_CTES},
customer_versions AS (
  SELECT * EXCLUDE (rn), lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS ended FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY {_CUSTOMER_TIES}) AS rn
    FROM customer_feed WHERE {_VALID_EMAIL} AND updated_at IS NOT NULL) WHERE rn = 1
)
SELECT o.order_id, o.__start_at, o.customer_id, o.order_status, o.amount, c.first_name, c.last_name, c.email, c.phone,
       c.updated_at AS customer_start_at
FROM order_history o LEFT JOIN customer_versions c
  ON o.customer_id = c.customer_id AND c.updated_at <= o.__start_at AND (c.ended IS NULL OR c.ended > o.__start_at)"""

ORDER_LIFECYCLE_DURATIONS = f"""
WITH {ORDER_HISTORY_CTES},
states AS (SELECT order_id, __start_at AS began, upper(trim(order_status, ' ')) AS state FROM order_history),
pending AS (SELECT order_id, min(began) FILTER (WHERE state = 'PENDING') AS pending_at FROM states GROUP BY order_id),
reached AS (
  SELECT order_id, any_value(pending_at) AS pending_at, min(began) FILTER (WHERE state = 'SHIPPED' AND began > pending_at) AS shipped_at,
         min(began) FILTER (WHERE state = 'COMPLETED' AND began > pending_at) AS completed_at
  FROM states JOIN pending USING (order_id) GROUP BY order_id
)
SELECT *, CAST(floor((epoch_us(shipped_at) - epoch_us(pending_at)) / 1000000) AS BIGINT) AS seconds_to_shipped,
       CAST(floor((epoch_us(completed_at) - epoch_us(pending_at)) / 1000000) AS BIGINT) AS seconds_to_completed
FROM reached"""

SPEND_SPIKES = """
WITH daily AS (
  SELECT usage_date, sku_name, usage_metadata.cluster_id AS cluster_id, sum(usage_quantity * pricing.default_list_price) AS cost
  FROM billing_usage WHERE billing_origin_product = 'CORE_PLATFORM' AND pricing.default_list_price IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT d.usage_date, d.sku_name, d.cluster_id, d.cost AS total_cost_usd,
         coalesce((SELECT sum(p.cost) FROM daily p WHERE p.sku_name = d.sku_name AND p.cluster_id IS NOT DISTINCT FROM d.cluster_id
                   AND p.usage_date < d.usage_date AND p.usage_date >= d.usage_date - 30), 0) AS prior_cost_usd
  FROM daily d WHERE d.usage_date >= DATE '2025-03-02'
)
SELECT *, CASE WHEN prior_cost_usd > 0 THEN CAST(total_cost_usd AS DOUBLE) / (CAST(prior_cost_usd AS DOUBLE) / 30) END AS spike_ratio
FROM compared"""

# The parts of a statement, each as one text: quoted texts, comments, anything else.
STATEMENT_SHAPES = r"""
WITH parts AS (
  SELECT *, regexp_extract_all(statement_text, '(?s)''(?:[^'']|'''')*(?:''|\z)|--[^\n]*|/\*.*?(?:\*/|\z)|[^''/-]+|.') AS part FROM query_log
),
bare AS (
  SELECT *, array_to_string(list_transform(part, lambda p: CASE WHEN p[1] = '''' THEN '?' WHEN p[:2] IN ('--', '/*') THEN ' ' ELSE p END), '') AS s FROM parts
)
SELECT trim(regexp_replace(lower(regexp_replace(regexp_replace(s, '[0-9]+(\.[0-9]+)?', '?', 'g'), '\?(\s*,\s*\?)+', '?', 'g')), '\s+', ' ', 'g')) AS statement_shape,
       count(*) AS queries, count(DISTINCT user_name) AS users, sum(total_duration_ms) AS total_duration_ms,
       max(total_duration_ms) AS max_duration_ms, max(start_time) AS last_start_time
FROM bare GROUP BY 1"""

RESTATED_MONTHLY_REVENUE = f"""
WITH valid AS (
  SELECT * REPLACE (CAST(amount AS DECIMAL(12,2)) AS amount), date_trunc('month', updated_at) AS month
  FROM order_changes WHERE {_POSITIVE_AMOUNT} AND updated_at IS NOT NULL
),
states AS (
  SELECT 'restated' AS state, * FROM valid
  UNION ALL SELECT 'reported', * FROM valid WHERE _ingestion_ts < month + INTERVAL 1 MONTH
),
latest AS (
  SELECT * FROM states
  QUALIFY row_number() OVER (PARTITION BY state, order_id, month ORDER BY updated_at DESC, {_ORDER_TIES}) = 1
),
taxed AS (SELECT *, CAST(amount * 0.08 AS DECIMAL(10,2)) AS tax, state = 'reported' AS old FROM latest)
SELECT CAST(month AS DATE) AS month, country_code,
       count(*) FILTER (old) AS reported_orders, count(*) FILTER (NOT old) AS restated_orders,
       coalesce(sum(amount) FILTER (old), 0) AS reported_gross, coalesce(sum(amount) FILTER (NOT old), 0) AS restated_gross,
       coalesce(sum(tax) FILTER (old), 0) AS reported_tax, coalesce(sum(tax) FILTER (NOT old), 0) AS restated_tax
FROM taxed GROUP BY ALL"""

DROPPED_CHANGE_IMPACT = f"""
WITH {ORDER_HISTORY_CTES},
dropped AS (
  SELECT order_id, count(*) OVER (PARTITION BY order_id) AS dropped_changes, updated_at AS last_dropped_at, order_status AS dropped_status
  FROM order_changes WHERE NOT {_POSITIVE_AMOUNT} AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, order_status DESC NULLS LAST) = 1
)
SELECT d.*, h.__start_at AS current_start, h.order_status AS current_status, h.amount AS current_amount,
       CASE WHEN h.order_id IS NULL THEN 'missing' WHEN last_dropped_at > h.__start_at THEN 'outdated' ELSE 'superseded' END AS impact
FROM dropped d LEFT JOIN (SELECT * FROM order_history WHERE __end_at IS NULL) h USING (order_id)"""

ORACLE_SQL = {
    "order_versions_with_customer": ORDER_VERSIONS_WITH_CUSTOMER,
    "order_lifecycle_durations": ORDER_LIFECYCLE_DURATIONS,
    "spend_spikes": SPEND_SPIKES,
    "silver_orders_scd2": SILVER_ORDERS_SCD2,
    "stream_orders_scd2": SILVER_ORDERS_SCD2,
    "stream_customers_scd1": SILVER_CUSTOMERS_SCD1,
    "silver_orders_checked_stream": SILVER_ORDERS_CHECKED_STREAM,
    "compact_order_changes": "SELECT * FROM order_changes",
    "orders_latest_scd1": ORDERS_LATEST_SCD1,
    "silver_customers_scd1": SILVER_CUSTOMERS_SCD1,
    "customer_history_scd2": CUSTOMER_HISTORY_SCD2,
    "gold_dim_customers": GOLD_DIM_CUSTOMERS,
    "gold_dim_products": GOLD_DIM_PRODUCTS,
    "gold_fct_orders": GOLD_FCT_ORDERS,
    "clustered_write_fct_orders": GOLD_FCT_ORDERS,
    "masked_fact_orders": MASKED_FACT_ORDERS,
    "daily_revenue_by_country": DAILY_REVENUE_BY_COUNTRY,
    "customer_order_totals": CUSTOMER_ORDER_TOTALS,
    "top_products_by_category": TOP_PRODUCTS_BY_CATEGORY,
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE,
    "campaign_revenue": CAMPAIGN_REVENUE,
    "layer_reconciliation": LAYER_RECONCILIATION,
    "ingestion_volume_by_day": INGESTION_VOLUME_BY_DAY,
    "orders_as_of": ORDERS_AS_OF,
    "order_history_check": ORDER_HISTORY_CHECK,
    "order_status_transitions": ORDER_STATUS_TRANSITIONS,
    "literal_fact_duplicates": LITERAL_FACT_DUPLICATES,
    "order_rule_metrics": ORDER_RULE_METRICS,
    "customer_rule_metrics": CUSTOMER_RULE_METRICS,
    "rule_metrics_per_file": RULE_METRICS_PER_FILE,
    "order_rule_violations": ORDER_RULE_VIOLATIONS,
    "customer_rule_violations": CUSTOMER_RULE_VIOLATIONS,
    "order_reference_gate": ORDER_REFERENCE_GATE,
    "repeated_change_report": REPEATED_CHANGE_REPORT,
    "redelivered_customer_rows": REDELIVERED_CUSTOMER_ROWS,
    "late_order_changes": LATE_ORDER_CHANGES,
    "orphan_fact_rows": ORPHAN_FACT_ROWS,
    "gold_model_tests": GOLD_MODEL_TESTS,
    "mask_email_customers": MASK_EMAIL_CUSTOMERS,
    "mask_phone_customers": MASK_PHONE_CUSTOMERS,
    "sql_mask_functions": SQL_MASK_FUNCTIONS,
    "masked_customer_view": MASKED_CUSTOMER_VIEW,
    "audit_spend": AUDIT_SPEND,
    "spend_daily_totals": SPEND_DAILY_TOTALS,
    "audit_expectations": AUDIT_EXPECTATIONS,
    "expectation_daily_trend": EXPECTATION_DAILY_TREND,
    "flow_failure_summary": FLOW_FAILURE_SUMMARY,
    "audit_slow_queries": AUDIT_SLOW_QUERIES,
    "slow_query_users": SLOW_QUERY_USERS,
    "audit_share_access": AUDIT_SHARE_ACCESS,
    "share_access_by_recipient": SHARE_ACCESS_BY_RECIPIENT,
    "failed_share_requests": FAILED_SHARE_REQUESTS,
    "expired_files": EXPIRED_FILES,
    "table_storage_summary": TABLE_STORAGE_SUMMARY,
    "dangling_live_files": DANGLING_LIVE_FILES,
    "nightly_table_upkeep": NIGHTLY_TABLE_UPKEEP,
    "customer_header_variants": CUSTOMER_HEADER_VARIANTS,
    "order_landing_quarantine": ORDER_LANDING_QUARANTINE,
    "rescued_field_report": RESCUED_FIELD_REPORT,
    "statement_shapes": STATEMENT_SHAPES,
    "restated_monthly_revenue": RESTATED_MONTHLY_REVENUE,
    "dropped_change_impact": DROPPED_CHANGE_IMPACT,
}
