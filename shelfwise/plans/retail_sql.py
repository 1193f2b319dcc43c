"""Reference SQL for the retail jobs, written for DuckDB over the same tables.

Each constant states in plain SQL what one job returns, over views named
``products``, ``stores``, ``transactions`` and ``transaction_feed``. The tests
run them in DuckDB and compare with the Spark jobs. They are written row by
row (no pre-aggregation), as an independent statement of the result.
"""

from __future__ import annotations

# Sale-date layouts in priority order, as DuckDB strptime formats, each with
# the full-text shape it must have (two-digit day and month, four-digit year).
_DATE_FORMATS = (
    ("[A-Za-z]+ [0-9]{2}, [0-9]{4}", "%B %d, %Y"),
    ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
    ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
    ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
    ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%m-%d-%Y"),
)


def _layout(text: str, i: int) -> str:
    shape, fmt = _DATE_FORMATS[i]
    return f"CASE WHEN regexp_full_match({text}, '{shape}') THEN CAST(try_strptime({text}, '{fmt}') AS DATE) END"


def _parsed(text: str) -> str:
    return "coalesce(" + ", ".join(_layout(text, i) for i in range(len(_DATE_FORMATS))) + ")"


def _cents(price: str) -> str:
    return f"CASE WHEN isnan({price}) OR isinf({price}) THEN NULL ELSE CAST(round(CAST({price} AS DOUBLE) * 100) AS BIGINT) END"


def _band(price: str) -> str:
    return (
        f"CASE WHEN {price} IS NULL OR {price} < 0 THEN NULL WHEN {price} < 20 THEN 'Low' "
        f"WHEN {price} <= 100 THEN 'Medium' ELSE 'High' END"
    )


def _money_text(cents: str) -> str:
    return f"CASE WHEN {cents} IS NULL THEN NULL ELSE format('{{:,.2f}}', CAST({cents} AS DOUBLE) / 100) END"


ENRICHED_CTE = f"""
enriched AS (
  SELECT p.product_name, p.category, s.transaction_id, s.quantity,
         {_parsed('s.transaction_date')} AS transaction_date, s.price, st.store_id,
         s.product_id, st.store_name, st.location,
         CAST(s.quantity AS BIGINT) * {_cents('s.price')} AS line_cents
  FROM transactions s
  JOIN products p ON s.product_id = p.product_id
  JOIN stores st ON s.store_id = st.store_id
)"""

_ENRICHED_COLUMNS = "product_name, category, transaction_id, quantity, transaction_date, price, store_id"

_TYPED_FEED = f"""
typed AS (
  SELECT batch_id, file_name, line_no, received_at,
         transaction_id, store_id, product_id,
         CASE WHEN regexp_full_match(quantity, ' *-?[0-9]+ *') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS q,
         CASE WHEN regexp_full_match(price, ' *(-?[0-9]+(\\.[0-9]+)?|NaN) *') THEN TRY_CAST(trim(price) AS FLOAT) END AS p,
         {_parsed('transaction_date')} AS d,
         quantity AS raw_quantity, price AS raw_price, transaction_date AS raw_date,
         CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_day
  FROM transaction_feed
), checked AS (
  SELECT *,
         CASE WHEN raw_quantity IS NOT NULL AND q IS NULL THEN 'quantity'
              WHEN raw_price IS NOT NULL AND p IS NULL THEN 'price'
              WHEN raw_date IS NOT NULL AND d IS NULL THEN 'transaction_date' END AS reject_reason
  FROM typed
), kept AS (
  SELECT * FROM checked WHERE reject_reason IS NULL
)"""

ENRICHED_SALES_SQL = f"WITH {ENRICHED_CTE} SELECT {_ENRICHED_COLUMNS} FROM enriched"

ENRICHED_STORE_DETAILS_SQL = f"""WITH {ENRICHED_CTE}
SELECT transaction_id, store_name, location, product_name, category, quantity, transaction_date, price FROM enriched"""

JOIN_PRODUCTS_SQL = """
SELECT s.transaction_id, s.store_id, s.product_id, s.quantity, s.transaction_date, s.price, p.product_name, p.category
FROM transactions s JOIN products p ON s.product_id = p.product_id"""

JOIN_STORES_SQL = """
SELECT s.transaction_id, s.store_id, s.product_id, s.quantity, s.transaction_date, s.price
FROM transactions s JOIN stores st ON s.store_id = st.store_id"""

LINE_REVENUE_SQL = f"""WITH {ENRICHED_CTE}
SELECT {_ENRICHED_COLUMNS}, CAST(line_cents AS DOUBLE) / 100 AS line_revenue FROM enriched"""

PRICE_BANDS_SQL = f"SELECT transaction_id, price, {_band('price')} AS price_category FROM transactions"

INVALID_PRICES_SQL = f"""WITH {ENRICHED_CTE}
SELECT {_ENRICHED_COLUMNS}, CASE WHEN price IS NULL THEN 'null_price' ELSE 'negative_price' END AS reason
FROM enriched WHERE price IS NULL OR price < 0"""

ORPHAN_SALES_SQL = """
SELECT s.*, NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id) AS missing_product,
            NOT EXISTS (SELECT 1 FROM stores st WHERE st.store_id = s.store_id) AS missing_store
FROM transactions s
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
   OR NOT EXISTS (SELECT 1 FROM stores st WHERE st.store_id = s.store_id)"""

JOIN_COVERAGE_SUMMARY_SQL = """
WITH flags AS (
  SELECT NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id) AS np,
         NOT EXISTS (SELECT 1 FROM stores st WHERE st.store_id = s.store_id) AS ns
  FROM transactions s
)
SELECT CAST(count(*) AS BIGINT) AS sale_rows,
       CAST(count(*) FILTER (WHERE np) AS BIGINT) AS no_product,
       CAST(count(*) FILTER (WHERE ns) AS BIGINT) AS no_store,
       CAST(count(*) FILTER (WHERE np OR ns) AS BIGINT) AS no_match,
       CAST(count(*) FILTER (WHERE NOT np AND NOT ns) AS BIGINT) AS matched_sales,
       CAST((SELECT count(*) FROM transactions s JOIN products p ON s.product_id = p.product_id
             JOIN stores st ON s.store_id = st.store_id) AS BIGINT) AS enriched_rows
FROM flags"""

REVENUE_BY_STORE_CATEGORY_SQL = f"""WITH {ENRICHED_CTE}
SELECT store_id, category, CAST(sum(line_cents) AS DOUBLE) / 100 AS total_revenue FROM enriched GROUP BY store_id, category"""

REVENUE_FORMATTED_SQL = f"""WITH {ENRICHED_CTE}
SELECT store_id, category, {_money_text('sum(line_cents)')} AS total_revenue FROM enriched GROUP BY store_id, category"""

REVENUE_BY_STORE_CATEGORY_DEDUP_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM transactions), p AS (SELECT DISTINCT * FROM products), st AS (SELECT DISTINCT * FROM stores)
SELECT st.store_id, p.category, CAST(sum(CAST(s.quantity AS BIGINT) * {_cents('s.price')}) AS DOUBLE) / 100 AS total_revenue
FROM s JOIN p ON s.product_id = p.product_id JOIN st ON s.store_id = st.store_id
GROUP BY st.store_id, p.category"""

MONTHLY_QUANTITY_SQL = f"""WITH {ENRICHED_CTE}
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month, category,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold
FROM enriched GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""WITH {ENRICHED_CTE}
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month, category,
       CAST(sum(line_cents) AS DOUBLE) / 100 AS revenue
FROM enriched GROUP BY 1, 2, 3"""

REVENUE_BY_STORE_SQL = f"""WITH {ENRICHED_CTE}
SELECT store_id, CAST(sum(line_cents) AS DOUBLE) / 100 AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS sale_lines
FROM enriched GROUP BY store_id"""

REVENUE_BY_CATEGORY_SQL = f"""WITH {ENRICHED_CTE}
SELECT category, CAST(sum(line_cents) AS DOUBLE) / 100 AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS sale_lines
FROM enriched GROUP BY category"""

REVENUE_BY_LOCATION_SQL = f"""WITH {ENRICHED_CTE}
SELECT location, CAST(sum(line_cents) AS DOUBLE) / 100 AS revenue, CAST(count(DISTINCT store_id) AS BIGINT) AS stores
FROM enriched GROUP BY location"""

REVENUE_ROLLUP_SQL = f"""WITH {ENRICHED_CTE}
SELECT CAST(CASE grouping(store_id, category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       store_id, category, CAST(sum(line_cents) AS DOUBLE) / 100 AS revenue
FROM enriched GROUP BY GROUPING SETS ((store_id, category), (store_id), ())"""

PRICE_BAND_SUMMARY_SQL = f"""WITH {ENRICHED_CTE}
SELECT category, {_band('price')} AS price_category, CAST(count(*) AS BIGINT) AS sale_lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_cents) AS DOUBLE) / 100 AS revenue
FROM enriched GROUP BY 1, 2"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH {ENRICHED_CTE}, per_product AS (
  SELECT category, product_id, sum(line_cents) AS cents FROM enriched GROUP BY category, product_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY cents DESC, product_id ASC) AS rnk
  FROM per_product WHERE cents IS NOT NULL
)
SELECT category, CAST(rnk AS INTEGER) AS rank, product_id, CAST(cents AS DOUBLE) / 100 AS revenue FROM ranked WHERE rnk <= 10"""

STORE_REVENUE_RANK_SQL = f"""WITH {ENRICHED_CTE}, per_store AS (
  SELECT location, store_id, sum(line_cents) AS cents FROM enriched GROUP BY location, store_id
)
SELECT location, store_id, CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST(rank() OVER (PARTITION BY location ORDER BY cents DESC) AS INTEGER) AS rank
FROM per_store WHERE cents IS NOT NULL"""

CATEGORY_REVENUE_SHARE_BY_STORE_SQL = f"""WITH {ENRICHED_CTE}, g AS (
  SELECT store_id, category, sum(line_cents) AS cents FROM enriched GROUP BY store_id, category
), t AS (SELECT store_id, sum(line_cents) AS store_cents FROM enriched GROUP BY store_id)
SELECT g.store_id, g.category, CAST(g.cents AS DOUBLE) / 100 AS revenue,
       CASE WHEN t.store_cents <> 0 THEN CAST(g.cents AS DOUBLE) / CAST(t.store_cents AS DOUBLE) END AS share
FROM g JOIN t ON g.store_id = t.store_id"""

DAILY_QUANTITY_BY_STORE_SQL = f"""WITH {ENRICHED_CTE}
SELECT store_id, transaction_date AS sale_date, CAST(sum(quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS sale_lines
FROM enriched WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""

_MONTHLY_DATED = f"""{ENRICHED_CTE}, monthly AS (
  SELECT category, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
  FROM enriched WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3
)"""

CUMULATIVE_MONTHLY_QUANTITY_SQL = f"""WITH {_MONTHLY_DATED}
SELECT a.category, a.year, a.month, a.quantity,
       CAST((SELECT sum(b.quantity) FROM monthly b WHERE b.category IS NOT DISTINCT FROM a.category
             AND b.year * 12 + b.month <= a.year * 12 + a.month) AS BIGINT) AS cumulative_quantity
FROM monthly a"""

MONTH_OVER_MONTH_QUANTITY_CHANGE_SQL = f"""WITH {_MONTHLY_DATED}
SELECT a.category, a.year, a.month, a.quantity, b.quantity AS previous_quantity, a.quantity - b.quantity AS change
FROM monthly a LEFT JOIN monthly b
  ON b.category IS NOT DISTINCT FROM a.category AND b.year * 12 + b.month = a.year * 12 + a.month - 1"""

PRODUCT_PRICE_STATS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS sale_rows, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS avg_price, CAST(count(DISTINCT price) AS BIGINT) AS distinct_prices
FROM transactions WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY product_id"""

PRICE_OUTLIERS_SQL = """
WITH m AS (
  SELECT product_id, median(CAST(price AS DOUBLE)) AS median_price FROM transactions
  WHERE product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) GROUP BY product_id
)
SELECT s.transaction_id, s.product_id, s.price, m.median_price
FROM transactions s JOIN m ON s.product_id = m.product_id WHERE s.price > 3 * m.median_price AND NOT isnan(s.price)"""

STORE_SHARE_OF_SALES_SQL = """
SELECT store_id, CAST(count(*) AS BIGINT) AS sale_rows,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM transactions) AS share,
       EXISTS (SELECT 1 FROM stores st WHERE st.store_id = s.store_id) AS known
FROM transactions s GROUP BY store_id"""

STORE_ACTIVITY_SPAN_SQL = f"""
WITH d AS (
  SELECT store_id, {_parsed('transaction_date')} AS sale_date FROM transactions s
  WHERE EXISTS (SELECT 1 FROM stores st WHERE st.store_id = s.store_id)
)
SELECT store_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       CAST(count(DISTINCT sale_date) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS sale_rows
FROM d GROUP BY store_id"""

STANDARDIZE_DATES_SQL = f"""
SELECT transaction_id, store_id, product_id, quantity, {_parsed('transaction_date')} AS transaction_date, price FROM transactions"""

PARSE_DATE_PATTERN_SQL = f"SELECT transaction_id, transaction_date, {_layout('transaction_date', 1)} AS iso_date FROM transactions"

DATE_PARTS_SQL = f"""
WITH d AS (SELECT transaction_id, {_parsed('transaction_date')} AS sale_date FROM transactions)
SELECT transaction_id, sale_date, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month FROM d"""

_LAYOUT_READINGS = (
    "WITH r AS (SELECT transaction_date AS t, "
    + ", ".join(f"{_layout('transaction_date', i)} AS d{i + 1}" for i in range(len(_DATE_FORMATS)))
    + " FROM transactions), c AS (SELECT *, CASE "
    + " ".join(f"WHEN d{i + 1} IS NOT NULL THEN {i + 1}" for i in range(len(_DATE_FORMATS)))
    + " END AS k FROM r), a AS (SELECT *, CASE k "
    + " ".join(
        f"WHEN {i + 1} THEN coalesce("
        + ", ".join(f"CASE WHEN d{j + 1} <> d{i + 1} THEN d{j + 1} END" for j in range(i + 1, len(_DATE_FORMATS)))
        + ")"
        for i in range(len(_DATE_FORMATS) - 1)
    )
    + " END AS other, coalesce(d1, d2, d3, d4, d5, d6) AS chosen FROM c)"
)

DATE_FORMAT_PROFILE_SQL = (
    _LAYOUT_READINGS
    + ", classes(layout, k) AS (VALUES "
    + ", ".join(f"('{name}', {i + 1})" for i, name in enumerate(
        ["MMMM dd, yyyy", "yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd-MM-yyyy", "MM-dd-yyyy", "unparseable", "null"]))
    + "), tagged AS (SELECT CASE WHEN t IS NULL THEN 8 WHEN k IS NULL THEN 7 ELSE k END AS k, other FROM a) "
    + "SELECT c.layout, CAST(count(t.k) AS BIGINT) AS rows, CAST(count(t.other) AS BIGINT) AS ambiguous_rows "
    + "FROM classes c LEFT JOIN tagged t ON t.k = c.k GROUP BY c.layout"
)

AMBIGUOUS_DATES_SQL = (
    _LAYOUT_READINGS
    + " SELECT t AS transaction_date, any_value(chosen) AS chosen_date, any_value(other) AS other_date, "
    + "CAST(count(*) AS BIGINT) AS rows FROM a WHERE other IS NOT NULL GROUP BY t"
)

NULL_ROWS_SQL = "SELECT * FROM transactions WHERE price IS NULL"

NULL_PROFILE_SQL = """
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, null_count > 0 AS has_nulls FROM (
  SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count FROM transactions
  UNION ALL SELECT 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM transactions
  UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM transactions
  UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM transactions
  UNION ALL SELECT 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM transactions
  UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM transactions)"""

NULL_PROFILE_SUBSET_SQL = """
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, null_count > 0 AS has_nulls FROM (
  SELECT 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_count FROM products
  UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL) FROM products)"""

DUPLICATE_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS BIGINT) AS distinct_count,
       count(*) > (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS has_duplicates
FROM transactions"""

DUPLICATE_SUMMARY_SUBSET_SQL = """
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_count AS BIGINT) AS distinct_count,
       row_count > distinct_count AS has_duplicates FROM (
  SELECT 'products' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)) AS distinct_count FROM products
  UNION ALL SELECT 'stores', count(*), (SELECT count(*) FROM (SELECT DISTINCT store_id FROM stores)) FROM stores
  UNION ALL SELECT 'transactions', count(*), (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM transactions)) FROM transactions)"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT store_id, product_id FROM transactions"

DEDUPLICATE_SQL = "SELECT DISTINCT * FROM transactions"

DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'products' AS table_name, product_id AS key_value, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM products q WHERE q.product_id = p.product_id)) AS BIGINT) AS versions
FROM products p WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'stores', store_id, CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM stores q WHERE q.store_id = s.store_id)) AS BIGINT)
FROM stores s WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1"""

CATEGORY_TEXT_VARIANTS_SQL = """
WITH labels AS (
  SELECT category, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS normalized, CAST(count(*) AS BIGINT) AS product_rows
  FROM products WHERE category IS NOT NULL GROUP BY category
)
SELECT normalized, category, product_rows FROM labels
WHERE normalized IN (SELECT normalized FROM labels GROUP BY normalized HAVING count(*) > 1)"""

COLUMN_PROFILE_SQL = """
SELECT 'transaction_id' AS column_name, CAST(count(transaction_id) AS BIGINT) AS non_null, CAST(count(DISTINCT transaction_id) AS BIGINT) AS distinct_values FROM transactions
UNION ALL SELECT 'store_id', CAST(count(store_id) AS BIGINT), CAST(count(DISTINCT store_id) AS BIGINT) FROM transactions
UNION ALL SELECT 'product_id', CAST(count(product_id) AS BIGINT), CAST(count(DISTINCT product_id) AS BIGINT) FROM transactions
UNION ALL SELECT 'quantity', CAST(count(quantity) AS BIGINT), CAST(count(DISTINCT quantity) AS BIGINT) FROM transactions
UNION ALL SELECT 'transaction_date', CAST(count(transaction_date) AS BIGINT), CAST(count(DISTINCT transaction_date) AS BIGINT) FROM transactions
UNION ALL SELECT 'price', CAST(count(price) AS BIGINT), CAST(count(DISTINCT price) AS BIGINT) FROM transactions"""


def _profile(table: str, columns: tuple[str, ...]) -> str:
    key = columns[0]
    parts = []
    for c in columns:
        key_dups = (
            f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))"
            if c == key
            else "NULL"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
            f"CAST((SELECT count(*) FROM {table}) AS BIGINT) AS row_count, "
            f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows, "
            f"CAST({key_dups} AS BIGINT) AS key_duplicates FROM {table}"
        )
    return " UNION ALL ".join(parts)


INPUT_QUALITY_REPORT_SQL = (
    "SELECT table_name, column_name, null_count, null_count > 0 AS has_nulls, row_count, distinct_rows, "
    "row_count > distinct_rows AS has_duplicates, key_duplicates FROM ("
    + " UNION ALL ".join(
        [
            _profile("products", ("product_id", "product_name", "category")),
            _profile("stores", ("store_id", "store_name", "location")),
            _profile("transactions", ("transaction_id", "store_id", "product_id", "quantity", "transaction_date", "price")),
        ]
    )
    + ")"
)

ENFORCE_TYPES_SQL = f"""WITH {_TYPED_FEED}
SELECT column_name, target_type, CAST(n - nulls - failed AS BIGINT) AS converted_values, CAST(failed AS BIGINT) AS failed_values,
       CAST(nulls AS BIGINT) AS null_values FROM (
  SELECT 'transaction_id' AS column_name, 'string' AS target_type, count(*) AS n, count(*) FILTER (WHERE transaction_id IS NULL) AS nulls, 0 AS failed FROM typed
  UNION ALL SELECT 'store_id', 'string', count(*), count(*) FILTER (WHERE store_id IS NULL), 0 FROM typed
  UNION ALL SELECT 'product_id', 'string', count(*), count(*) FILTER (WHERE product_id IS NULL), 0 FROM typed
  UNION ALL SELECT 'quantity', 'int', count(*), count(*) FILTER (WHERE raw_quantity IS NULL), count(*) FILTER (WHERE raw_quantity IS NOT NULL AND q IS NULL) FROM typed
  UNION ALL SELECT 'transaction_date', 'date', count(*), count(*) FILTER (WHERE raw_date IS NULL), count(*) FILTER (WHERE raw_date IS NOT NULL AND d IS NULL) FROM typed
  UNION ALL SELECT 'price', 'float', count(*), count(*) FILTER (WHERE raw_price IS NULL), count(*) FILTER (WHERE raw_price IS NOT NULL AND p IS NULL) FROM typed)"""

FEED_VALIDATE_QUARANTINE_SQL = f"""WITH {_TYPED_FEED}
SELECT batch_id, line_no, received_at, transaction_id, store_id, product_id, q AS quantity, d AS transaction_date, p AS price, reject_reason
FROM checked"""

FEED_TYPED_ROWS_SQL = f"""WITH {_TYPED_FEED}
SELECT batch_id, line_no, received_at, transaction_id, store_id, product_id, q AS quantity, d AS transaction_date, p AS price
FROM kept"""

FEED_BATCH_QUALITY_SQL = f"""WITH {_TYPED_FEED}, ordered AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id, store_id, product_id, raw_quantity, raw_date, raw_price ORDER BY batch_id, line_no) AS occurrence
  FROM checked
)
SELECT batch_id, any_value(file_name) AS file_name, any_value(received_at) AS received_at,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT) AS rejected_rows,
       CAST(count(*) FILTER (WHERE transaction_id = 'transaction_id' AND store_id = 'store_id' AND product_id = 'product_id'
            AND raw_quantity = 'quantity' AND raw_date = 'transaction_date' AND raw_price = 'price') AS BIGINT) AS header_lines,
       CAST(count(*) FILTER (WHERE occurrence > 1) AS BIGINT) AS resent_lines,
       CAST(count(*) FILTER (WHERE reject_reason IS NULL AND d < received_day - 2) AS BIGINT) AS late_rows
FROM ordered GROUP BY batch_id"""

FEED_CHANGE_AUDIT_SQL = f"""WITH {_TYPED_FEED}
SELECT k.batch_id, k.line_no, k.transaction_id,
       list_filter([CASE WHEN h.store_id IS DISTINCT FROM k.store_id THEN 'store_id' END,
                    CASE WHEN h.product_id IS DISTINCT FROM k.product_id THEN 'product_id' END,
                    CASE WHEN h.quantity IS DISTINCT FROM k.q THEN 'quantity' END,
                    CASE WHEN h.price IS DISTINCT FROM k.p THEN 'price' END], lambda x: x IS NOT NULL) AS changed_columns,
       h.quantity AS old_quantity, k.q AS new_quantity, h.price AS old_price, k.p AS new_price
FROM kept k JOIN transactions h ON h.transaction_id = k.transaction_id
WHERE h.store_id IS DISTINCT FROM k.store_id OR h.product_id IS DISTINCT FROM k.product_id
   OR h.quantity IS DISTINCT FROM k.q OR h.price IS DISTINCT FROM k.p"""

FEED_UPSERT_TRANSACTIONS_SQL = f"""WITH {_TYPED_FEED}, newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC, line_no DESC) AS rn
                 FROM kept WHERE transaction_id IS NOT NULL) WHERE rn = 1
)
SELECT transaction_id, store_id, product_id, quantity, transaction_date, price, 'history' AS source
FROM transactions h WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.transaction_id = h.transaction_id)
UNION ALL
SELECT transaction_id, store_id, product_id, q, raw_date, p, 'feed' FROM newest
UNION ALL
SELECT transaction_id, store_id, product_id, q, raw_date, p, 'feed' FROM kept WHERE transaction_id IS NULL"""

STREAM_LATE_ROWS_SQL = f"""WITH {_TYPED_FEED}
SELECT batch_id, line_no, received_at, store_id, transaction_id, d AS sale_date, CAST(received_day - d AS INTEGER) AS days_late
FROM kept WHERE d < received_day - 7"""

STREAM_FEED_REVENUE_BY_STORE_DAY_SQL = f"""WITH {_TYPED_FEED}
SELECT store_id, d AS sale_date, CAST(sum(CAST(q AS BIGINT) * {_cents('p')}) AS DOUBLE) / 100 AS revenue,
       CAST(sum(q) AS BIGINT) AS units
FROM kept WHERE d IS NOT NULL AND d >= received_day - 7 GROUP BY store_id, d"""

STREAM_FEED_DEDUP_SQL = """
SELECT * FROM transaction_feed r
WHERE r.transaction_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM transaction_feed s
  WHERE s.transaction_id = r.transaction_id
    AND (s.batch_id < r.batch_id OR (s.batch_id = r.batch_id AND s.line_no < r.line_no))
    AND s.received_at >= r.received_at - INTERVAL 72 HOUR)"""

STREAM_MONTHLY_QUANTITY_SQL = f"""WITH {_TYPED_FEED}
SELECT CAST(year(k.d) AS INTEGER) AS year, CAST(month(k.d) AS INTEGER) AS month, p.category,
       CAST(sum(k.q) AS BIGINT) AS total_quantity_sold
FROM kept k JOIN products p ON k.product_id = p.product_id JOIN stores st ON k.store_id = st.store_id
GROUP BY 1, 2, 3"""

SINK_PARQUET_PARTITIONED_SQL = f"""WITH {ENRICHED_CTE}
SELECT category, transaction_date, CAST(count(*) AS BIGINT) AS rows FROM enriched GROUP BY 1, 2"""

SCAN_PARQUET_PARTITIONED_SQL = f"""WITH {ENRICHED_CTE}
SELECT product_name, transaction_id, quantity, price, store_id, category, transaction_date FROM enriched"""

BANDED_KEPT_ROWS_SQL = f"""WITH {ENRICHED_CTE}
SELECT {_ENRICHED_COLUMNS}, {_band('price')} AS price_category FROM enriched WHERE price IS NOT NULL AND NOT price < 0"""

SCAN_CSV_UNTYPED_SQL = "SELECT nullif(store_id, '') AS store_id, nullif(store_name, '') AS store_name, nullif(location, '') AS location FROM stores"

SCAN_CSV_TYPED_SQL = """
SELECT nullif(transaction_id, '') AS transaction_id, nullif(store_id, '') AS store_id, nullif(product_id, '') AS product_id,
       CASE WHEN regexp_full_match(quantity, ' *-?[0-9]+ *') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
       nullif(transaction_date, '') AS transaction_date,
       CASE WHEN regexp_full_match(price, ' *(-?[0-9]+(\\.[0-9]+)?|NaN) *') THEN TRY_CAST(trim(price) AS FLOAT) END AS price
FROM transaction_feed"""

PRICE_KEYING_ERRORS_SQL = """
WITH m AS (
  SELECT product_id, median(CAST(price AS DOUBLE)) AS median_price FROM transactions
  WHERE product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) GROUP BY product_id
)
SELECT s.transaction_id, s.product_id, s.price, m.median_price, CAST(s.price AS DOUBLE) / 100 AS corrected_price
FROM transactions s JOIN m ON s.product_id = m.product_id
WHERE m.median_price > 0 AND s.price / m.median_price BETWEEN 50 AND 200"""

FEED_REJECTS_BY_REASON_SQL = f"""WITH {_TYPED_FEED}
SELECT batch_id, file_name, reject_reason, CAST(count(*) AS BIGINT) AS rows
FROM checked WHERE reject_reason IS NOT NULL GROUP BY 1, 2, 3"""

LATE_SALES_BY_STORE_SQL = f"""WITH {_TYPED_FEED}
SELECT store_id, CAST(count(*) AS BIGINT) AS dated_lines, CAST(count(*) FILTER (WHERE d < received_day - 7) AS BIGINT) AS late_lines,
       count(*) FILTER (WHERE d < received_day - 7) / CAST(count(*) AS DOUBLE) AS late_share
FROM kept WHERE d IS NOT NULL GROUP BY store_id"""

WEEKDAY_REVENUE_BY_CATEGORY_SQL = f"""WITH {ENRICHED_CTE}
SELECT category, CAST(isodow(transaction_date) AS INTEGER) AS weekday, CAST(sum(line_cents) AS DOUBLE) / 100 AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS sale_lines
FROM enriched WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""

LATE_SALES_BY_WEEK_SQL = f"""WITH {_TYPED_FEED}
SELECT store_id, CAST(date_trunc('week', received_day) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS dated_lines,
       CAST(count(*) FILTER (WHERE d < received_day - 7) AS BIGINT) AS late_lines,
       count(*) FILTER (WHERE d < received_day - 7) / CAST(count(*) AS DOUBLE) AS late_share
FROM kept WHERE d IS NOT NULL GROUP BY 1, 2"""

CLEAN_PRODUCT_MASTER_SQL = """
WITH labelled AS (
  SELECT *, regexp_replace(category, '^\\s+|\\s+$', '', 'g') AS label FROM products
), spelled AS (
  SELECT lower(label) AS key, label, row_number() OVER (PARTITION BY lower(label) ORDER BY count(*) DESC, label) AS place
  FROM labelled WHERE label IS NOT NULL GROUP BY label
), picked AS (
  SELECT product_id, product_name, label,
         row_number() OVER (PARTITION BY product_id ORDER BY category IS NULL, product_name IS NULL, product_name, category) AS place
  FROM labelled WHERE product_id IS NOT NULL
), versions AS (
  SELECT product_id, CAST(count(*) AS BIGINT) AS versions FROM (SELECT DISTINCT * FROM products) GROUP BY product_id
)
SELECT p.product_id, p.product_name, s.label AS category, v.versions
FROM picked p JOIN versions v ON v.product_id = p.product_id LEFT JOIN spelled s ON s.key = lower(p.label) AND s.place = 1
WHERE p.place = 1"""


def _monthly_total(sales: str) -> str:
    return f"""SELECT CAST(year({_parsed('s.transaction_date')}) AS INTEGER) AS year, CAST(month({_parsed('s.transaction_date')}) AS INTEGER) AS month,
       p.category, CAST(sum(s.quantity) AS BIGINT) AS total
  FROM {sales} s JOIN products p ON s.product_id = p.product_id JOIN stores st ON s.store_id = st.store_id GROUP BY 1, 2, 3"""


MONTHLY_REPORT_RESTATEMENT_SQL = f"""
WITH merged AS ({FEED_UPSERT_TRANSACTIONS_SQL}), before AS ({_monthly_total('transactions')}), after AS ({_monthly_total('merged')})
SELECT coalesce(b.year, a.year) AS year, coalesce(b.month, a.month) AS month, coalesce(b.category, a.category) AS category,
       b.total AS old_quantity, a.total AS new_quantity, coalesce(a.total, 0) - coalesce(b.total, 0) AS change
FROM before b FULL JOIN after a
  ON b.year IS NOT DISTINCT FROM a.year AND b.month IS NOT DISTINCT FROM a.month AND b.category IS NOT DISTINCT FROM a.category
WHERE b.total IS DISTINCT FROM a.total"""

_DATED_PRICES = f"""priced AS (
  SELECT product_id, {_parsed('transaction_date')} AS day, quantity, price FROM transactions
  WHERE product_id IS NOT NULL AND {_parsed('transaction_date')} IS NOT NULL AND price > 0 AND NOT isnan(price)
)"""

FEED_LAST_KNOWN_PRICE_SQL = f"""WITH {_TYPED_FEED}, {_DATED_PRICES},
daily AS (SELECT product_id, day, max(price) AS price FROM priced GROUP BY product_id, day)
SELECT k.batch_id, k.line_no, k.product_id, k.d AS sale_date, k.p AS price, h.day AS last_sale_date, h.price AS last_price
FROM kept k ASOF LEFT JOIN daily h ON k.product_id = h.product_id AND k.d > h.day"""

PRICE_CUT_EFFECT_SQL = f"""WITH {_DATED_PRICES},
usual AS (SELECT product_id, median(CAST(price AS DOUBLE)) AS usual_price FROM priced GROUP BY product_id),
days AS (
  SELECT product_id, day, usual_price, max(CAST(price AS DOUBLE)) < usual_price AS cut,
         row_number() OVER (PARTITION BY product_id ORDER BY day) AS nth
  FROM priced JOIN usual USING (product_id) GROUP BY product_id, day, usual_price
),
cuts AS (
  SELECT product_id, usual_price, min(day) AS first_day, max(day) AS last_day
  FROM (SELECT *, nth - row_number() OVER (PARTITION BY product_id ORDER BY day) AS run FROM days WHERE cut)
  GROUP BY product_id, usual_price, run
)
SELECT c.product_id, c.first_day, c.last_day, c.usual_price,
       CAST(coalesce(sum(p.quantity) FILTER (p.day >= c.first_day), 0) AS BIGINT) AS cut_units,
       CAST(coalesce(sum(p.quantity) FILTER (p.day < c.first_day), 0) AS BIGINT) AS units_before
FROM cuts c JOIN priced p ON p.product_id = c.product_id AND p.day <= c.last_day
  AND p.day >= c.first_day - CAST(c.last_day - c.first_day + 1 AS INTEGER)
GROUP BY ALL"""

STORE_LIKE_FOR_LIKE_REVENUE_SQL = f"""WITH {ENRICHED_CTE},
daily AS (SELECT store_id, transaction_date AS day, sum(line_cents) AS cents FROM enriched WHERE transaction_date IS NOT NULL GROUP BY ALL),
sums AS (
  SELECT d.store_id, d.day AS sale_date,
         sum(o.cents) FILTER (o.day > d.day - 28) / 100.0 AS revenue_28d,
         sum(o.cents) FILTER (o.day <= d.day - 364) / 100.0 AS revenue_28d_year_ago
  FROM daily d JOIN daily o ON o.store_id = d.store_id AND o.day <= d.day AND o.day > d.day - 392
  GROUP BY d.store_id, d.day
)
SELECT *, CASE WHEN revenue_28d_year_ago > 0 THEN revenue_28d / revenue_28d_year_ago END AS ratio FROM sums"""

# Exact counts; the job's estimates are exact too below 1,000 products.
STORE_ASSORTMENT_OVERLAP_SQL = """
WITH sold AS (SELECT DISTINCT store_id, product_id FROM transactions WHERE store_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.store_id AS store_a, b.store_id AS store_b FROM stores a JOIN stores b ON a.location = b.location AND a.store_id < b.store_id
  WHERE a.store_id IN (SELECT store_id FROM sold) AND b.store_id IN (SELECT store_id FROM sold)
)
SELECT store_a, store_b,
       CAST((SELECT count(*) FROM sold x JOIN sold y USING (product_id) WHERE x.store_id = store_a AND y.store_id = store_b) AS BIGINT) AS common_products,
       CAST((SELECT count(DISTINCT product_id) FROM sold WHERE store_id IN (store_a, store_b)) AS BIGINT) AS all_products
FROM pairs"""

USER_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, FALSE) AS starts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(*) FILTER (event_type = 'purchase') AS BIGINT) AS purchase_count
FROM numbered GROUP BY user_id, number"""

PURCHASES_AFTER_CLICK_SQL = """
SELECT c.user_id, c.event_id AS click_id, c.ts AS click_ts, p.event_id AS purchase_id, p.ts AS purchase_ts, p.value AS purchase_value
FROM events c JOIN events p ON p.user_id = c.user_id AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 60 MINUTE
WHERE c.event_type = 'click' AND p.event_type = 'purchase'"""
