"""Reference SQL (DuckDB dialect) stating what the ERP import queries return."""

import re


_CTES = ['parsed', 'readable_rows', 'new_names', 'partners_after', 'product_ids', 'resolved', 'rejected', 'accepted', 'party_ids', 'orders']


def _chain(feed: str, party: str, prefix: str, customer_rank: int, supplier_rank: int, tag: str = "",
           opening: str = "WITH") -> str:
    """The import as CTEs; ``tag`` prefixes every CTE name so two chains can share a query."""
    num = r"'^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$'"
    sql = f"""
{opening} parsed AS (
  SELECT *,
    coalesce({party} IS NOT NULL AND product IS NOT NULL
      AND regexp_matches(quantity, {num}) AND regexp_matches(unit_price, {num})
      AND regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false) AS readable
  FROM {feed}
),
readable_rows AS (SELECT * FROM parsed WHERE readable),
new_names AS (
  SELECT {party} AS name, min(line_no) AS first_line FROM readable_rows
  WHERE {party} NOT IN (SELECT name FROM partners) GROUP BY {party}
),
partners_after AS (
  SELECT partner_id, name, customer_rank, supplier_rank FROM partners
  UNION ALL
  SELECT (SELECT max(partner_id) FROM partners) + row_number() OVER (ORDER BY first_line),
         name, {customer_rank}, {supplier_rank}
  FROM new_names
),
product_ids AS (SELECT name, min(product_id) AS product_id FROM product_catalog GROUP BY name),
resolved AS (
  SELECT r.line_no, p.product_id FROM readable_rows r JOIN product_ids p ON p.name = r.product
),
rejected AS (
  SELECT line_no, {party}, product, 'bad_value' AS reason FROM parsed WHERE NOT readable
  UNION ALL
  SELECT line_no, {party}, product, 'product_not_found' FROM readable_rows
  WHERE line_no NOT IN (SELECT line_no FROM resolved)
),
accepted AS (
  SELECT r.*, s.product_id, row_number() OVER (ORDER BY r.line_no) AS order_id
  FROM readable_rows r JOIN resolved s USING (line_no)
),
party_ids AS (SELECT name, min(partner_id) AS partner_id FROM partners_after GROUP BY name),
orders AS (
  SELECT a.order_id, printf('{prefix}%05d', a.order_id) AS order_name,
         a.line_no, p.partner_id, CAST(strptime(a.order_date, '%Y-%m-%d') AS DATE) AS date_order,
         a.product_id, a.product, trim(a.quantity) AS qty_text, trim(a.unit_price) AS price_text
  FROM accepted a JOIN party_ids p ON p.name = a.{party}
)
"""
    for name in _CTES:
        sql = re.sub(rf"\b{name}\b", tag + name, sql)
    return sql


PURCHASE_CHAIN = _chain("purchase_feed", "vendor", "P", 0, 1)
SALES_CHAIN = _chain("sales_feed", "customer", "S", 1, 0)

VENDOR_UPSERT_SQL = PURCHASE_CHAIN + "SELECT * FROM partners_after"
CUSTOMER_UPSERT_SQL = SALES_CHAIN + "SELECT * FROM partners_after"
RESOLVE_PURCHASE_PRODUCTS_SQL = PURCHASE_CHAIN + "SELECT * FROM resolved"
REJECTED_PURCHASE_ROWS_SQL = PURCHASE_CHAIN + "SELECT * FROM rejected"
REJECTED_SALES_ROWS_SQL = SALES_CHAIN + "SELECT * FROM rejected"

PURCHASE_ORDERS_SQL = PURCHASE_CHAIN + """
SELECT order_id, order_name, line_no, partner_id, date_order, 'purchase' AS state FROM orders
"""
SALES_ORDERS_SQL = SALES_CHAIN + """
SELECT order_id, order_name, line_no, partner_id, date_order, 'draft' AS state FROM orders
"""

PURCHASE_ORDER_LINES_SQL = PURCHASE_CHAIN + """
SELECT order_id, product_id, CAST(qty_text AS DOUBLE) AS product_qty, CAST(price_text AS DOUBLE) AS price_unit,
       product AS name, 1 AS product_uom
FROM orders
"""
SALES_ORDER_LINES_SQL = SALES_CHAIN + """
SELECT order_id, product_id, CAST(qty_text AS DOUBLE) AS product_uom_qty, CAST(price_text AS DOUBLE) AS price_unit,
       product AS name
FROM orders
"""

GOODS_RECEIPTS_SQL = PURCHASE_CHAIN + """
SELECT order_id AS picking_id, order_name AS origin, product_id, CAST(qty_text AS DOUBLE) AS qty_done,
       'done' AS state
FROM orders
"""

_BILLS = """
, bills AS (
  SELECT order_id AS bill_id, order_name AS invoice_origin, partner_id, date_order AS invoice_date,
         date_order AS invoice_date_due,
         CAST(round(CAST(CAST(qty_text AS DOUBLE) AS DECIMAL(24,8)) * CAST(CAST(price_text AS DOUBLE) AS DECIMAL(24,8)), 2) AS DECIMAL(18,2)) AS amount,
         'posted' AS state
  FROM orders
)
"""
VENDOR_BILLS_SQL = PURCHASE_CHAIN + _BILLS + "SELECT * FROM bills"

_STATUS = """
SELECT p.line_no, coalesce(r.reason, '{accepted}') AS outcome, o.order_name
FROM parsed p LEFT JOIN rejected r USING (line_no) LEFT JOIN orders o USING (line_no)
"""
PURCHASE_IMPORT_STATUS_SQL = PURCHASE_CHAIN + _STATUS.format(accepted="billed")
SALES_IMPORT_STATUS_SQL = SALES_CHAIN + _STATUS.format(accepted="created")
PURCHASE_IMPORT_SQL = PURCHASE_IMPORT_STATUS_SQL
SALES_IMPORT_SQL = SALES_IMPORT_STATUS_SQL

VENDOR_SPEND_SQL = PURCHASE_CHAIN + _BILLS + """
SELECT b.partner_id, p.name, count(*) AS facturas, sum(b.amount) AS monto
FROM bills b JOIN partners_after p USING (partner_id) GROUP BY b.partner_id, p.name
"""

RECEIVED_UNITS_BY_PRODUCT_SQL = PURCHASE_CHAIN + """
SELECT o.product_id, c.name, count(*) AS recepciones, sum(CAST(o.qty_text AS DOUBLE)) AS unidades
FROM orders o JOIN product_catalog c USING (product_id) GROUP BY o.product_id, c.name
"""

PURCHASE_FEED_CSV_ROUNDTRIP_SQL = "SELECT * FROM purchase_feed"

PRODUCT_MARGIN_SQL = (_chain("purchase_feed", "vendor", "P", 0, 1, tag="buy_")
                      + _chain("sales_feed", "customer", "S", 1, 0, tag="sell_", opening=",") + """
, bought AS (
  SELECT product_id, sum(CAST(qty_text AS DOUBLE)) AS comprado,
         sum(CAST(qty_text AS DOUBLE) * CAST(price_text AS DOUBLE)) AS costo
  FROM buy_orders GROUP BY product_id
), sold AS (
  SELECT product_id, sum(CAST(qty_text AS DOUBLE)) AS vendido,
         sum(CAST(qty_text AS DOUBLE) * CAST(price_text AS DOUBLE)) AS venta
  FROM sell_orders GROUP BY product_id
), m AS (
  SELECT coalesce(b.product_id, s.product_id) AS product_id, coalesce(b.comprado, 0) AS comprado,
         CASE WHEN b.comprado <> 0 THEN b.costo / b.comprado END AS costo_medio,
         coalesce(s.vendido, 0) AS vendido,
         CASE WHEN s.vendido <> 0 THEN s.venta / s.vendido END AS precio_medio
  FROM bought b FULL OUTER JOIN sold s USING (product_id)
)
SELECT *, CASE WHEN costo_medio <> 0 THEN (precio_medio - costo_medio) / costo_medio END AS margen FROM m
""")

_BOTH_CHAINS = (_chain("purchase_feed", "vendor", "P", 0, 1, tag="buy_")
                + _chain("sales_feed", "customer", "S", 1, 0, tag="sell_", opening=","))

STOCK_PROJECTION_SQL = _BOTH_CHAINS + """
, moves AS (
  SELECT product_id, date_order AS fecha, CAST(CAST(qty_text AS DOUBLE) AS DECIMAL(28,6)) AS entra, 0 AS sale FROM buy_orders
  UNION ALL SELECT product_id, date_order, 0, CAST(CAST(qty_text AS DOUBLE) AS DECIMAL(28,6)) FROM sell_orders
), days AS (SELECT product_id, fecha, sum(entra) AS entradas, sum(sale) AS salidas FROM moves GROUP BY ALL)
SELECT *, sum(entradas - salidas) OVER (PARTITION BY product_id ORDER BY fecha) AS saldo FROM days
"""

ERP_FEED_FILES_IMPORT_SQL = _BOTH_CHAINS + """
SELECT 'compras' AS feed, row_number() OVER (ORDER BY p.line_no) AS linea, coalesce(r.reason, 'billed') AS outcome, o.order_name
FROM buy_parsed p LEFT JOIN buy_rejected r USING (line_no) LEFT JOIN buy_orders o USING (line_no)
UNION ALL
SELECT 'ventas', row_number() OVER (ORDER BY p.line_no), coalesce(r.reason, 'created'), o.order_name
FROM sell_parsed p LEFT JOIN sell_rejected r USING (line_no) LEFT JOIN sell_orders o USING (line_no)
"""

PARTNER_MERGE_SQL = PURCHASE_CHAIN + r"""
, plain AS (SELECT *, lower(trim(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'))) AS same FROM partners_after)
SELECT partner_id, name, min(partner_id) OVER (PARTITION BY same) AS maestro_id,
       (SELECT count(*) FROM orders o WHERE o.partner_id = plain.partner_id) AS pedidos
FROM plain
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = SALES_CHAIN + """
, items AS (
  SELECT DISTINCT customer, order_date, product FROM sales_feed
  WHERE customer IS NOT NULL AND product IS NOT NULL AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
), holding AS (SELECT product, count(*) AS n FROM items GROUP BY product),
pairs AS (
  SELECT a.product AS producto_a, b.product AS producto_b, count(*) AS cestas
  FROM items a JOIN items b ON a.customer = b.customer AND a.order_date = b.order_date AND a.product < b.product GROUP BY ALL
)
SELECT p.*, cestas / a.n AS confianza_ab, cestas / b.n AS confianza_ba,
       cestas * (SELECT count(*) FROM (SELECT DISTINCT customer, order_date FROM items)) / (a.n * b.n) AS lift
FROM pairs p JOIN holding a ON a.product = producto_a JOIN holding b ON b.product = producto_b
"""

# Units of a product that each order holds, counted through the orders of its side.
_UNIT_SPANS = _BOTH_CHAINS + "".join(f"""
, {side}_units AS (
  SELECT order_id, product_id, date_order, CAST(price_text AS DOUBLE) AS price, CAST(qty_text AS DECIMAL(28,6)) AS units FROM {side}_orders
), {side}_spans AS (
  SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY date_order, order_id) AS last,
         sum(units) OVER (PARTITION BY product_id ORDER BY date_order, order_id) - units AS first,
         sum(units) OVER (PARTITION BY product_id) AS all_units
  FROM {side}_units WHERE units > 0
)""" for side in ("buy", "sell"))

FIFO_COST_OF_SALES_SQL = _UNIT_SPANS + """
, shared AS (
  SELECT s.order_id, b.price, least(b.last, s.last) - greatest(b.first, s.first) AS units
  FROM sell_spans s JOIN buy_spans b ON b.product_id = s.product_id AND b.first < s.last AND s.first < b.last
), covered AS (
  SELECT order_id, CAST(sum(units) AS DOUBLE) AS units, sum(CAST(units AS DOUBLE) * price) AS cost FROM shared GROUP BY order_id
)
SELECT s.order_id, s.product_id, CAST(s.units AS DOUBLE) AS cantidad, coalesce(c.units, 0) AS cubierta,
       coalesce(c.cost, 0) AS costo, coalesce(c.units, 0) * s.price AS ingreso
FROM sell_spans s LEFT JOIN covered c USING (order_id)
"""

SLOW_MOVING_STOCK_SQL = _UNIT_SPANS + """
, sold AS (SELECT product_id, sum(units) AS sold FROM sell_spans GROUP BY product_id),
stock AS (
  SELECT b.*, coalesce(sold, 0) AS sold, CAST(b.last - greatest(b.first, coalesce(sold, 0)) AS DOUBLE) AS remaining,
         (SELECT max(date_order) FROM (SELECT date_order FROM buy_orders UNION ALL SELECT date_order FROM sell_orders)) - date_order AS age
  FROM buy_spans b LEFT JOIN sold USING (product_id) WHERE b.last > coalesce(sold, 0)
)
SELECT product_id, any_value(c.name) AS producto, sum(remaining) AS existencia, sum(remaining * price) AS valor,
       sum(remaining * age) / sum(remaining) AS dias, CAST(any_value(sold) AS DOUBLE) / CAST(any_value(all_units) AS DOUBLE) AS rotacion
FROM stock JOIN product_catalog c USING (product_id) GROUP BY product_id
"""

REPEATED_FEED_ORDERS_SQL = _BOTH_CHAINS + " UNION ALL ".join(f"""
{", rows_said AS (" if feed == "compras" else ""}
SELECT '{feed}' AS feed, line_no, order_name, first_value(order_name) OVER said AS original, row_number() OVER said AS time,
       CAST(round(CAST(CAST(qty_text AS DOUBLE) AS DECIMAL(24,8)) * CAST(CAST(price_text AS DOUBLE) AS DECIMAL(24,8)), 2) AS DECIMAL(18,2)) AS importe
FROM {side}_orders JOIN {side}_accepted a USING (line_no)
WINDOW said AS (PARTITION BY a.{party}, a.product, a.quantity, a.unit_price, a.order_date ORDER BY line_no)
""" for feed, side, party in (("compras", "buy", "vendor"), ("ventas", "sell", "customer"))) + """)
SELECT feed, line_no, order_name, original, importe FROM rows_said WHERE time > 1
"""
