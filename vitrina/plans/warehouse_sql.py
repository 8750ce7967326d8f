"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

The tests run these over the same Parquet tables, registered as views under their
table names, and compare the results with the Spark jobs. Each constant is one query;
they share the ``WITH`` chain below, written the plain way (window functions over the
whole table), which is fine for a check but not how the jobs scale.
"""

# Clean rows, refusal rules, loaded rows and the five dimensions.
STAR_CHAIN = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id, purchase_date, customer_id, customer_gender, customer_age, product_name,
                   product_category, product_price, quantity, order_total, payment_method, shipping_region
      ORDER BY source_file, line_no) AS copy_no
  FROM store_orders
),
clean AS (
  SELECT coalesce(order_id, 0) AS order_id,
         coalesce(purchase_date, '0') AS purchase_date,
         coalesce(customer_id, 0) AS customer_id,
         coalesce(customer_gender, '0') AS customer_gender,
         coalesce(customer_age, 0) AS customer_age,
         coalesce(product_name, '0') AS product_name,
         coalesce(product_category, '0') AS product_category,
         coalesce(product_price, 0) AS product_price,
         coalesce(quantity, 0) AS quantity,
         coalesce(order_total, 0) AS order_total,
         coalesce(payment_method, '0') AS payment_method,
         coalesce(shipping_region, '0') AS shipping_region,
         CASE WHEN regexp_full_match(coalesce(purchase_date, '0'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(purchase_date, '%d/%m/%Y') AS DATE) END AS fecha,
         source_file, line_no
  FROM ranked WHERE copy_no = 1
),
marked AS (
  SELECT *, CASE WHEN fecha IS NULL THEN 'bad_date'
                 WHEN length(customer_gender) > 20 OR length(product_name) > 100
                   OR length(product_category) > 50 OR length(payment_method) > 50
                   OR length(shipping_region) > 50 THEN 'too_long' END AS early_reason
  FROM clean
),
candidates AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file, line_no) AS key_no
  FROM marked WHERE early_reason IS NULL
),
loaded AS (SELECT * FROM candidates WHERE key_no = 1),
quarantine AS (
  SELECT source_file, line_no, order_id, purchase_date, early_reason AS reason FROM marked
  WHERE early_reason IS NOT NULL
  UNION ALL
  SELECT source_file, line_no, order_id, purchase_date, 'repeated_key' FROM candidates WHERE key_no > 1
),
date_first AS (
  SELECT fecha, min(source_file || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS first_seen
  FROM loaded GROUP BY fecha
),
dim_fecha AS (
  SELECT row_number() OVER (ORDER BY first_seen) AS fecha_id, fecha,
         CAST(day(fecha) AS INTEGER) AS dia, CAST(month(fecha) AS INTEGER) AS mes,
         CAST(year(fecha) AS INTEGER) AS anio, dayname(fecha) AS dia_semana
  FROM date_first
),
customer_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, line_no) AS cust_no
  FROM loaded
),
dim_cliente AS (
  SELECT customer_id AS cliente_id, customer_gender AS genero, customer_age AS edad
  FROM customer_ranked WHERE cust_no = 1
),
product_first AS (
  SELECT product_name, product_category, product_price,
         min(source_file || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS first_seen
  FROM loaded GROUP BY product_name, product_category, product_price
),
dim_producto AS (
  SELECT row_number() OVER (ORDER BY first_seen) AS producto_id, product_name AS nombre_producto,
         product_category AS categoria, product_price AS precio_unitario
  FROM product_first
),
payment_first AS (
  SELECT payment_method, min(source_file || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS first_seen
  FROM loaded GROUP BY payment_method
),
dim_metodo_pago AS (
  SELECT row_number() OVER (ORDER BY first_seen) AS metodo_pago_id, payment_method AS metodo_pago
  FROM payment_first
),
region_first AS (
  SELECT shipping_region, min(source_file || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS first_seen
  FROM loaded GROUP BY shipping_region
),
dim_region_envio AS (
  SELECT row_number() OVER (ORDER BY first_seen) AS region_envio_id, shipping_region AS region
  FROM region_first
),
facts_ventas AS (
  SELECT l.order_id, d.fecha_id, l.customer_id AS cliente_id, p.producto_id, m.metodo_pago_id,
         r.region_envio_id, l.quantity AS cantidad, l.order_total AS total_orden
  FROM loaded l
  JOIN dim_fecha d ON d.fecha = l.fecha
  JOIN dim_producto p ON p.nombre_producto = l.product_name AND p.categoria = l.product_category
                     AND p.precio_unitario = l.product_price
  JOIN dim_metodo_pago m ON m.metodo_pago = l.payment_method
  JOIN dim_region_envio r ON r.region = l.shipping_region
),
star AS (
  SELECT f.order_id, f.cantidad, f.total_orden, c.genero, c.edad, p.nombre_producto, p.categoria,
         p.precio_unitario, d.fecha, d.mes, d.anio, m.metodo_pago, r.region
  FROM facts_ventas f
  JOIN dim_cliente c USING (cliente_id)
  JOIN dim_producto p USING (producto_id)
  JOIN dim_fecha d USING (fecha_id)
  JOIN dim_metodo_pago m USING (metodo_pago_id)
  JOIN dim_region_envio r USING (region_envio_id)
)
"""

CLEAN_STORE_ORDERS_SQL = STAR_CHAIN + "SELECT * FROM clean"

ORDER_QUARANTINE_SQL = STAR_CHAIN + "SELECT * FROM quarantine"

DIM_DATE_SQL = STAR_CHAIN + "SELECT * FROM dim_fecha"
DIM_CUSTOMER_SQL = STAR_CHAIN + "SELECT * FROM dim_cliente"
DIM_PRODUCT_SQL = STAR_CHAIN + "SELECT * FROM dim_producto"
DIM_PAYMENT_METHOD_SQL = STAR_CHAIN + "SELECT * FROM dim_metodo_pago"
DIM_SHIPPING_REGION_SQL = STAR_CHAIN + "SELECT * FROM dim_region_envio"
FACT_SALES_SQL = STAR_CHAIN + "SELECT * FROM facts_ventas"
STAR_JOIN_SQL = STAR_CHAIN + "SELECT * FROM star"

ORDER_KEY_VIOLATIONS_SQL = STAR_CHAIN + """
SELECT order_id, count(*) AS filas,
       count(DISTINCT (purchase_date, customer_id, customer_gender, customer_age, product_name,
                       product_category, product_price, quantity, order_total, payment_method,
                       shipping_region)) AS distintos
FROM clean GROUP BY order_id HAVING count(*) > 1
"""

ORDER_DOMAIN_VIOLATIONS_SQL = STAR_CHAIN + """
SELECT source_file, line_no, 'bad_date' AS rule, purchase_date AS value FROM clean WHERE fecha IS NULL
UNION ALL SELECT source_file, line_no, 'gender_too_long', customer_gender FROM clean WHERE length(customer_gender) > 20
UNION ALL SELECT source_file, line_no, 'product_name_too_long', product_name FROM clean WHERE length(product_name) > 100
UNION ALL SELECT source_file, line_no, 'category_too_long', product_category FROM clean WHERE length(product_category) > 50
UNION ALL SELECT source_file, line_no, 'payment_too_long', payment_method FROM clean WHERE length(payment_method) > 50
UNION ALL SELECT source_file, line_no, 'region_too_long', shipping_region FROM clean WHERE length(shipping_region) > 50
"""

CUSTOMER_PROFILE_CONFLICTS_SQL = STAR_CHAIN + """
SELECT l.customer_id, count(DISTINCT (l.customer_gender, l.customer_age)) AS perfiles,
       any_value(c.genero) AS genero, any_value(c.edad) AS edad
FROM loaded l JOIN dim_cliente c ON c.cliente_id = l.customer_id
GROUP BY l.customer_id HAVING count(DISTINCT (l.customer_gender, l.customer_age)) > 1
"""

PRODUCT_PRICE_VARIANTS_SQL = STAR_CHAIN + """
SELECT nombre_producto, count(*) AS variantes, min(precio_unitario) AS precio_min,
       max(precio_unitario) AS precio_max, count(DISTINCT categoria) AS categorias
FROM dim_producto GROUP BY nombre_producto HAVING count(*) > 1
"""

WAREHOUSE_LOAD_SQL = FACT_SALES_SQL

FACT_FOREIGN_KEY_VIOLATIONS_SQL = STAR_CHAIN + """
SELECT order_id, 'fecha_id' AS key, fecha_id AS value FROM facts_ventas
WHERE fecha_id IS NOT NULL AND fecha_id NOT IN (SELECT fecha_id FROM dim_fecha)
UNION ALL SELECT order_id, 'cliente_id', cliente_id FROM facts_ventas
WHERE cliente_id IS NOT NULL AND cliente_id NOT IN (SELECT cliente_id FROM dim_cliente)
UNION ALL SELECT order_id, 'producto_id', producto_id FROM facts_ventas
WHERE producto_id IS NOT NULL AND producto_id NOT IN (SELECT producto_id FROM dim_producto)
UNION ALL SELECT order_id, 'metodo_pago_id', metodo_pago_id FROM facts_ventas
WHERE metodo_pago_id IS NOT NULL AND metodo_pago_id NOT IN (SELECT metodo_pago_id FROM dim_metodo_pago)
UNION ALL SELECT order_id, 'region_envio_id', region_envio_id FROM facts_ventas
WHERE region_envio_id IS NOT NULL AND region_envio_id NOT IN (SELECT region_envio_id FROM dim_region_envio)
"""

ORDER_ARRIVAL_LAG_SQL = STAR_CHAIN + """
, arrivals AS (
  SELECT source_file, line_no, CAST(min(received_at) AS DATE) AS received
  FROM store_orders GROUP BY source_file, line_no
)
SELECT CAST(date_trunc('month', l.fecha) AS DATE) AS mes, count(*) AS pedidos,
       count(*) FILTER (WHERE date_trunc('month', a.received) > date_trunc('month', l.fecha)) AS tardios,
       CAST(max(a.received - l.fecha) AS INTEGER) AS dias_max
FROM loaded l JOIN arrivals a USING (source_file, line_no)
GROUP BY 1
"""

ORDER_CORRECTIONS_SQL = STAR_CHAIN + """
, later AS (
  SELECT DISTINCT s.order_id, s.source_file, s.line_no, s.quantity, s.order_total, l.quantity AS units_before, l.order_total AS total_before
  FROM store_orders s JOIN loaded l USING (order_id)
  WHERE s.order_id <> 0 AND (s.source_file, s.line_no) > (l.source_file, l.line_no)
)
SELECT order_id, count(*) AS envios, any_value(units_before) AS cantidad_previa, any_value(total_before) AS total_previo,
       coalesce(last(quantity ORDER BY source_file, line_no) FILTER (WHERE quantity IS NOT NULL), any_value(units_before)) AS cantidad,
       coalesce(last(order_total ORDER BY source_file, line_no) FILTER (WHERE order_total IS NOT NULL), any_value(total_before)) AS total_orden
FROM later GROUP BY order_id
"""

CUSTOMER_PROFILE_HISTORY_SQL = STAR_CHAIN + """
, days AS (
  SELECT customer_id, fecha, customer_gender, customer_age FROM loaded WHERE customer_id <> 0
  QUALIFY row_number() OVER (PARTITION BY customer_id, fecha ORDER BY source_file DESC, line_no DESC) = 1
), changes AS (
  SELECT * FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY fecha)
  QUALIFY lag(fecha) OVER w IS NULL OR lag(customer_gender) OVER w <> customer_gender OR lag(customer_age) OVER w <> customer_age
)
SELECT customer_id AS cliente_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_gender AS genero, customer_age AS edad,
       fecha AS desde, CAST(lead(fecha) OVER w - 1 AS DATE) AS hasta
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY fecha)
"""


def star_of_year_sql(year: int) -> str:
    """What the star loaded from all rows received up to the end of ``year`` holds."""
    until = STAR_CHAIN.replace("FROM store_orders", f"FROM store_orders WHERE year(received_at) <= {year}")
    return until + f"""
SELECT {year} AS anio, (SELECT count(*) FROM facts_ventas) AS pedidos, (SELECT coalesce(sum(total_orden), 0) FROM facts_ventas) AS total,
       (SELECT count(*) FROM dim_cliente) AS clientes, (SELECT count(*) FROM dim_producto) AS productos,
       (SELECT count(*) FROM quarantine) AS rechazadas
"""
