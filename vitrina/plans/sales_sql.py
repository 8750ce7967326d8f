"""Reference SQL (DuckDB dialect) stating what the sales analyses return.

Each constant extends the star chain of :mod:`vitrina.plans.warehouse_sql` with one
final query over its ``star`` rows.
"""

from vitrina.plans.warehouse_sql import STAR_CHAIN

BASIC_ORDER_STATS_SQL = STAR_CHAIN + """
, long AS (
  SELECT 'edad' AS c, CAST(edad AS DOUBLE) AS v FROM star
  UNION ALL SELECT 'precio_unitario', CAST(precio_unitario AS DOUBLE) FROM star
  UNION ALL SELECT 'cantidad', CAST(cantidad AS DOUBLE) FROM star
  UNION ALL SELECT 'total_orden', CAST(total_orden AS DOUBLE) FROM star
), freq AS (
  SELECT c, v, count(*) AS k FROM long GROUP BY c, v
), mode_of AS (
  SELECT c, min(v) AS v FROM freq f WHERE k = (SELECT max(k) FROM freq g WHERE g.c = f.c) GROUP BY c
), per AS (
  SELECT c, avg(v) AS mean, quantile_cont(v, 0.5) AS median FROM long GROUP BY c
), stats AS (
  SELECT p.c, p.mean, p.median, m.v AS mode FROM per p JOIN mode_of m USING (c)
)
SELECT 'mean' AS stat,
  max(CASE WHEN c = 'edad' THEN mean END) AS edad, max(CASE WHEN c = 'precio_unitario' THEN mean END) AS precio_unitario,
  max(CASE WHEN c = 'cantidad' THEN mean END) AS cantidad, max(CASE WHEN c = 'total_orden' THEN mean END) AS total_orden
FROM stats
UNION ALL SELECT 'median',
  max(CASE WHEN c = 'edad' THEN median END), max(CASE WHEN c = 'precio_unitario' THEN median END),
  max(CASE WHEN c = 'cantidad' THEN median END), max(CASE WHEN c = 'total_orden' THEN median END)
FROM stats
UNION ALL SELECT 'mode',
  max(CASE WHEN c = 'edad' THEN mode END), max(CASE WHEN c = 'precio_unitario' THEN mode END),
  max(CASE WHEN c = 'cantidad' THEN mode END), max(CASE WHEN c = 'total_orden' THEN mode END)
FROM stats
"""

SALES_BY_CATEGORY_SQL = STAR_CHAIN + "SELECT categoria, sum(total_orden) AS total FROM star GROUP BY categoria"

SALES_BY_REGION_SQL = STAR_CHAIN + "SELECT region, sum(total_orden) AS total FROM star GROUP BY region"

SALES_BY_PAYMENT_METHOD_SQL = STAR_CHAIN + """
SELECT metodo_pago, count(*) AS ordenes, sum(total_orden) AS total FROM star GROUP BY metodo_pago
"""

MONTHLY_SALES_SQL = STAR_CHAIN + """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, sum(total_orden) AS total FROM star GROUP BY 1
"""

MONTHLY_SALES_BY_CATEGORY_SQL = STAR_CHAIN + """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, categoria, sum(total_orden) AS total
FROM star GROUP BY 1, 2
"""

UNITS_BY_PRODUCT_SQL = STAR_CHAIN + """
SELECT nombre_producto, sum(cantidad) AS unidades FROM star GROUP BY nombre_producto
"""

AVG_ORDER_BY_GENDER_SQL = STAR_CHAIN + """
SELECT genero, avg(CAST(total_orden AS DOUBLE)) AS promedio FROM star GROUP BY genero
"""

ORDER_CORRELATION_SQL = STAR_CHAIN + """
, cols AS (SELECT * FROM (VALUES ('edad'), ('precio_unitario'), ('cantidad'), ('total_orden')) t(name)),
long AS (
  SELECT order_id, 'edad' AS name, CAST(edad AS DOUBLE) AS v FROM star
  UNION ALL SELECT order_id, 'precio_unitario', CAST(precio_unitario AS DOUBLE) FROM star
  UNION ALL SELECT order_id, 'cantidad', CAST(cantidad AS DOUBLE) FROM star
  UNION ALL SELECT order_id, 'total_orden', CAST(total_orden AS DOUBLE) FROM star
), pairs AS (
  SELECT a.name AS col_a, b.name AS col_b, a.v AS x, b.v AS y
  FROM long a JOIN long b ON a.order_id = b.order_id
)
SELECT g.col_a, g.col_b,
  CASE WHEN g.col_a = g.col_b THEN CASE WHEN var_pop(p.x) > 0 THEN 1.0 END
       WHEN var_pop(p.x) > 0 AND var_pop(p.y) > 0 THEN corr(p.x, p.y) END AS pearson
FROM (SELECT a.name AS col_a, b.name AS col_b FROM cols a, cols b) g
LEFT JOIN pairs p USING (col_a, col_b)
GROUP BY g.col_a, g.col_b
"""

AGE_TOTAL_SCATTER_SQL = STAR_CHAIN + """
SELECT edad, total_orden, count(*) AS puntos FROM star GROUP BY edad, total_orden
"""

_BOX_BY_GENDER = """
, q AS (
  SELECT genero, count(*) AS n,
         quantile_cont(CAST(total_orden AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(total_orden AS DOUBLE), 0.5) AS mediana,
         quantile_cont(CAST(total_orden AS DOUBLE), 0.75) AS q3
  FROM star GROUP BY genero
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
), w AS (
  SELECT f.genero, f.n, f.q1, f.mediana, f.q3,
         least(min(CASE WHEN CAST(s.total_orden AS DOUBLE) >= f.lo THEN CAST(s.total_orden AS DOUBLE) END), f.q1) AS bigote_inf,
         greatest(max(CASE WHEN CAST(s.total_orden AS DOUBLE) <= f.hi THEN CAST(s.total_orden AS DOUBLE) END), f.q3) AS bigote_sup
  FROM f JOIN star s USING (genero)
  GROUP BY f.genero, f.n, f.q1, f.mediana, f.q3
)
"""

ORDER_TOTAL_BOX_BY_GENDER_SQL = STAR_CHAIN + _BOX_BY_GENDER + """
SELECT w.genero, w.n, w.q1, w.mediana, w.q3, w.bigote_inf, w.bigote_sup,
       count(*) FILTER (WHERE CAST(s.total_orden AS DOUBLE) < w.bigote_inf
                           OR CAST(s.total_orden AS DOUBLE) > w.bigote_sup) AS atipicos
FROM w JOIN star s USING (genero)
GROUP BY ALL
"""

ORDER_TOTAL_OUTLIERS_BY_GENDER_SQL = STAR_CHAIN + _BOX_BY_GENDER + """
SELECT s.order_id, s.genero, s.total_orden,
       CASE WHEN CAST(s.total_orden AS DOUBLE) < w.bigote_inf THEN 'low' ELSE 'high' END AS lado
FROM star s JOIN w USING (genero)
WHERE CAST(s.total_orden AS DOUBLE) < w.bigote_inf OR CAST(s.total_orden AS DOUBLE) > w.bigote_sup
"""

ORDER_TOTAL_HISTOGRAM_SQL = STAR_CHAIN + """
, r AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM (SELECT CAST(total_orden AS DOUBLE) AS v FROM star) WHERE v IS NOT NULL HAVING count(*) > 0
), b AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 20) AS desde, lo + i * ((hi - lo) / 20) AS hasta, hi
  FROM r, range(1, 21) t(i)
)
SELECT b.bin, b.desde, b.hasta,
       count(s.v) AS cuenta
FROM b LEFT JOIN (SELECT CAST(total_orden AS DOUBLE) AS v FROM star) s
  ON s.v >= b.desde AND (s.v < b.hasta OR (b.bin = 20 AND s.v <= b.hi))
GROUP BY b.bin, b.desde, b.hasta
"""

TOP_PRODUCTS_SQL = STAR_CHAIN + """
, u AS (SELECT nombre_producto, sum(cantidad) AS unidades FROM star GROUP BY nombre_producto)
SELECT CAST(row_number() OVER (ORDER BY unidades DESC, nombre_producto COLLATE "binary") AS INTEGER) AS rango,
       nombre_producto, unidades
FROM u ORDER BY unidades DESC, nombre_producto LIMIT 10
"""

TOP_CATEGORY_SQL = STAR_CHAIN + """
SELECT categoria, sum(total_orden) AS total FROM star GROUP BY categoria ORDER BY total DESC, categoria LIMIT 1
"""

TOP_REGION_SQL = STAR_CHAIN + """
SELECT region, sum(total_orden) AS total FROM star GROUP BY region ORDER BY total DESC, region LIMIT 1
"""

TOP_GENDER_BY_AVG_ORDER_SQL = STAR_CHAIN + """
SELECT genero, avg(CAST(total_orden AS DOUBLE)) AS promedio FROM star GROUP BY genero
ORDER BY avg(total_orden) DESC, genero LIMIT 1
"""

BEST_WORST_MONTH_SQL = STAR_CHAIN + """
, m AS (SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, sum(total_orden) AS total FROM star GROUP BY 1),
best AS (SELECT 'best' AS cual, mes, total FROM m ORDER BY total DESC, mes LIMIT 1),
worst AS (SELECT 'worst' AS cual, mes, total FROM m ORDER BY total ASC, mes LIMIT 1)
SELECT cual, mes, strftime(mes, '%B %Y') AS etiqueta, total FROM (SELECT * FROM best UNION ALL SELECT * FROM worst)
"""

SALES_INSIGHTS_SQL = STAR_CHAIN + """
, cat AS (SELECT categoria, sum(total_orden) AS total FROM star GROUP BY 1 ORDER BY total DESC, categoria LIMIT 1),
reg AS (SELECT region, sum(total_orden) AS total FROM star GROUP BY 1 ORDER BY total DESC, region LIMIT 1),
m AS (SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, sum(total_orden) AS total FROM star GROUP BY 1),
best AS (SELECT mes, total FROM m ORDER BY total DESC, mes LIMIT 1),
worst AS (SELECT mes, total FROM m ORDER BY total ASC, mes LIMIT 1),
prod AS (SELECT nombre_producto, sum(cantidad) AS unidades FROM star GROUP BY 1 ORDER BY unidades DESC, nombre_producto LIMIT 1),
gen AS (SELECT genero, sum(total_orden) / count(*) AS promedio FROM star GROUP BY 1 ORDER BY promedio DESC, genero LIMIT 1)
SELECT 'top_category' AS insight, categoria AS label, 'Q' || CAST(round(total, 2) AS DECIMAL(38,2)) AS value FROM cat
UNION ALL SELECT 'top_region', region, 'Q' || CAST(round(total, 2) AS DECIMAL(38,2)) FROM reg
UNION ALL SELECT 'best_month', strftime(mes, '%B %Y'), 'Q' || CAST(total AS DECIMAL(38,2)) FROM best
UNION ALL SELECT 'worst_month', strftime(mes, '%B %Y'), 'Q' || CAST(total AS DECIMAL(38,2)) FROM worst
UNION ALL SELECT 'top_product', nombre_producto, CAST(unidades AS VARCHAR) FROM prod
UNION ALL SELECT 'top_gender_avg', genero, 'Q' || CAST(round(promedio, 2) AS DECIMAL(38,2)) FROM gen
"""

SALES_ANALYSIS_REPORT_SQL = SALES_INSIGHTS_SQL

CUSTOMER_COHORT_RETENTION_SQL = STAR_CHAIN + """
, known AS (
  SELECT cliente_id, date_trunc('month', fecha) AS mes, total_orden,
         min(date_trunc('month', fecha)) OVER (PARTITION BY cliente_id) AS cohorte
  FROM facts_ventas JOIN dim_fecha USING (fecha_id) WHERE cliente_id <> 0
), sizes AS (SELECT cohorte, count(DISTINCT cliente_id) AS n FROM known GROUP BY cohorte)
SELECT CAST(cohorte AS DATE) AS cohorte, datediff('month', cohorte, mes) AS meses, count(DISTINCT cliente_id) AS clientes,
       sum(total_orden) AS total, count(DISTINCT cliente_id) / any_value(n) AS retencion
FROM known JOIN sizes USING (cohorte) GROUP BY cohorte, mes
"""

AGE_TOTAL_DENSITY_SQL = STAR_CHAIN + """
, axes AS (
  SELECT count(*) AS n, min(edad) AS x0, max(edad) - min(edad) AS width,
         CAST(min(total_orden) * 100 AS BIGINT) AS y0, CAST((max(total_orden) - min(total_orden)) * 100 AS BIGINT) AS height FROM star
), cells AS (
  SELECT nivel, CASE WHEN width = 0 THEN 0 ELSE least((CAST(edad AS BIGINT) - x0) * (1 << nivel) // width, (1 << nivel) - 1) END AS columna,
         CASE WHEN height = 0 THEN 0 ELSE least((CAST(total_orden * 100 AS BIGINT) - y0) * (1 << nivel) // height, (1 << nivel) - 1) END AS fila,
         count(*) AS puntos
  FROM star, axes, (SELECT CAST(unnest(range(11)) AS INTEGER) AS nivel) GROUP BY ALL
)
SELECT c.nivel, CAST(c.columna AS INTEGER) AS columna, CAST(c.fila AS INTEGER) AS fila,
       x0 + c.columna * width / CAST(1 << c.nivel AS DOUBLE) AS edad_desde,
       (y0 + c.fila * height / CAST(1 << c.nivel AS DOUBLE)) / 100 AS total_desde, c.puntos
FROM cells c LEFT JOIN cells p ON p.nivel = c.nivel - 1 AND p.columna = c.columna // 2 AND p.fila = c.fila // 2, axes
WHERE (c.nivel = 0 OR p.puntos * 1000 > n) AND (c.nivel = 10 OR c.puntos * 1000 <= n)
"""

SALES_CUBE_SQL = STAR_CHAIN + """
SELECT anio, categoria, region, genero, metodo_pago, count(*) AS pedidos, sum(cantidad) AS unidades,
       sum(total_orden) AS total, count(DISTINCT nullif(cliente_id, 0)) AS clientes
FROM star JOIN facts_ventas USING (order_id, cantidad, total_orden)
GROUP BY CUBE (anio, categoria, region, genero, metodo_pago) HAVING count(*) > 0
"""

CUSTOMER_RFM_SCORES_SQL = STAR_CHAIN + """
, per AS (
  SELECT cliente_id, max(fecha) AS ultima, count(*) AS frecuencia, sum(total_orden) AS monto
  FROM facts_ventas JOIN dim_fecha USING (fecha_id) WHERE cliente_id <> 0 GROUP BY cliente_id
), measured AS (
  SELECT cliente_id, (SELECT max(ultima) FROM per) - ultima AS recencia, frecuencia, monto, (SELECT count(*) FROM per) AS n FROM per
)
SELECT cliente_id, recencia, frecuencia, monto, 1 + 5 * (rank() OVER (ORDER BY recencia DESC) - 1) // n AS r,
       1 + 5 * (rank() OVER (ORDER BY frecuencia) - 1) // n AS f, 1 + 5 * (rank() OVER (ORDER BY monto) - 1) // n AS m
FROM measured
"""

# Both means of a calendar month taken away, the slope is a simple regression.
SALES_FORECAST_SQL = STAR_CHAIN + """
, months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(fecha)), date_trunc('month', max(fecha)), INTERVAL 1 MONTH)) AS DATE) AS mes FROM star
), history AS (
  SELECT c.categoria, m.mes, m.t, coalesce(sum(s.total_orden), 0)::DOUBLE AS y
  FROM (SELECT DISTINCT categoria FROM star) c CROSS JOIN (SELECT mes, row_number() OVER (ORDER BY mes) AS t FROM months) m
  LEFT JOIN star s ON s.categoria = c.categoria AND date_trunc('month', s.fecha) = m.mes GROUP BY ALL
), centred AS (
  SELECT *, avg(t) OVER w AS mt, avg(y) OVER w AS my FROM history WINDOW w AS (PARTITION BY categoria, month(mes))
), fitted AS (SELECT categoria, regr_slope(y - my, t - mt) AS slope, max(t) AS n, max(mes) AS last FROM centred GROUP BY categoria),
ahead AS (SELECT *, unnest(range(1, 13)) AS k FROM fitted)
SELECT a.categoria, CAST(a.last + to_months(CAST(a.k AS INTEGER)) AS DATE) AS mes,
       CASE WHEN a.n >= 13 THEN any_value(c.my + a.slope * (a.n + a.k - c.mt)) END AS pronostico
FROM ahead a LEFT JOIN centred c ON c.categoria = a.categoria AND month(c.mes) = month(a.last + to_months(CAST(a.k AS INTEGER)))
GROUP BY a.categoria, a.last, a.k, a.n
"""
