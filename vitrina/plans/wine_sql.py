"""Reference SQL (DuckDB dialect) stating what the wine profiling queries return."""

_COLS = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
         "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol", "quality"]

# NaN is recognised from its text form, which covers every NaN bit pattern.
# Distinct samples with NaN read as null, then one (column_name, value) row per non-null value.
WINE_CHAIN = """
WITH d AS (SELECT DISTINCT * FROM wine_samples),
long AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN CAST({c} AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM d"
    for c in _COLS) + """
),
vals AS (SELECT * FROM long WHERE v IS NOT NULL)
"""

DISTINCT_WINE_SAMPLES_SQL = "SELECT DISTINCT * FROM wine_samples"

WINE_DESCRIBE_SQL = WINE_CHAIN + """
SELECT c.column_name, count(v.v) AS n, avg(v.v) AS media,
       CASE WHEN count(v.v) >= 2 THEN stddev_samp(v.v) END AS desviacion, min(v.v) AS minimo,
       quantile_cont(v.v, 0.25) AS q25, quantile_cont(v.v, 0.5) AS q50, quantile_cont(v.v, 0.75) AS q75,
       max(v.v) AS maximo
FROM (VALUES """ + ", ".join(f"('{c}')" for c in _COLS) + """) c(column_name)
LEFT JOIN vals v USING (column_name)
GROUP BY c.column_name
"""

WINE_PROFILE_SQL = """
SELECT column_name, round(media, 2) AS media, round(desviacion, 2) AS desviacion FROM (
""" + WINE_DESCRIBE_SQL + ")"

_PAIRS = "\n  UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN CAST({a} AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE CAST({a} AS DOUBLE) END AS x, "
    f"CASE WHEN CAST({b} AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE CAST({b} AS DOUBLE) END AS y FROM d"
    for a in _COLS for b in _COLS)

WINE_CORRELATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM wine_samples),
pairs AS (
  """ + _PAIRS + """
), both_ AS (SELECT * FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT p.col_a, p.col_b,
  CASE WHEN p.col_a = p.col_b THEN CASE WHEN var_pop(b.x) > 0 THEN 1.0 END
       WHEN var_pop(b.x) > 0 AND var_pop(b.y) > 0 THEN corr(b.y, b.x) END AS pearson
FROM (SELECT a.n AS col_a, b.n AS col_b
      FROM (VALUES """ + ", ".join(f"('{c}')" for c in _COLS) + """) a(n),
           (VALUES """ + ", ".join(f"('{c}')" for c in _COLS) + """) b(n)) p
LEFT JOIN both_ b USING (col_a, col_b)
GROUP BY p.col_a, p.col_b
"""

_HIST = """
, r AS (
  SELECT column_name, k,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals JOIN (VALUES ('alcohol', 20), ('quality', 10), ('ph', 20)) t(column_name, k) USING (column_name)
  GROUP BY column_name, k
), b AS (
  SELECT column_name, k, CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / k) AS desde,
         lo + i * ((hi - lo) / k) AS hasta, hi, lo, (hi - lo) / k AS w
  FROM r, range(1, 21) t(i) WHERE i <= k
)
"""

WINE_HISTOGRAMS_SQL = WINE_CHAIN + _HIST + """
SELECT b.column_name, b.bin, b.desde, b.hasta, count(v.v) AS cuenta
FROM b LEFT JOIN vals v ON v.column_name = b.column_name AND v.v >= b.desde
  AND (v.v < b.hasta OR (b.bin = b.k AND v.v <= b.hi))
GROUP BY b.column_name, b.bin, b.desde, b.hasta
"""

WINE_DENSITY_CURVES_SQL = WINE_CHAIN + _HIST + """
, m AS (
  SELECT v.column_name, count(*) AS n, stddev_samp(v) AS s, min(v) AS vmin, max(v) AS vmax, any_value(b.w) AS w
  FROM vals v JOIN (SELECT DISTINCT column_name, w FROM b) b USING (column_name)
  GROUP BY v.column_name HAVING count(*) >= 2 AND stddev_samp(v) > 0
), p AS (
  SELECT *, s * pow(n, -0.2) AS h FROM m
), g AS (
  SELECT column_name, CAST(j AS INTEGER) AS punto, vmin + (j - 1) * ((vmax - vmin) / 199) AS x, n, w, h
  FROM p, range(1, 201) t(j)
)
SELECT g.column_name, g.punto, g.x,
       g.n * g.w * (1 / (g.n * g.h * sqrt(2 * pi()))) * sum(exp(-pow(g.x - v.v, 2) / (2 * pow(g.h, 2)))) AS densidad
FROM g JOIN vals v USING (column_name)
GROUP BY g.column_name, g.punto, g.x, g.n, g.w, g.h
"""

_BOX = """
, bv AS (SELECT * FROM vals WHERE column_name IN ('volatile_acidity', 'total_sulfur_dioxide')),
q AS (
  SELECT column_name, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS mediana,
         quantile_cont(v, 0.75) AS q3
  FROM bv GROUP BY column_name
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q),
w AS (
  SELECT f.column_name, f.n, f.q1, f.mediana, f.q3,
         least(min(CASE WHEN bv.v >= f.flo THEN bv.v END), f.q1) AS bigote_inf,
         greatest(max(CASE WHEN bv.v <= f.fhi THEN bv.v END), f.q3) AS bigote_sup
  FROM f JOIN bv USING (column_name) GROUP BY f.column_name, f.n, f.q1, f.mediana, f.q3
)
"""

WINE_BOX_STATS_SQL = WINE_CHAIN + _BOX + """
SELECT w.column_name, w.n, w.q1, w.mediana, w.q3, w.bigote_inf, w.bigote_sup,
       count(*) FILTER (WHERE bv.v < w.bigote_inf OR bv.v > w.bigote_sup) AS atipicos
FROM w JOIN bv USING (column_name) GROUP BY ALL
"""

WINE_BOX_OUTLIERS_SQL = WINE_CHAIN + _BOX + """
SELECT bv.column_name, bv.v AS valor, count(*) AS veces
FROM bv JOIN w USING (column_name) WHERE bv.v < w.bigote_inf OR bv.v > w.bigote_sup
GROUP BY bv.column_name, bv.v
"""

ALCOHOL_QUALITY_SCATTER_SQL = """
WITH d AS (SELECT DISTINCT * FROM wine_samples)
SELECT alcohol, quality, count(*) AS muestras FROM d
WHERE alcohol IS NOT NULL AND NOT (CAST(alcohol AS VARCHAR) ILIKE '%nan%') AND quality IS NOT NULL
GROUP BY alcohol, quality
"""
