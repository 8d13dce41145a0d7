"""Reference SQL (DuckDB dialect) for the gold panel jobs, over the source
tables registered as views under their own names."""

from demandlake.plans.silver_sql import SILVER


def _panel(window: bool) -> str:
    where = ("WHERE fecha_venta >= TIMESTAMP '2016-01-01 00:00:00' "
             "AND fecha_venta < TIMESTAMP '2024-07-01 00:00:00'") if window else ""
    return f"""
WITH silver AS ({SILVER}),
kept AS (SELECT producto, last_day(fecha_venta::DATE) AS periodo, unidades FROM silver {where}),
products AS (SELECT DISTINCT producto FROM silver),
cal AS (
  SELECT last_day(m::DATE) AS periodo
  FROM range((SELECT date_trunc('month', min(periodo))::TIMESTAMP FROM kept),
             (SELECT date_trunc('month', max(periodo))::TIMESTAMP FROM kept) + INTERVAL 1 MONTH,
             INTERVAL 1 MONTH) t(m)
),
sums AS (SELECT producto, periodo, sum(unidades) AS u FROM kept GROUP BY producto, periodo)
SELECT p.producto, c.periodo, coalesce(s.u, 0)::DOUBLE AS unidades
FROM products p CROSS JOIN cal c
LEFT JOIN sums s ON s.producto = p.producto AND s.periodo = c.periodo
"""


BUILD_MONTHLY_PANEL_SQL = _panel(window=True)

RESAMPLE_MONTHLY_SQL = _panel(window=False)

FLAG_CONSTANT_SERIES_SQL = f"""
SELECT producto, count(*)::BIGINT AS n_meses, min(unidades) AS minimo, max(unidades) AS maximo,
       max(unidades) = min(unidades) AS constante
FROM ({BUILD_MONTHLY_PANEL_SQL}) p GROUP BY producto
"""

SERIES_SUMMARY_SQL = f"""
SELECT producto, count(*)::BIGINT AS n_meses,
       count(*) FILTER (WHERE unidades <> 0)::BIGINT AS meses_con_venta,
       sum(unidades) AS total,
       min(periodo) FILTER (WHERE unidades <> 0) AS primer_mes,
       max(periodo) FILTER (WHERE unidades <> 0) AS ultimo_mes,
       (count(*) - count(*) FILTER (WHERE unidades <> 0)) / count(*) AS cuota_ceros
FROM ({BUILD_MONTHLY_PANEL_SQL}) p GROUP BY producto
"""

ROLLING_BACKTEST_SQL = f"""
WITH y AS (
  SELECT producto, unidades AS y, row_number() OVER w AS n, count(*) OVER (PARTITION BY producto) AS total,
         avg(unidades) OVER (w ROWS UNBOUNDED PRECEDING) AS mean
  FROM ({BUILD_MONTHLY_PANEL_SQL}) p WINDOW w AS (PARTITION BY producto ORDER BY periodo)
),
errors AS (
  SELECT o.producto, h.paso, t.y - o.y AS ultimo, t.y - o.mean AS media, t.y - s.y AS estacional
  FROM y o CROSS JOIN range(1, 21) h(paso)
  JOIN y t ON t.producto = o.producto AND t.n = o.n + h.paso
  JOIN y s ON s.producto = o.producto AND s.n = o.n + h.paso - CASE WHEN h.paso <= 12 THEN 12 ELSE 24 END
  WHERE o.n >= 24 AND o.n + 20 <= o.total
)
SELECT producto, metodo, paso::INT AS paso, count(*) AS n_origenes, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM (SELECT producto, paso, unnest(['ULTIMO', 'MEDIA', 'ESTACIONAL']) AS metodo, unnest([ultimo, media, estacional]) AS e
      FROM errors) e
GROUP BY producto, metodo, paso
"""
