"""Reference SQL (DuckDB dialect) for the raw-table reports, over the source
tables registered as views under their own names."""

from demandlake.plans.silver_sql import BRAND_MATCH, CLEAN_PRODUCT, SENDER_MATCH, UNFLAGGED, is_nan, nan_null

NUMERIC_COLUMNS = ["nume_serie", "anio", "mes", "partida", "dias_salida", "unidades", "kilos_neto",
                   "fob", "flete", "seguro", "cif", "fob_unitario", "tasa_advalorem", "lote"]

TABLE_SHAPE_SQL = """
SELECT (SELECT count(*) FROM declarations)::BIGINT AS filas,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'declarations')::INT AS columnas
"""

COLUMN_PROFILE_SQL = """
WITH counts AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM declarations) ON COLUMNS(*) INTO NAME columna VALUE no_nulos
), cols AS (
  SELECT column_name AS columna, ordinal_position::INT AS posicion,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(data_type) END AS tipo
  FROM information_schema.columns WHERE table_name = 'declarations'
)
SELECT posicion, c.columna, tipo, no_nulos::BIGINT AS no_nulos,
       ((SELECT count(*) FROM declarations) - no_nulos)::BIGINT AS nulos
FROM cols c JOIN counts USING (columna)
"""

_AS_DOUBLE = ", ".join(f"{nan_null(c + '::DOUBLE')} AS {c}" for c in NUMERIC_COLUMNS)

DESCRIBE_NUMERIC_SQL = f"""
WITH long AS (
  SELECT * FROM (SELECT {_AS_DOUBLE} FROM declarations) w
  UNPIVOT INCLUDE NULLS (v FOR columna IN ({", ".join(NUMERIC_COLUMNS)}))
)
SELECT columna, count(v)::BIGINT AS n, avg(v) AS media,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS desv,
       min(v) AS minimo, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS maximo
FROM long GROUP BY columna
"""

COUNT_DUPLICATES_SQL = """
WITH g AS (SELECT COLUMNS(*), count(*) AS _copies FROM declarations GROUP BY ALL)
SELECT coalesce(sum(_copies - 1), 0)::BIGINT AS duplicados,
       count(*) FILTER (WHERE _copies > 1)::BIGINT AS filas_repetidas
FROM g
"""

DROP_ALL_DUPLICATES_SQL = """
SELECT * EXCLUDE (_copies)
FROM (SELECT COLUMNS(*), count(*) AS _copies FROM declarations GROUP BY ALL) g
WHERE _copies = 1
"""

DISTINCT_SENDERS_SQL = """
SELECT remitente, count(*)::BIGINT AS n_lineas FROM declarations GROUP BY remitente
"""

SORTED_SENDERS_SQL = """
SELECT remitente,
       CASE WHEN remitente IS NOT NULL
            THEN row_number() OVER (PARTITION BY remitente IS NULL ORDER BY remitente) END::BIGINT AS orden
FROM (SELECT DISTINCT remitente FROM declarations) d
"""

DATA_QUALITY_BY_BATCH_SQL = f"""
WITH g AS (SELECT COLUMNS(*), count(*) AS _copies FROM declarations GROUP BY ALL)
SELECT lote,
       sum(_copies)::BIGINT AS n_lineas,
       sum(_copies - 1)::BIGINT AS n_repetidas,
       sum(CASE WHEN fech_ingreso IS NULL THEN _copies ELSE 0 END)::BIGINT AS n_sin_fecha,
       sum(CASE WHEN unidades IS NULL OR {is_nan('unidades')} THEN _copies ELSE 0 END)::BIGINT AS n_sin_unidades,
       sum(CASE WHEN unidades < 0 THEN _copies ELSE 0 END)::BIGINT AS n_negativas,
       sum(CASE WHEN remitente IS NULL THEN _copies ELSE 0 END)::BIGINT AS n_sin_remitente,
       sum(CASE WHEN modelo_mercaderia IS NULL OR trim(modelo_mercaderia) = '' THEN _copies ELSE 0 END)::BIGINT
         AS n_sin_modelo
FROM g GROUP BY lote
"""

LATE_ARRIVALS_BY_BATCH_SQL = """
WITH d AS (
  SELECT lote, fech_ingreso, epoch_us(fecha_carga) - epoch_us(fech_ingreso) AS delay_us
  FROM declarations
), t AS (
  SELECT *, fech_ingreso IS NOT NULL AND delay_us > 30 * 86400000000 AS late FROM d
)
SELECT lote, count(*)::BIGINT AS n_lineas,
       count(*) FILTER (WHERE late)::BIGINT AS n_tardias,
       count(DISTINCT last_day(fech_ingreso::DATE)) FILTER (WHERE late)::BIGINT AS meses_reabiertos,
       max(floor(delay_us / 86400000000)) FILTER (WHERE late)::BIGINT AS max_retraso_dias
FROM t GROUP BY lote
"""

DICTIONARY_KEY_CONFLICTS_SQL = """
SELECT upper(modelo_ant) AS clave, count(*)::BIGINT AS n_filas,
       (count(DISTINCT upper(modelo_nue)) + max(CASE WHEN modelo_nue IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS n_destinos,
       list_sort(coalesce(list(DISTINCT upper(modelo_nue)) FILTER (WHERE modelo_nue IS NOT NULL),
                          []::VARCHAR[])) AS destinos
FROM model_dictionary GROUP BY upper(modelo_ant) HAVING count(*) > 1
"""

SANITIZE_PRODUCT_NAMES_SQL = """
WITH n AS (
  SELECT modelo_nue, translate(upper(modelo_nue), ' ,;={}()' || chr(10) || chr(9), '____') AS producto
  FROM (SELECT DISTINCT modelo_nue FROM model_dictionary WHERE modelo_nue IS NOT NULL) d
)
SELECT modelo_nue, producto, count(*) OVER (PARTITION BY producto) > 1 AS colision FROM n
"""

NORMAL_FORM = "regexp_replace(upper({}), '[^\\p{{L}}\\p{{N}}]', '', 'g')"

SUGGEST_DICTIONARY_ENTRIES_SQL = f"""
WITH unmapped AS (SELECT * FROM ({UNFLAGGED}) u WHERE modelo_nue IS NULL),
forms AS (
  SELECT DISTINCT forma, destino FROM (
    SELECT {NORMAL_FORM.format('modelo_ant')} AS forma, upper(modelo_nue) AS destino
    FROM model_dictionary WHERE modelo_nue IS NOT NULL
    UNION ALL
    SELECT {NORMAL_FORM.format('modelo_nue')} AS forma, upper(modelo_nue) AS destino
    FROM model_dictionary WHERE modelo_nue IS NOT NULL) f
  WHERE forma IS NOT NULL
),
cand AS (
  SELECT forma, CASE WHEN count(*) = 1 THEN min(destino) END AS propuesta FROM forms GROUP BY forma
),
models AS (
  SELECT upper(modelo_mercaderia) AS modelo, count(*)::BIGINT AS n_lineas
  FROM unmapped WHERE modelo_mercaderia IS NOT NULL GROUP BY 1
)
SELECT m.modelo, m.n_lineas, c.propuesta
FROM models m LEFT JOIN cand c ON {NORMAL_FORM.format('m.modelo')} = c.forma
"""

APPROX_DISTINCT_MODELS_BY_MONTH_SQL = """
SELECT last_day(fech_ingreso::DATE) AS periodo, count(*)::BIGINT AS n_lineas,
       count(DISTINCT upper(modelo_mercaderia))::BIGINT AS n_modelos
FROM declarations WHERE fech_ingreso IS NOT NULL GROUP BY 1
"""

APPROX_TOP_SENDERS_SQL = """
SELECT remitente, count(*)::BIGINT AS n_aprox,
       count(*) / (SELECT count(*) FROM declarations) AS cuota
FROM declarations WHERE remitente IS NOT NULL
GROUP BY remitente HAVING count(*) >= 0.02 * (SELECT count(*) FROM declarations)
"""

WINDOW_DAYS = "fech_ingreso >= TIMESTAMP '2016-01-01 00:00:00' AND fech_ingreso < TIMESTAMP '2024-07-01 00:00:00'"

DEMAND_VINTAGES_SQL = f"""
WITH b AS (
  SELECT {CLEAN_PRODUCT} AS producto, last_day(fech_ingreso::DATE) AS periodo, lote::BIGINT AS lote,
         coalesce(sum({nan_null('unidades')}), 0)::DOUBLE AS aporte
  FROM declarations v JOIN model_dictionary d
    ON upper(v.modelo_mercaderia) IS NOT DISTINCT FROM upper(d.modelo_ant)
  WHERE {SENDER_MATCH} AND {BRAND_MATCH} AND borrar IS DISTINCT FROM 'SI' AND modelo_nue IS NOT NULL AND {WINDOW_DAYS}
  GROUP BY ALL)
SELECT producto, periodo, lote, (row_number() OVER w)::INT AS revision, aporte, sum(aporte) OVER w AS conocido
FROM b WINDOW w AS (PARTITION BY producto, periodo ORDER BY lote)
"""

DICTIONARY_CHANGE_IMPACT_SQL = f"""
WITH entries AS (
  SELECT modelo_ant, modelo_nue, borrar, 0 AS nueva FROM model_dictionary
  UNION ALL
  SELECT modelo, propuesta, CASE WHEN propuesta IN (
    SELECT upper(modelo_nue) FROM model_dictionary WHERE borrar = 'SI' AND modelo_nue IS NOT NULL) THEN 'SI' END, 1
  FROM ({SUGGEST_DICTIONARY_ENTRIES_SQL}) s WHERE propuesta IS NOT NULL)
SELECT {CLEAN_PRODUCT} AS producto, last_day(fech_ingreso::DATE) AS periodo, sum(nueva)::BIGINT AS n_lineas,
       coalesce(sum({nan_null('unidades')}) FILTER (WHERE nueva = 0), 0)::DOUBLE AS antes,
       coalesce(sum({nan_null('unidades')}), 0)::DOUBLE AS despues
FROM declarations v JOIN entries d ON upper(v.modelo_mercaderia) IS NOT DISTINCT FROM upper(d.modelo_ant)
WHERE {SENDER_MATCH} AND {BRAND_MATCH} AND borrar IS DISTINCT FROM 'SI' AND modelo_nue IS NOT NULL AND {WINDOW_DAYS}
GROUP BY ALL HAVING sum(nueva) > 0
"""
