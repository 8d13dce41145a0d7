"""Reference SQL (DuckDB dialect) for the silver jobs, over the source tables
registered as views under their own names. Tests run each statement and
compare it with the Spark job of the same name."""

# Vendor keyword tests: sender ignoring case, brand with case respected.
SENDER_MATCH = "regexp_matches(remitente, 'TP LINK|TP-LINK|TPLINK', 'i')"
BRAND_MATCH = ("(contains(marca_comercial, 'TP LINK') OR contains(marca_comercial, 'TP-LINK') "
               "OR contains(marca_comercial, 'TPLINK') OR contains(marca_comercial, 'T P LINK') "
               "OR contains(marca_comercial, 'TP-Link'))")
LINE_COLS = "refrendo, nume_serie, remitente, marca_comercial, modelo_mercaderia, fech_ingreso, unidades"


def nan_null(col: str) -> str:
    """NaN as NULL; the text test is immune to how the engine compares NaN."""
    return f"CASE WHEN lower(CAST({col} AS VARCHAR)) = 'nan' THEN NULL ELSE {col} END"


def is_nan(col: str) -> str:
    return f"coalesce(lower(CAST({col} AS VARCHAR)) = 'nan', false)"


CLEAN_PRODUCT = ("translate(upper(modelo_nue), ' ,;={}()' || chr(10) || chr(9), '____')")

JOINED = f"""
SELECT v.refrendo, v.nume_serie, v.modelo_mercaderia, v.fech_ingreso, v.unidades,
       d.modelo_ant, d.modelo_nue, d.borrar
FROM (SELECT * FROM declarations WHERE {SENDER_MATCH} AND {BRAND_MATCH}) v
LEFT JOIN model_dictionary d
  ON upper(v.modelo_mercaderia) IS NOT DISTINCT FROM upper(d.modelo_ant)
"""

UNFLAGGED = f"SELECT * FROM ({JOINED}) j WHERE borrar IS DISTINCT FROM 'SI'"

SILVER = f"""
SELECT fecha_venta, producto, coalesce(sum(u), 0)::DOUBLE AS unidades
FROM (SELECT fech_ingreso AS fecha_venta, {CLEAN_PRODUCT} AS producto,
             {nan_null('unidades')} AS u
      FROM ({UNFLAGGED}) k) s
WHERE producto IS NOT NULL AND fecha_venta IS NOT NULL
GROUP BY fecha_venta, producto
"""

FILTER_SENDER_SQL = f"SELECT {LINE_COLS} FROM declarations WHERE {SENDER_MATCH}"

FILTER_BRAND_SQL = f"SELECT {LINE_COLS} FROM declarations WHERE {SENDER_MATCH} AND {BRAND_MATCH}"

FILTER_DATE_RANGE_SQL = f"""
SELECT {LINE_COLS} FROM declarations
WHERE fech_ingreso >= TIMESTAMP '2016-01-01 00:00:00' AND fech_ingreso < TIMESTAMP '2024-07-01 00:00:00'
"""

JOIN_DICTIONARY_SQL = JOINED

EXCLUDE_FLAGGED_SQL = UNFLAGGED

AUDIT_UNMAPPED_SQL = f"SELECT * FROM ({UNFLAGGED}) u WHERE modelo_nue IS NULL"

STREAMING_UNMAPPED_ALERTS_SQL = f"""
SELECT v.refrendo, v.nume_serie, v.modelo_mercaderia, v.fech_ingreso, v.unidades, v.lote
FROM (SELECT * FROM declarations WHERE {SENDER_MATCH} AND {BRAND_MATCH}) v
LEFT JOIN model_dictionary d
  ON upper(v.modelo_mercaderia) IS NOT DISTINCT FROM upper(d.modelo_ant)
WHERE d.borrar IS DISTINCT FROM 'SI' AND d.modelo_nue IS NULL
"""

CHECK_NO_FLAGGED_SQL = f"""
SELECT count(*) FILTER (WHERE borrar = 'SI')::BIGINT AS n_flagged,
       count(*) FILTER (WHERE upper(trim(borrar)) = 'SI' AND borrar <> 'SI')::BIGINT AS n_other_case,
       count(*)::BIGINT AS n_rows
FROM ({UNFLAGGED}) u
"""

BUILD_SILVER_SQL = SILVER

SILVER_FUNNEL_COUNTS_SQL = f"""
WITH j AS ({JOINED})
SELECT * FROM (VALUES
  (1, 'raw', (SELECT count(*) FROM declarations)),
  (2, 'sender', (SELECT count(*) FROM declarations WHERE {SENDER_MATCH})),
  (3, 'brand', (SELECT count(*) FROM declarations WHERE {SENDER_MATCH} AND {BRAND_MATCH})),
  (4, 'joined', (SELECT count(*) FROM j)),
  (5, 'unflagged', (SELECT count(*) FROM j WHERE borrar IS DISTINCT FROM 'SI')),
  (6, 'unmapped', (SELECT count(*) FROM j WHERE borrar IS DISTINCT FROM 'SI' AND modelo_nue IS NULL)),
  (7, 'usable', (SELECT count(*) FROM j WHERE borrar IS DISTINCT FROM 'SI'
                 AND modelo_nue IS NOT NULL AND fech_ingreso IS NOT NULL))
) t(paso_orden, paso, filas)
"""

DISTINCT_BRANDS_SQL = f"""
SELECT marca_comercial, count(*)::BIGINT AS n_lineas, coalesce({BRAND_MATCH}, false) AS acepta
FROM declarations WHERE {SENDER_MATCH}
GROUP BY marca_comercial
"""

MONTHLY_UNITS_BY_SENDER_GROUP_SQL = f"""
SELECT remitente, last_day(fech_ingreso::DATE) AS periodo, count(*)::BIGINT AS n_lineas,
       coalesce(sum({nan_null('unidades')}), 0)::DOUBLE AS unidades
FROM declarations
WHERE {SENDER_MATCH} AND {BRAND_MATCH}
  AND fech_ingreso >= TIMESTAMP '2016-01-01 00:00:00' AND fech_ingreso < TIMESTAMP '2024-07-01 00:00:00'
GROUP BY ALL
"""

HEAD_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY fecha_venta, producto)::INT AS orden, fecha_venta, producto, unidades
FROM ({SILVER}) s ORDER BY fecha_venta, producto LIMIT 5
"""

TAIL_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY fecha_venta, producto)::INT AS orden, fecha_venta, producto, unidades
FROM (SELECT * FROM ({SILVER}) s ORDER BY fecha_venta DESC, producto DESC LIMIT 5) t
"""
