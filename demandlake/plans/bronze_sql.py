"""Reference SQL (DuckDB dialect) for the bronze reports, over the source
tables registered as views under their own names."""

CLEAN = "translate({}, ' ,;={{}}()' || chr(10) || chr(9), '____')"

HEADERS = f"""
SELECT archivo, posicion, original, {CLEAN.format('original')} AS limpio
FROM (SELECT archivo, unnest(celdas) AS original, generate_subscripts(celdas, 1)::INT AS posicion
      FROM sheet_rows WHERE hoja = 'Hoja1' AND fila = 1) h
"""

SANITIZE_HEADERS_SQL = HEADERS

VALIDATE_SHEET_ROWS_SQL = f"""
WITH hc AS (SELECT archivo, posicion, limpio AS columna FROM ({HEADERS}) h),
c AS (
  SELECT archivo, fila, unnest(celdas) AS valor, generate_subscripts(celdas, 1)::INT AS posicion
  FROM sheet_rows WHERE hoja = 'Hoja1' AND fila > 1
),
j AS (SELECT c.archivo, c.fila, hc.columna, c.valor, trim(c.valor) AS v
      FROM c JOIN hc ON c.archivo = hc.archivo AND c.posicion = hc.posicion)
SELECT archivo, fila, columna, valor FROM j
WHERE v <> '' AND (
  (columna IN ('AÑO', 'MES') AND NOT regexp_full_match(v, '[+-]?[0-9]+'))
  OR (columna IN ('UNIDADES', 'CIF', 'FOB_USD', 'Tasa__Advalorem', 'KilosNeto')
      AND NOT regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
  OR (columna = 'FECH_INGRESO'
      AND NOT coalesce((regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                        AND try_strptime(v, '%Y-%m-%d') IS NOT NULL)
                       OR regexp_full_match(v, '[0-9]+'), false))
)
"""

SHEET_SUMMARY_CHECK_SQL = r"""
WITH head AS (
  SELECT archivo, unnest(range(1, len(celdas) + 1)) AS pos, celdas AS nombres
  FROM workbook_sheets WHERE posicion_hoja = 1 AND fila = 1),
resumen AS (
  SELECT archivo, posicion_hoja, fila, celdas[1] AS concepto, upper(trim(celdas[1])) AS clave,
         CASE WHEN regexp_full_match(trim(celdas[2]), '-?[0-9]+([.][0-9]+)?') THEN trim(celdas[2])::DOUBLE END AS declarado
  FROM workbook_sheets WHERE posicion_hoja > 1 AND hoja = 'Resumen' AND fila > 1),
lugar AS (
  SELECT r.archivo, r.posicion_hoja, r.fila, min(h.pos) AS pos
  FROM resumen r JOIN head h ON r.archivo = h.archivo AND upper(trim(h.nombres[h.pos])) = r.clave
  WHERE r.clave NOT IN ('', 'FILAS') GROUP BY ALL),
valores AS (
  SELECT l.archivo, l.posicion_hoja, l.fila, trim(d.celdas[l.pos]) AS v
  FROM lugar l LEFT JOIN workbook_sheets d ON d.archivo = l.archivo AND d.posicion_hoja = 1 AND d.fila > 1),
sumas AS (
  SELECT archivo, posicion_hoja, fila,
         coalesce(sum(CASE WHEN regexp_full_match(v, '-?[0-9]+([.][0-9]+)?') THEN v::DOUBLE END), 0) AS calculado,
         count(*) FILTER (WHERE v <> '' AND NOT regexp_full_match(v, '-?[0-9]+([.][0-9]+)?')) AS ilegibles
  FROM valores GROUP BY ALL
  UNION ALL
  SELECT r.archivo, r.posicion_hoja, r.fila, (SELECT count(*) FROM workbook_sheets d
    WHERE d.archivo = r.archivo AND d.posicion_hoja = 1 AND d.fila > 1)::DOUBLE, 0
  FROM resumen r WHERE r.clave = 'FILAS')
SELECT r.archivo, r.posicion_hoja, r.fila, r.concepto, r.declarado, s.calculado, s.ilegibles::BIGINT AS ilegibles,
       coalesce(abs(r.declarado - s.calculado) < 0.005, false) AS cuadra
FROM resumen r LEFT JOIN sumas s USING (archivo, posicion_hoja, fila)
"""
