-- Every workbook row with its typed values, key and first failing rule (NULL when accepted).
WITH tabs AS (
    SELECT file_name, sheet_name,
           bool_or(coalesce(list_has_all(header,
               ['ZONE_NAME', 'YEAR', 'MONTH', 'PEAK_MW', 'ENERGY_GWH']), false)) AS tab_ok
    FROM forecast_sheets GROUP BY file_name, sheet_name
), cells AS (
    SELECT r.*, t.tab_ok,
        regexp_replace(r.year, '^\s+|\s+$', '', 'g') AS year_txt,
        regexp_replace(r.month, '^\s+|\s+$', '', 'g') AS month_txt,
        regexp_replace(r.peak_mw, '^\s+|\s+$', '', 'g') AS peak_txt,
        regexp_replace(r.energy_gwh, '^\s+|\s+$', '', 'g') AS energy_txt,
        TRY_CAST(substr(r.file_name, 1, 4) AS INTEGER) AS publication_year
    FROM forecast_rows r
    LEFT JOIN tabs t ON r.file_name = t.file_name AND r.sheet_name = t.sheet_name
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(year_txt, '[+-]?[0-9]+') THEN TRY_CAST(year_txt AS INTEGER) END
            AS year_v,
        CASE WHEN regexp_full_match(month_txt, '[+-]?[0-9]+') THEN TRY_CAST(month_txt AS INTEGER) END
            AS month_v,
        (peak_txt IS NULL OR peak_txt = ''
         OR regexp_full_match(peak_txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))
        AND (energy_txt IS NULL OR energy_txt = ''
         OR regexp_full_match(energy_txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))
            AS numbers_ok
    FROM cells
)
SELECT file_name, sheet_name, row_number, zone_name, publication_year,
    year_v AS year, month_v AS month,
    CASE WHEN peak_txt IS NULL OR peak_txt = '' THEN NULL ELSE TRY_CAST(peak_txt AS DOUBLE) END
        AS peak_mw,
    CASE WHEN energy_txt IS NULL OR energy_txt = '' THEN NULL
         ELSE TRY_CAST(energy_txt AS DOUBLE) END AS energy_gwh,
    CASE WHEN NOT coalesce(tab_ok, false) THEN 'missing_columns'
         WHEN zone_name IS NULL OR year IS NULL OR month IS NULL OR publication_year IS NULL
             THEN 'missing_value'
         WHEN year_v IS NULL THEN 'bad_year'
         WHEN month_v IS NULL THEN 'bad_month'
         WHEN NOT numbers_ok THEN 'bad_number' END AS reason,
    CAST(publication_year AS VARCHAR) || '-' || zone_name || '-' || CAST(year_v AS VARCHAR)
        || '-' || CAST(month_v AS VARCHAR) AS pk
FROM typed
