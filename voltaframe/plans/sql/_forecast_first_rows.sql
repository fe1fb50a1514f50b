-- Accepted workbook rows ranked by position within their key (1 = the row that is landed).
SELECT *, row_number() OVER (PARTITION BY pk ORDER BY file_name, row_number, sheet_name) AS rank_in_key
FROM {{_forecast_rows_checked}}
WHERE reason IS NULL
