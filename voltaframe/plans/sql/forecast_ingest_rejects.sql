-- Every workbook row that is not landed, with the first rule it fails.
SELECT file_name, sheet_name, row_number, reason
FROM {{_forecast_rows_checked}} WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, sheet_name, row_number, 'duplicate_key' AS reason
FROM {{_forecast_first_rows}} WHERE rank_in_key > 1
