-- The landed forecast table: the first accepted row per key by workbook position.
SELECT pk, publication_year, zone_name, year, month, peak_mw, energy_gwh
FROM {{_forecast_first_rows}}
WHERE rank_in_key = 1
