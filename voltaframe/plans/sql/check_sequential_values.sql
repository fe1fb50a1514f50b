-- Landed forecast months that do not follow the previous month in their vintage, zone and year.
SELECT * FROM (
    SELECT publication_year, zone_name, year, month,
           lag(month) OVER (PARTITION BY publication_year, zone_name, year ORDER BY month)
               AS previous_month
    FROM {{ingest_load_forecasts}})
WHERE previous_month IS NOT NULL AND month <> previous_month + 1
