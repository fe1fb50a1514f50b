-- Yearly energy and peak load per zone and vintage, with growth within the vintage and revision against an earlier one.
WITH yearly AS (
    SELECT publication_year, zone_name, year, CASE WHEN count(energy_gwh) = 12 THEN sum(energy_gwh) END AS energy_gwh,
           max(peak_mw) AS peak_mw
    FROM {{ingest_load_forecasts}} WHERE month BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT y.*, y.energy_gwh / nullif((SELECT energy_gwh FROM yearly b WHERE b.publication_year = y.publication_year
                                   AND b.zone_name = y.zone_name AND b.year = y.year - 1), 0) AS growth_ratio,
       y.energy_gwh / nullif((SELECT arg_max(energy_gwh, publication_year) FROM yearly b WHERE b.zone_name = y.zone_name
                              AND b.year = y.year AND b.publication_year < y.publication_year
                              AND b.energy_gwh IS NOT NULL), 0) AS revision_ratio
FROM yearly y
