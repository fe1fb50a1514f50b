-- Histogram of fact heat rates in twenty equal-width buckets over [0, 20000).
SELECT CAST(CASE WHEN heat_rate_btu_per_kwh < 0 THEN 0
                 WHEN heat_rate_btu_per_kwh >= 20000 THEN 21
                 ELSE floor(heat_rate_btu_per_kwh / 20000 * 20) + 1 END AS INTEGER) AS bucket,
       count(*) AS fact_rows
FROM {{generation_fact}}
WHERE heat_rate_btu_per_kwh IS NOT NULL
GROUP BY 1
