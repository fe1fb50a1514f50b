-- Per state over the twelve months before 2025-07-01: generation, mean heat rate, plant count.
SELECT state, sum(total_net_generation_mwh) AS total_generation_mwh,
       avg(heat_rate_btu_per_kwh) AS avg_heat_rate,
       count(DISTINCT plant_id_eia) AS plant_count
FROM {{monthly_generation_summary}}
WHERE report_date >= DATE '2024-07-01' AND state IS NOT NULL
GROUP BY state
