-- Monthly generation and fuel burned by fuel category from 2020 on.
SELECT report_date, report_year, report_month, fuel_category,
       sum(total_net_generation_mwh) AS generation_mwh,
       sum(total_fuel_consumed_mmbtu) AS fuel_consumed_mmbtu
FROM {{monthly_generation_summary}}
WHERE report_date >= DATE '2020-01-01' AND fuel_category IS NOT NULL
GROUP BY ALL
