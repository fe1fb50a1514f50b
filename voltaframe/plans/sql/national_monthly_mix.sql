-- Generation by report month and fuel category, dates as ISO-8601 text.
SELECT strftime(report_date, '%Y-%m-%dT00:00:00.000Z') AS report_date, fuel_category,
       sum(total_net_generation_mwh) AS generation_mwh
FROM {{monthly_generation_summary}}
GROUP BY report_date, fuel_category
