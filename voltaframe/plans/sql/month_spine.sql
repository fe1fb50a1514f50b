-- Month starts from the first reporting month up to, excluding, the month after the last.
SELECT CAST(d AS DATE) AS date_month
FROM (SELECT date_trunc('month', min(report_date)) AS s,
             date_trunc('month', max(report_date)) + INTERVAL 1 MONTH AS e FROM generation_fuel),
     LATERAL unnest(generate_series(s, e - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS t(d)
