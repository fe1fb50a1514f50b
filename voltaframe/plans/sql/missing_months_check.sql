-- Monthly dates between the first and last summary date that have no summary row.
WITH b AS (SELECT min(report_date) AS m0, max(report_date) AS m1
           FROM {{monthly_generation_summary}}),
expected AS (
    SELECT CAST(m0 + to_months(CAST(k AS INTEGER)) AS DATE) AS report_date
    FROM b, LATERAL range(0, (year(m1) - year(m0)) * 12 + month(m1) - month(m0) + 1) AS t(k)
    WHERE m0 IS NOT NULL
)
SELECT report_date FROM expected
WHERE report_date NOT IN (SELECT report_date FROM {{monthly_generation_summary}})
