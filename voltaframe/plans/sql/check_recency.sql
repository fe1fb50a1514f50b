-- States whose latest staged month is before 2025-01-01 (six months before 2025-07-01).
SELECT state, max(report_date) AS most_recent FROM {{stage_generation}} GROUP BY state
HAVING max(report_date) < DATE '2025-01-01'
