-- Unbroken periods of generating months per plant, along the calendar of months with any report.
WITH plant_months AS (
    SELECT plant_id_eia, report_month_start AS month, sum(net_generation_mwh) AS mwh
    FROM {{combine_generation}} GROUP BY ALL
), calendar AS (
    SELECT month, row_number() OVER (ORDER BY month) AS place FROM (SELECT DISTINCT month FROM plant_months)
), running AS (
    SELECT *, place - row_number() OVER (PARTITION BY plant_id_eia ORDER BY place) AS period
    FROM plant_months JOIN calendar USING (month) WHERE mwh > 0
)
SELECT plant_id_eia, min(month) AS first_month, max(month) AS last_month, count(*) AS running_months,
       sum(mwh) AS net_generation_mwh, max(place) = (SELECT max(place) FROM calendar) AS ongoing
FROM running GROUP BY plant_id_eia, period
