-- Revision log: what each delivery added to each state and month, with the totals before and after it.
WITH added AS (
    SELECT delivered_on, state, CAST(date_trunc('month', report_date) AS DATE) AS report_month_start,
           count(*) AS reports_added, sum(net_generation_mwh) AS mwh
    FROM generation_deliveries LEFT JOIN plants USING (plant_id_eia) WHERE net_generation_mwh >= 0 GROUP BY ALL
)
SELECT delivered_on, state, report_month_start, reports_added,
       sum(mwh) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS total_before_mwh,
       sum(mwh) OVER (w ROWS UNBOUNDED PRECEDING) AS total_after_mwh
FROM added WINDOW w AS (PARTITION BY state, report_month_start ORDER BY delivered_on)
