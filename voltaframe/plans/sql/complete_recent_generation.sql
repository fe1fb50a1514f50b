-- Chain-ladder estimate per energy source: months grow with age as older months did.
WITH rows AS (
    SELECT energy_source_code AS source, date_trunc('month', report_date) AS m, net_generation_mwh AS mwh,
           greatest(date_diff('month', report_date, delivered_on), 0) AS age,
           greatest(date_diff('month', report_date, (SELECT max(delivered_on) FROM generation_deliveries)), 0) AS k
    FROM generation_deliveries WHERE net_generation_mwh >= 0
), ages AS (
    SELECT unnest(range(0, (SELECT max(k) + 1 FROM rows))) AS age
), growth AS (
    SELECT source, a.age, coalesce(sum(mwh) FILTER (WHERE r.age <= a.age + 1)
           / nullif(sum(mwh) FILTER (WHERE r.age <= a.age), 0), 1) AS factor
    FROM rows r JOIN ages a ON a.age < k GROUP BY ALL
), reported AS (
    SELECT source, m, k, sum(mwh) AS reported_mwh FROM rows GROUP BY ALL
), expected AS (
    SELECT *, reported_mwh * coalesce((SELECT product(factor) FROM growth g WHERE g.source IS NOT DISTINCT FROM r.source
                                       AND g.age >= r.k), 1) AS expected_mwh FROM reported r
)
SELECT source AS energy_source_code, CAST(m AS DATE) AS report_month_start, reported_mwh, expected_mwh,
       reported_mwh / nullif(expected_mwh, 0) AS completeness
FROM expected
