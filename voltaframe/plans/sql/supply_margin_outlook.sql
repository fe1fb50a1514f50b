-- Forecast peak load of the focus zone against the installed capacity of its service area.
WITH installed AS (
    SELECT report_year, sum(nameplate_capacity_mw) AS capacity_mw FROM plant_capacity JOIN plants USING (plant_id_eia)
    WHERE state = 'IL' AND county IN ('Boone', 'Bureau', 'Carroll', 'Cook', 'DeKalb', 'DuPage', 'Ford', 'Grundy', 'Henry',
        'Iroquois', 'Jo Daviess', 'Kane', 'Kankakee', 'Kendall', 'Lake', 'LaSalle', 'Lee', 'Livingston', 'Marshall',
        'McHenry', 'Ogle', 'Putnam', 'Rock Island', 'Stephenson', 'Will', 'Winnebago')
    GROUP BY ALL
), peaks AS (
    SELECT publication_year, year, peak_mw,
           CAST(least(year, (SELECT max(report_year) FROM plant_capacity)) AS INTEGER) AS capacity_year
    FROM {{load_forecast_outlook}} WHERE zone_name = 'COMED'
)
SELECT publication_year, year, peak_mw, capacity_year, capacity_mw, capacity_mw - peak_mw AS spare_capacity_mw,
       (capacity_mw - peak_mw) / nullif(peak_mw, 0) AS reserve_margin
FROM peaks LEFT JOIN installed ON report_year = capacity_year
