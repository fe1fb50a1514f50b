-- Generation rows since 2010 whose plant id is not in the register.
SELECT plant_id_eia FROM generation_fuel g
WHERE report_date >= DATE '2010-01-01' AND plant_id_eia IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM plants p WHERE p.plant_id_eia = g.plant_id_eia)
