-- Plants whose non-NULL net generation has exactly one distinct value.
SELECT plant_id_eia FROM generation_fuel GROUP BY plant_id_eia
HAVING count(DISTINCT net_generation_mwh) = 1
