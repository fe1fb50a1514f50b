-- Plants whose latitude lies outside [17, 72].
SELECT plant_id_eia, latitude FROM plants WHERE NOT (latitude >= 17 AND latitude <= 72)
