-- Rows of the newest snapshot without the snapshot time.
SELECT name, address, latitude, longitude FROM data_center_snapshots
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM data_center_snapshots)
