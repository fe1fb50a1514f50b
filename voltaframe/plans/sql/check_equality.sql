-- Rows differing between the newest and the previous data-center snapshot (set comparison).
WITH ts AS (SELECT DISTINCT snapshot_ts FROM data_center_snapshots),
a AS (SELECT name, address, latitude, longitude FROM data_center_snapshots
      WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM ts)),
b AS (SELECT name, address, latitude, longitude FROM data_center_snapshots
      WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM ts
                           WHERE snapshot_ts < (SELECT max(snapshot_ts) FROM ts)))
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS which_diff, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
