-- Periods of successive snapshots that list a data center; an entry opens a period if the snapshot before lacks it.
WITH times AS (
    SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS before, lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS after
    FROM (SELECT DISTINCT snapshot_ts FROM data_center_snapshots)
), listed AS (
    SELECT DISTINCT name, address, snapshot_ts FROM data_center_snapshots
), opened AS (
    SELECT l.*, t.after, lag(l.snapshot_ts) OVER w IS DISTINCT FROM t.before OR t.before IS NULL AS opens
    FROM listed l JOIN times t USING (snapshot_ts) WINDOW w AS (PARTITION BY name, address ORDER BY l.snapshot_ts)
), numbered AS (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY name, address ORDER BY snapshot_ts) AS period FROM opened
)
SELECT name, address, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(*) AS snapshot_count,
       arg_max(struct_pack(t := after), snapshot_ts).t AS removed_at
FROM numbered GROUP BY name, address, period
