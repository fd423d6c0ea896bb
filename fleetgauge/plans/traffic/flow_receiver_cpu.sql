SELECT src_mac, dst_mac, f.ts, bandwidth, f.rid,
       CASE WHEN c.ts >= f.ts - INTERVAL 1 HOUR THEN c.ts END AS cpu_ts,
       CASE WHEN c.ts >= f.ts - INTERVAL 1 HOUR THEN c.volume END AS cpu_util
FROM (SELECT * FROM flow JOIN nic ON mac = dst_mac WHERE ts IS NOT NULL) f
ASOF LEFT JOIN (SELECT rid, ts, max(volume) AS volume FROM cpu GROUP BY ALL) c
    ON c.rid = f.rid AND f.ts >= c.ts
