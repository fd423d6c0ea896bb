SELECT resource_id, avg(volume) AS cpu_util
FROM cpu
WHERE ts BETWEEN '2024-12-31 23:30:00' AND '2025-01-01 00:30:00'
GROUP BY resource_id
