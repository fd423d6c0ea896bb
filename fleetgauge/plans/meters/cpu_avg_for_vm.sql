SELECT resource_id AS vmid, avg(volume) AS cpu_utilization
FROM cpu
WHERE resource_id = 'b94f62d7-18ce-4a35-8e71-f109207d679a'
  AND ts BETWEEN '2024-12-31 23:30:00' AND '2025-01-01 00:30:00'
GROUP BY resource_id
