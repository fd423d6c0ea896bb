SELECT 'VmTable_cpu_util_2024_12_31_23_30_00_to_2025_01_01_00_30_00' AS table_name,
       resource_id, counter_volume
FROM reading
WHERE counter_name = 'cpu_util' AND ts BETWEEN '2024-12-31 23:30:00' AND '2025-01-01 00:30:00'
