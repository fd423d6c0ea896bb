SELECT DISTINCT resource_id, counter_name, ts, counter_volume
FROM reading
WHERE resource_id IS NOT NULL AND ts IS NOT NULL
