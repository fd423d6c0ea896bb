SELECT DISTINCT ON (resource_id, counter_name)
       resource_id, counter_name, ts, coalesce(counter_volume, 0) AS counter_volume
FROM reading
WHERE resource_id IS NOT NULL AND ts IS NOT NULL
ORDER BY ts DESC, 4 DESC
