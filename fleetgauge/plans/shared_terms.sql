-- Terms that the plans' SQL files share. All times are UTC without a zone.
WITH
reading AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts,
                      make_timestamp(epoch_us(recorded_at)) AS recorded_at)
    FROM samples),
flow AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts,
                      make_timestamp(epoch_us(recorded_at)) AS recorded_at)
    FROM flows),
packet_row AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts,
                      make_timestamp(epoch_us(recorded_at)) AS recorded_at)
    FROM packets),
packet AS (
    SELECT *,
           translate(payload, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT DISTINCT * FROM packet_row)),
syn AS (
    SELECT * FROM packet
    WHERE protocol = 'tcp' AND tcp_flags = 'S' AND src_ip IS NOT NULL AND ts IS NOT NULL),
syn_rate AS (
    SELECT *, count(*) OVER (PARTITION BY src_ip ORDER BY ts
                             RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW) AS rate
    FROM syn),
forbidden(sid, text) AS (VALUES (5000001::BIGINT, 'page_id=2'), (5000002::BIGINT, 'inject')),
vm AS (SELECT DISTINCT * FROM vm_info),
nic AS (SELECT mac, rid FROM mac_to_rid WHERE rid IS NOT NULL),
mac_id AS (SELECT mac, id FROM mac_to_rid JOIN rid_to_id USING (rid)),
mac_value AS (
    SELECT mac, CASE WHEN regexp_full_match(digits, '[0-9A-Fa-f]{12}')
                     THEN ('0x' || digits)::BIGINT END AS mac_number
    FROM (SELECT mac, regexp_replace(mac, '[:.-]', '', 'g') AS digits
          FROM (SELECT src_mac AS mac FROM flow UNION SELECT dst_mac FROM flow))
    WHERE mac IS NOT NULL),
cpu AS (
    SELECT resource_id, resource_id AS rid, ts, recorded_at, date_trunc('hour', ts) AS hour_start,
           coalesce(counter_volume, 0) AS volume
    FROM reading
    WHERE counter_name = 'cpu_util' AND resource_id IS NOT NULL AND ts IS NOT NULL),
talk AS (
    SELECT src_mac, dst_mac, ts, recorded_at, coalesce(bandwidth, 0) AS bandwidth
    FROM flow WHERE src_mac IS NOT NULL AND dst_mac IS NOT NULL),

-- The two hours that connection graphs cover.
recent_cpu AS (
    SELECT rid, avg(volume) AS cpu_util FROM cpu
    WHERE ts BETWEEN '2024-12-31 22:30:00' AND '2025-01-01 00:30:00' GROUP BY rid),
recent_vm AS (
    SELECT id, rid, cpu_util, project, user_name, hostname
    FROM recent_cpu JOIN vm USING (rid) JOIN rid_to_id USING (rid)),
recent_pair AS (
    SELECT src_mac, dst_mac, count(*) AS reading_count, avg(bandwidth) AS bandwidth FROM talk
    WHERE ts BETWEEN '2024-12-31 22:30:00' AND '2025-01-01 00:30:00' GROUP BY ALL),
recent_link AS (
    SELECT s.id AS src, d.id AS dst, sum(bandwidth) AS bandwidth
    FROM recent_pair JOIN mac_id s ON s.mac = src_mac JOIN mac_id d ON d.mac = dst_mac
    GROUP BY ALL),
endpoint AS (
    SELECT mac, coalesce(id, mac_number) AS vertex, id IS NOT NULL AS known
    FROM mac_value LEFT JOIN mac_id USING (mac) WHERE vertex IS NOT NULL),
resolved_pair AS (
    SELECT src_mac, dst_mac, s.vertex AS src_id, d.vertex AS dst_id,
           s.known AS src_known, d.known AS dst_known, bandwidth
    FROM recent_pair JOIN endpoint s ON s.mac = src_mac JOIN endpoint d ON d.mac = dst_mac),
centre AS (SELECT rid AS vmid, min(id) AS centre_id FROM rid_to_id GROUP BY rid),
ego_member AS (
    SELECT centre_id, recent_vm.*
    FROM (SELECT id AS centre_id, id FROM rid_to_id
          UNION SELECT src, dst FROM recent_link
          UNION SELECT dst, src FROM recent_link)
    JOIN recent_vm USING (id)),
ego_link AS (
    SELECT s.centre_id, src AS source, dst AS target, bandwidth
    FROM recent_link
    JOIN ego_member s ON s.id = src
    JOIN ego_member d ON d.id = dst AND d.centre_id = s.centre_id),

-- The graph of all flows.
arc AS (
    SELECT DISTINCT s.id AS src, d.id AS dst
    FROM flow JOIN mac_id s ON s.mac = src_mac JOIN mac_id d ON d.mac = dst_mac
    WHERE s.id <> d.id),
adjacent AS (SELECT src AS id, dst AS peer FROM arc UNION SELECT dst, src FROM arc),

-- Addresses and allow rules as numbers.
ip_value AS (
    SELECT text, ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS address
    FROM (SELECT text, try_cast(string_split(text, '.') AS BIGINT[]) AS octets
          FROM (SELECT src_ip AS text FROM packets
                UNION SELECT split_part(remote_ip_prefix, '/', 1) FROM allow_rules)
          WHERE regexp_full_match(text, '[0-9]{1,3}(\.[0-9]{1,3}){3}'))
    WHERE list_max(octets) <= 255),
rule AS (
    SELECT r.*, address - address % size AS first_ip, address - address % size + size - 1 AS last_ip
    FROM (SELECT *, CASE WHEN regexp_full_match(remote_ip_prefix, '[0-9.]+/([0-2]?[0-9]|3[0-2])')
                         THEN 1::BIGINT << (32 - split_part(remote_ip_prefix, '/', 2)::INT)
                    END AS size
          FROM allow_rules) r
    LEFT JOIN ip_value ON text = split_part(remote_ip_prefix, '/', 1)),
covering AS (
    SELECT DISTINCT packet_id, ts, rid, rule_id
    FROM packet p
    LEFT JOIN ip_value ON text = src_ip
    JOIN nic ON mac = dst_mac JOIN vm_groups USING (rid) JOIN rule r USING (group_id)
    WHERE (r.protocol IS NULL OR r.protocol = p.protocol)
      AND (port_min IS NULL OR dst_port >= port_min)
      AND (port_max IS NULL OR dst_port <= port_max)
      AND (remote_ip_prefix IS NULL OR address BETWEEN first_ip AND last_ip))
