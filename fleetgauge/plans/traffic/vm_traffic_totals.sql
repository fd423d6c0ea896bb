WITH link AS (
    SELECT s.id AS src, d.id AS dst, sum(mean) AS bandwidth
    FROM (SELECT src_mac, dst_mac, avg(bandwidth) AS mean FROM talk GROUP BY ALL)
    JOIN mac_id s ON s.mac = src_mac JOIN mac_id d ON d.mac = dst_mac
    WHERE s.id <> d.id GROUP BY ALL),
contact AS (
    SELECT coalesce(o.src, i.dst) AS id, coalesce(o.dst, i.src) AS peer,
           o.bandwidth AS sent, i.bandwidth AS received
    FROM link o FULL JOIN link i ON o.src = i.dst AND o.dst = i.src)
SELECT id, count(sent) AS out_degree, count(received) AS in_degree,
       count(sent + received) AS mutual_peers,
       coalesce(sum(sent), 0) AS bandwidth_out, coalesce(sum(received), 0) AS bandwidth_in,
       first(peer ORDER BY round(coalesce(sent, 0) + coalesce(received, 0), 6) DESC, peer)
           AS main_peer
FROM rid_to_id LEFT JOIN contact USING (id)
GROUP BY id
