SELECT coalesce(o.src, i.dst) AS id, coalesce(o.dst, i.src) AS neighbor_id,
       o.bandwidth AS bandwidth_out, i.bandwidth AS bandwidth_in
FROM recent_link o FULL JOIN recent_link i ON o.src = i.dst AND o.dst = i.src
