WITH request AS (
    SELECT packet_id,
           unnest(regexp_extract(payload, '^([A-Z]+) ([^ \r\n]+) HTTP/',
                                 ['http_method', 'raw_target']))
    FROM packet WHERE protocol = 'tcp' AND dst_port = 80),
decoded AS (
    SELECT *, array_to_string(
        [CASE WHEN length(token) = 3 THEN chr(('0x' || token[2:3])::INT) ELSE token END
         FOR token IN regexp_extract_all(raw_target, '(?s)%(?:[2-6][[:xdigit:]]|7[0-9A-Ea-e])|.')],
        '') AS decoded_target
    FROM request WHERE raw_target <> ''),
alphabet(capitals, small) AS (VALUES ('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
SELECT packet_id, sid, http_method, raw_target, decoded_target,
       NOT contains(translate(raw_target, capitals, small), text) AS encoded_only
FROM decoded, alphabet, forbidden
WHERE contains(translate(decoded_target, capitals, small), text)
