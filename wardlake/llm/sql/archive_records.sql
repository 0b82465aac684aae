WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS original_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
    -- Base32: one character for every five bits.
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[substr(bits, start, 5)::BIT::INT + 1] FOR start IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = original_id, 'response', 'revisit') AS record_type,
    nullif(original_id, page_id) AS refers_to
FROM payloads
