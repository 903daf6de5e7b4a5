WITH entries AS (
    SELECT line_no, regexp_replace(line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS proxy
    FROM proxy_list WHERE proxy <> '' ORDER BY line_no OFFSET 3
), listed AS (
    SELECT proxy, min(line_no) AS line_no FROM entries GROUP BY proxy
)
SELECT l.proxy, l.line_no,
    CASE WHEN bool_or(status = 200) THEN 'ok' WHEN bool_or(attempt_no = 2) THEN 'exhausted'
        ELSE 'pending' END AS outcome,
    min(attempt_no) FILTER (status = 200) AS ok_pass,
    count(probe_id) AS n_probes
FROM listed l LEFT JOIN proxy_probes p ON p.proxy = l.proxy AND p.attempt_no IN (1, 2)
GROUP BY l.proxy, l.line_no
