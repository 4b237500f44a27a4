SELECT request_id, upper(regexp_replace(item, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS ticker,
    min(place) AS place
FROM (
    SELECT request_id, unnest(string_split(tickers, ',')) AS item,
        generate_subscripts(string_split(tickers, ','), 1) AS place
    FROM compare_requests)
WHERE ticker <> ''
GROUP BY ALL
