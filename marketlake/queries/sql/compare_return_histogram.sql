SELECT request_id, ticker, bin::INT AS bin,
    count(*) FILTER (least(floor((return_pct - lo) / (hi - lo) * 20), 19) = bin) AS return_count,
    lo AS range_low, hi AS range_high, (hi - lo) / 20 AS bin_width
FROM (SELECT *, unnest(range(20)) AS bin FROM requested_returns WHERE lo < hi)
GROUP BY ALL
