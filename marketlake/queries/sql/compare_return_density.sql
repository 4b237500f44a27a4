WITH fits AS (
    SELECT request_id, ticker, lo, IF(hi = lo, 1, hi - lo) AS span, count(*) AS n,
        avg(return_pct) AS mean,
        CASE WHEN count(*) = 1 THEN 1
            WHEN min(return_pct) < max(return_pct) THEN stddev_samp(return_pct) END AS deviation
    FROM requested_returns GROUP BY ALL),
curves AS (
    SELECT *, lo + point * (span / 60) AS x,
        n * greatest(span / 12, 0.5) * exp(-pow((x - mean) / deviation, 2) / 2)
            / (deviation * sqrt(2 * pi())) AS height
    FROM (SELECT *, unnest(range(61))::INT AS point FROM fits))
SELECT request_id, ticker, point, x, IF(height < 1e-300, 0, height) AS density FROM curves
