SELECT ticker, row_number() OVER (ORDER BY news_rows DESC, ticker)::INT AS rank, news_rows
FROM symbol_rollup
QUALIFY rank <= 3
