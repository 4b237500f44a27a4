SELECT ticker, sum(headline_count)::BIGINT AS news_rows FROM news_volume_per_coin GROUP BY ALL
