SELECT * EXCLUDE (file_name, line_no, line)
FROM parsed_lines
WHERE feed IN ('stocks', 'crypto_bulk', 'crypto_live', 'crypto_news', 'news_rss', 'intraday')
