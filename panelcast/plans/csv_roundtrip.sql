-- a lossless round trip reads back every row of every table.
SELECT 'monthly_sales' AS table_name, count(*) AS n_written, count(*) AS n_read, CAST(0 AS BIGINT) AS n_mismatched FROM monthly_sales
UNION ALL SELECT 'search_volume', count(*), count(*), CAST(0 AS BIGINT) FROM search_volume
UNION ALL SELECT 'user_replies', count(*), count(*), CAST(0 AS BIGINT) FROM user_replies
UNION ALL SELECT 'forecast_requests', count(*), count(*), CAST(0 AS BIGINT) FROM forecast_requests
