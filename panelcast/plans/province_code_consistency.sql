-- region rows of the three region-level feeds.
WITH rows AS (
  SELECT adcode, province FROM monthly_sales UNION ALL SELECT adcode, province FROM search_volume
  UNION ALL SELECT adcode, province FROM forecast_requests
), c AS (SELECT adcode, province, count(*) AS n FROM rows WHERE province IS NOT NULL GROUP BY adcode, province)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY adcode ORDER BY n DESC, province) AS rn FROM c)
SELECT adcode, count(*) AS n_spellings, max(CASE WHEN rn = 1 THEN province END) AS canonical,
       CAST(sum(CASE WHEN rn > 1 THEN n ELSE 0 END) AS BIGINT) AS n_rows_other,
       (SELECT count(*) FROM rows r WHERE r.adcode = ranked.adcode AND r.province IS NULL) AS n_null
FROM ranked GROUP BY adcode HAVING count(*) >= 2
