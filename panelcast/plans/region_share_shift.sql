-- history: per series-month, the valid sales line with the largest line_no.
WITH valid AS (
  SELECT * FROM monthly_sales
  WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017
    AND salesVolume IS NOT NULL AND salesVolume >= 0
), history AS (
  SELECT line_no, province, adcode, model, bodyType, regYear, regMonth, salesVolume, loaded_at,
         CAST((regYear - 2016) * 12 + regMonth AS INTEGER) AS mt
  FROM (SELECT *, row_number() OVER (PARTITION BY adcode, model, regYear, regMonth
                                     ORDER BY line_no DESC) AS rn FROM valid)
  WHERE rn = 1
), t AS (
  SELECT sum(CASE WHEN regYear = 2016 THEN salesVolume END) AS ta,
         sum(CASE WHEN regYear = 2017 THEN salesVolume END) AS tb FROM history
)
SELECT adcode,
       coalesce(sum(CASE WHEN regYear = 2016 THEN salesVolume END), 0) / (SELECT ta FROM t) AS share_first,
       coalesce(sum(CASE WHEN regYear = 2017 THEN salesVolume END), 0) / (SELECT tb FROM t) AS share_second,
       coalesce(sum(CASE WHEN regYear = 2017 THEN salesVolume END), 0) / (SELECT tb FROM t)
         - coalesce(sum(CASE WHEN regYear = 2016 THEN salesVolume END), 0) / (SELECT ta FROM t) AS share_change
FROM history GROUP BY adcode
