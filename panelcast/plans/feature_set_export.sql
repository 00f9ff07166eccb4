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
), panel AS (
  SELECT CAST(NULL AS BIGINT) AS id, province, adcode, model, bodyType, regYear, regMonth,
         salesVolume, salesVolume AS label, false AS is_future, line_no AS seq, mt
  FROM history
  UNION ALL
  SELECT id, province, adcode, model, CAST(NULL AS VARCHAR), regYear, regMonth,
         CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), true, id,
         CAST((regYear - 2016) * 12 + regMonth AS INTEGER)
  FROM forecast_requests
), targets AS (SELECT CAST(t AS INTEGER) AS target FROM range(25, 29) r(t))
, roles AS (
  SELECT target, 'train' AS role, 13 AS lo, target - 5 AS hi FROM targets
  UNION ALL SELECT target, 'valid', target - 4, target - 4 FROM targets
  UNION ALL SELECT target, 'refit', 13, target - 1 FROM targets
  UNION ALL SELECT target, 'test', target, target FROM targets
)
SELECT r.target, r.role, count(p.mt) AS n_rows, count(p.label) AS n_labelled
FROM roles r LEFT JOIN panel p ON p.mt BETWEEN r.lo AND r.hi
GROUP BY r.target, r.role
