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
), req AS (
  SELECT id, adcode, model, CAST((regYear - 2016) * 12 + regMonth AS INTEGER) AS mt FROM forecast_requests
), hv AS (SELECT adcode, model, mt, salesVolume AS value FROM history), f25 AS (
  SELECT s.adcode, s.model, 25 AS mt,
         CAST(coalesce(round_even((SELECT avg(v.value) FROM hv v WHERE v.adcode = s.adcode AND v.model = s.model
                                    AND v.mt BETWEEN 22 AND 24), 0), 0) AS BIGINT) AS value
  FROM (SELECT DISTINCT adcode, model FROM req WHERE mt = 25) s
), v25 AS (SELECT * FROM hv UNION ALL SELECT * FROM f25), f26 AS (
  SELECT s.adcode, s.model, 26 AS mt,
         CAST(coalesce(round_even((SELECT avg(v.value) FROM v25 v WHERE v.adcode = s.adcode AND v.model = s.model
                                    AND v.mt BETWEEN 23 AND 25), 0), 0) AS BIGINT) AS value
  FROM (SELECT DISTINCT adcode, model FROM req WHERE mt = 26) s
), v26 AS (SELECT * FROM v25 UNION ALL SELECT * FROM f26), f27 AS (
  SELECT s.adcode, s.model, 27 AS mt,
         CAST(coalesce(round_even((SELECT avg(v.value) FROM v26 v WHERE v.adcode = s.adcode AND v.model = s.model
                                    AND v.mt BETWEEN 24 AND 26), 0), 0) AS BIGINT) AS value
  FROM (SELECT DISTINCT adcode, model FROM req WHERE mt = 27) s
), v27 AS (SELECT * FROM v26 UNION ALL SELECT * FROM f27), f28 AS (
  SELECT s.adcode, s.model, 28 AS mt,
         CAST(coalesce(round_even((SELECT avg(v.value) FROM v27 v WHERE v.adcode = s.adcode AND v.model = s.model
                                    AND v.mt BETWEEN 25 AND 27), 0), 0) AS BIGINT) AS value
  FROM (SELECT DISTINCT adcode, model FROM req WHERE mt = 28) s
), v28 AS (SELECT * FROM v27 UNION ALL SELECT * FROM f28)
SELECT r.id, v.value AS forecastVolum
FROM req r LEFT JOIN v28 v ON v.adcode = r.adcode AND v.model = r.model AND v.mt = r.mt AND v.mt >= 25
