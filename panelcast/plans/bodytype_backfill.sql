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
), first_body AS (
  SELECT model, bodyType AS body FROM (
    SELECT model, bodyType, row_number() OVER (PARTITION BY model ORDER BY line_no) AS rn
    FROM monthly_sales) WHERE rn = 1
), bpanel AS (
  SELECT p.* EXCLUDE (bodyType), b.body AS bodyType FROM panel p LEFT JOIN first_body b USING (model)
)
SELECT id, adcode, model, regYear, regMonth, bodyType FROM bpanel
