-- valid sales lines: history months with a non-negative volume.
WITH valid AS (
  SELECT * FROM monthly_sales
  WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017
    AND salesVolume IS NOT NULL AND salesVolume >= 0
)
SELECT line_no, province, adcode, model, bodyType, regYear, regMonth, salesVolume, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY adcode, model, regYear, regMonth ORDER BY line_no DESC) AS rn
  FROM valid WHERE loaded_at <= TIMESTAMP '2018-01-20 00:00:00') WHERE rn = 1
