-- valid sales lines: history months with a non-negative volume.
WITH valid AS (
  SELECT * FROM monthly_sales
  WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017
    AND salesVolume IS NOT NULL AND salesVolume >= 0
), t AS (
  SELECT *, loaded_at > make_timestamp(regYear, regMonth, 1, 0, 0, 0) + INTERVAL 1 MONTH + INTERVAL 60 DAY AS late
  FROM valid
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY adcode, model, regYear, regMonth ORDER BY line_no DESC) AS rn
                 FROM t WHERE NOT late) WHERE rn = 1
), months AS (SELECT DISTINCT regYear, regMonth FROM valid)
SELECT m.regYear, m.regMonth,
  CAST(coalesce((SELECT sum(salesVolume) FROM kept k WHERE k.regYear = m.regYear AND k.regMonth = m.regMonth), 0) AS BIGINT) AS total_volume,
  (SELECT count(*) FROM kept k WHERE k.regYear = m.regYear AND k.regMonth = m.regMonth) AS n_series,
  (SELECT count(*) FROM t WHERE t.late AND t.regYear = m.regYear AND t.regMonth = m.regMonth) AS n_late
FROM months m
