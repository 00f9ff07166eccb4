-- valid sales lines: history months with a non-negative volume.
WITH valid AS (
  SELECT * FROM monthly_sales
  WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017
    AND salesVolume IS NOT NULL AND salesVolume >= 0
), d AS (
  SELECT regYear, regMonth,
    (epoch_us(loaded_at) - epoch_us(make_timestamp(regYear, regMonth, 1, 0, 0, 0) + INTERVAL 1 MONTH)) / 86400000000.0 AS delay_days
  FROM valid
)
SELECT regYear, regMonth, count(*) AS n_lines, min(delay_days) AS min_delay_days, max(delay_days) AS max_delay_days,
  count(*) FILTER (WHERE delay_days > 30) AS n_over_30, count(*) FILTER (WHERE delay_days > 60) AS n_over_60
FROM d GROUP BY regYear, regMonth
