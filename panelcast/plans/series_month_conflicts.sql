-- valid sales lines: history months with a non-negative volume.
WITH valid AS (
  SELECT * FROM monthly_sales
  WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017
    AND salesVolume IS NOT NULL AND salesVolume >= 0
)
SELECT adcode, model, regYear, regMonth, count(*) AS n_lines, count(DISTINCT salesVolume) AS n_values,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no, arg_max(salesVolume, line_no) AS kept_volume
FROM valid GROUP BY adcode, model, regYear, regMonth HAVING count(*) >= 2
