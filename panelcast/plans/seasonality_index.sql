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
), national AS (
  SELECT model, regYear, regMonth, sum(salesVolume) AS v FROM history GROUP BY model, regYear, regMonth
), overall AS (SELECT model, avg(v) AS m FROM national GROUP BY model)
SELECT n.model, n.regMonth, count(*) AS n_years, avg(n.v) AS mean_volume,
       CASE WHEN any_value(o.m) <> 0 THEN avg(n.v) / any_value(o.m) END AS "index"
FROM national n JOIN overall o USING (model) GROUP BY n.model, n.regMonth
