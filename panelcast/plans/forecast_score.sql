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
), naive AS (
  SELECT h.*, h.salesVolume AS label, coalesce(p.salesVolume, 0) AS pred
  FROM history h LEFT JOIN history p
    ON p.adcode = h.adcode AND p.model = h.model AND p.mt = h.mt - 12
), rows AS (SELECT * FROM naive WHERE mt = 21)
, g AS (
  SELECT 'model' AS group_column, model AS gv, pred, label FROM rows
  UNION ALL SELECT 'bodyType', bodyType, pred, label FROM rows
  UNION ALL SELECT 'adcode', CAST(adcode AS VARCHAR), pred, label FROM rows
), per AS (
  SELECT group_column, gv, CASE WHEN avg(label) <> 0 THEN sqrt(avg(power(pred - label, 2))) / avg(label) END AS nrmse
  FROM g GROUP BY group_column, gv
)
SELECT group_column, count(nrmse) AS n_groups, count(*) FILTER (WHERE nrmse IS NULL) AS n_skipped,
       1 - avg(nrmse) AS score
FROM per GROUP BY group_column
