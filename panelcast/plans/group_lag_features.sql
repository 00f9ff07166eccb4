-- Sums of the past 12 months over each row's car model, region and body type.
WITH valid AS (
  SELECT * FROM monthly_sales
  WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017
    AND salesVolume IS NOT NULL AND salesVolume >= 0
), bodies AS (
  SELECT model, bodyType AS body FROM monthly_sales
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY line_no) = 1
), history AS (
  SELECT adcode, model, body, (regYear - 2016) * 12 + regMonth AS mt, salesVolume
  FROM (SELECT * FROM valid
        QUALIFY row_number() OVER (PARTITION BY adcode, model, regYear, regMonth ORDER BY line_no DESC) = 1)
  LEFT JOIN bodies USING (model)
), panel AS (
  SELECT CAST(NULL AS BIGINT) AS id, adcode, model, body, mt FROM history
  UNION ALL
  SELECT id, adcode, model, body, (regYear - 2016) * 12 + regMonth
  FROM forecast_requests LEFT JOIN bodies USING (model)
), numbered AS (SELECT *, row_number() OVER () AS n FROM panel)
, by_model AS (SELECT model, mt, sum(salesVolume) AS v FROM history GROUP BY ALL)
, by_region AS (SELECT adcode, mt, sum(salesVolume) AS v FROM history GROUP BY ALL)
, by_body AS (SELECT body, mt, sum(salesVolume) AS v FROM history GROUP BY ALL)
SELECT p.id, p.adcode, p.model, CAST(p.mt AS INTEGER) AS mt,
       list(CAST(m.v AS BIGINT) ORDER BY k) AS model_totals,
       list(CAST(r.v AS BIGINT) ORDER BY k) AS region_totals,
       list(CAST(b.v AS BIGINT) ORDER BY k) AS body_totals
FROM numbered p CROSS JOIN range(1, 13) AS lag(k)
LEFT JOIN by_model m ON m.model = p.model AND m.mt = p.mt - k
LEFT JOIN by_region r ON r.adcode = p.adcode AND r.mt = p.mt - k
LEFT JOIN by_body b ON b.body = p.body AND b.mt = p.mt - k
GROUP BY p.n, p.id, p.adcode, p.model, p.mt
