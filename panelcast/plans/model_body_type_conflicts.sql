-- body types per car model over every sales line.
WITH c AS (SELECT model, bodyType, count(*) AS n FROM monthly_sales WHERE bodyType IS NOT NULL GROUP BY model, bodyType)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY n DESC, bodyType) AS rn FROM c)
, kept AS (SELECT model, bodyType FROM (
    SELECT model, bodyType, row_number() OVER (PARTITION BY model ORDER BY line_no) AS rn FROM monthly_sales) WHERE rn = 1)
SELECT ranked.model, count(*) AS n_types, any_value(kept.bodyType) AS kept,
       max(CASE WHEN rn = 1 THEN ranked.bodyType END) AS majority,
       (SELECT count(*) FROM monthly_sales s WHERE s.model = ranked.model AND s.bodyType IS NULL) AS n_null
FROM ranked JOIN kept USING (model) GROUP BY ranked.model HAVING count(*) >= 2
