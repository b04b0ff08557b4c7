-- uses: fct_quality_defect
SELECT production_order_sid, quantity, CAST(row_number() OVER (ORDER BY quantity DESC, production_order_sid ASC NULLS FIRST) AS BIGINT) AS rank,
  CASE WHEN total > 0 THEN quantity::DOUBLE / total END AS share,
  CASE WHEN total > 0 THEN (sum(quantity) OVER (ORDER BY quantity DESC, production_order_sid ASC NULLS FIRST ROWS UNBOUNDED PRECEDING))::DOUBLE / total END AS cumulative_share
FROM (SELECT production_order_sid, coalesce(sum(defect_quantity), 0)::BIGINT AS quantity, sum(coalesce(sum(defect_quantity), 0)) OVER () AS total
      FROM fct_quality_defect GROUP BY production_order_sid)
