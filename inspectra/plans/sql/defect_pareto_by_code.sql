-- uses: fct_quality_defect
SELECT code_group, defect_code, quantity, CAST(row_number() OVER (ORDER BY quantity DESC, code_group ASC NULLS FIRST, defect_code ASC NULLS FIRST) AS INTEGER) AS rank,
  CASE WHEN total > 0 THEN quantity::DOUBLE / total END AS share,
  CASE WHEN total > 0 THEN (sum(quantity) OVER (ORDER BY quantity DESC, code_group ASC NULLS FIRST, defect_code ASC NULLS FIRST ROWS UNBOUNDED PRECEDING))::DOUBLE / total END AS cumulative_share
FROM (SELECT code_group, defect_code, coalesce(sum(defect_quantity), 0)::BIGINT AS quantity, sum(coalesce(sum(defect_quantity), 0)) OVER () AS total
      FROM fct_quality_defect GROUP BY code_group, defect_code)
