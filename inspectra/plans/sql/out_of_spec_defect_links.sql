-- uses: fct_inspection_result, fct_quality_defect
WITH judged AS (
  SELECT DISTINCT characteristic_code, inspection_lot_sid AS lot, is_in_spec
  FROM fct_inspection_result WHERE is_in_spec IS NOT NULL
), totals AS (
  SELECT characteristic_code, count(DISTINCT lot) AS judged_lots,
    count(DISTINCT lot) FILTER (NOT is_in_spec) AS out_of_spec_lots
  FROM judged GROUP BY characteristic_code
), found AS (
  SELECT DISTINCT inspection_lot_sid AS lot, code_group, defect_code FROM fct_quality_defect
), together AS (
  SELECT characteristic_code, code_group, defect_code, count(DISTINCT lot) AS defect_lots,
    count(DISTINCT lot) FILTER (NOT is_in_spec) AS shared_lots
  FROM judged JOIN found USING (lot) GROUP BY characteristic_code, code_group, defect_code
)
SELECT characteristic_code, code_group, defect_code, judged_lots, out_of_spec_lots, defect_lots, shared_lots,
  (shared_lots / out_of_spec_lots) / (defect_lots / judged_lots) AS lift
FROM together JOIN totals USING (characteristic_code) WHERE shared_lots > 0
