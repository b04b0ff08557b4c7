-- uses: fct_inspection_result
SELECT 'no verdict flip found' AS failure
WHERE NOT EXISTS (SELECT 1 FROM fct_inspection_result WHERE is_in_spec AND NOT is_in_spec_current)
