-- uses: fct_inspection_result
SELECT characteristic_code, count(*)::BIGINT AS results,
  count(*) FILTER (WHERE is_in_spec)::BIGINT AS in_spec_then,
  count(*) FILTER (WHERE is_in_spec_current)::BIGINT AS in_spec_now,
  count(*) FILTER (WHERE is_in_spec AND NOT is_in_spec_current)::BIGINT AS became_out_of_spec,
  count(*) FILTER (WHERE NOT is_in_spec AND is_in_spec_current)::BIGINT AS became_in_spec,
  count(*) FILTER (WHERE is_in_spec IS NULL)::BIGINT AS unjudged_then
FROM fct_inspection_result GROUP BY characteristic_code
