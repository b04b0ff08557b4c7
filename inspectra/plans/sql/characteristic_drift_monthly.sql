-- uses: fct_inspection_result, dim_characteristic_history
WITH starts AS (
  SELECT characteristic_code, valid_from, arg_max(struct_pack(t := target_value), version).t AS target_value
  FROM dim_characteristic_history GROUP BY characteristic_code, valid_from
), measured AS (
  SELECT f.*, s.target_value, effective_lower_spec_limit AS low, effective_upper_spec_limit AS high
  FROM (SELECT * FROM fct_inspection_result WHERE measured_value IS NOT NULL) f
  ASOF LEFT JOIN starts s ON f.characteristic_code = s.characteristic_code AND f.inspection_date >= s.valid_from
)
SELECT characteristic_code, CAST(date_trunc('month', inspection_date) AS DATE) AS month, count(*) AS measurements,
  avg(measured_value) AS mean_measured_value, avg(target_value) AS mean_target_value,
  avg(low) AS mean_lower_spec_limit, avg(high) AS mean_upper_spec_limit,
  avg((measured_value - low) / (high - low)) FILTER (high > low) AS mean_position
FROM measured GROUP BY 1, 2
