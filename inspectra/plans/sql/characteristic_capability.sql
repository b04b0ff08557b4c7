-- uses: fct_inspection_result
SELECT characteristic_code, results, mean_value, stddev_value, lower_spec_limit, upper_spec_limit,
  CASE WHEN stddev_value > 0 AND lower_spec_limit IS NOT NULL AND upper_spec_limit IS NOT NULL
       THEN (upper_spec_limit - lower_spec_limit) / (6.0 * stddev_value) END AS cp,
  CASE WHEN stddev_value IS NULL OR stddev_value <= 0 THEN NULL
       WHEN lower_spec_limit IS NOT NULL AND upper_spec_limit IS NOT NULL
         THEN least((upper_spec_limit - mean_value) / (3.0 * stddev_value), (mean_value - lower_spec_limit) / (3.0 * stddev_value))
       WHEN upper_spec_limit IS NOT NULL THEN (upper_spec_limit - mean_value) / (3.0 * stddev_value)
       WHEN lower_spec_limit IS NOT NULL THEN (mean_value - lower_spec_limit) / (3.0 * stddev_value) END AS cpk
FROM (SELECT characteristic_code, count(*)::BIGINT AS results, avg(measured_value) AS mean_value,
        stddev_samp(measured_value) AS stddev_value, max(current_lower_spec_limit) AS lower_spec_limit,
        max(current_upper_spec_limit) AS upper_spec_limit
      FROM fct_inspection_result WHERE measured_value IS NOT NULL GROUP BY characteristic_code)
