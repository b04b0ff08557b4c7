-- uses: inspection_result, dim_inspection_lot, dim_characteristic_history, dim_characteristic
-- Each in-perimeter measurement judged against the limits in force on its lot's creation date and today's.
SELECT r.inspection_lot_sid, ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(r.characteristic_code AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS characteristic_sid, r.inspection_lot_number,
  r.characteristic_code, r.inspection_date, r.measured_value,
  h.lower_spec_limit AS effective_lower_spec_limit, h.upper_spec_limit AS effective_upper_spec_limit,
  c.lower_spec_limit AS current_lower_spec_limit, c.upper_spec_limit AS current_upper_spec_limit,
  (r.measured_value >= h.lower_spec_limit) AND (r.measured_value <= h.upper_spec_limit) AS is_in_spec,
  (r.measured_value >= c.lower_spec_limit) AND (r.measured_value <= c.upper_spec_limit) AS is_in_spec_current,
  ((r.measured_value >= h.lower_spec_limit) AND (r.measured_value <= h.upper_spec_limit))
    <> ((r.measured_value >= c.lower_spec_limit) AND (r.measured_value <= c.upper_spec_limit)) AS verdict_differs
FROM (SELECT i.inspection_lot_number, i.characteristic_code, i.measured_value, d.inspection_lot_sid,
             d.lot_creation_date AS inspection_date
      FROM inspection_result i JOIN dim_inspection_lot d ON i.inspection_lot_number = d.inspection_lot_number) r
ASOF LEFT JOIN (SELECT characteristic_code, valid_from, lower_spec_limit, upper_spec_limit FROM dim_characteristic_history
                QUALIFY row_number() OVER (PARTITION BY characteristic_code, valid_from ORDER BY version DESC) = 1) h
  ON r.characteristic_code = h.characteristic_code AND r.inspection_date >= h.valid_from
LEFT JOIN dim_characteristic c ON r.characteristic_code = c.characteristic_code
