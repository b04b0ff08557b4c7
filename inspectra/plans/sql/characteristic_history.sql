-- Specification versions as delivered.
SELECT merknr AS characteristic_code, version, valid_from, valid_to, sollwert AS target_value,
  toleranzun AS lower_spec_limit, toleranzob AS upper_spec_limit, unit
FROM qm_characteristic_history
