-- uses: characteristic_history
SELECT ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(characteristic_code AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(version AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS characteristic_version_sid, ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(characteristic_code AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS characteristic_sid,
  characteristic_code, version, valid_from, valid_to,
  coalesce(DATE '2026-06-30' BETWEEN valid_from AND valid_to, false) AS is_current,
  target_value, lower_spec_limit, upper_spec_limit, unit
FROM characteristic_history
