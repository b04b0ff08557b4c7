-- uses: characteristic
SELECT ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(characteristic_code AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS characteristic_sid, characteristic_code, characteristic_name, target_value,
  lower_spec_limit, upper_spec_limit, unit
FROM characteristic
