-- uses: stg_characteristic
-- Current target and limits per characteristic.
SELECT merknr AS characteristic_code, kurztext AS characteristic_name, sollwert AS target_value,
  toleranzun AS lower_spec_limit, toleranzob AS upper_spec_limit, unit, true AS is_active, sync_datetime,
  'sap' AS source_system, NULL::TIMESTAMP AS source_system_creation_datetime, sync_datetime AS source_system_update_datetime,
  ('0x' || substr(md5(concat_ws(',', coalesce(length(CAST(merknr AS VARCHAR)) || ':' || CAST(merknr AS VARCHAR), '~'), coalesce(length(CAST(sollwert AS VARCHAR)) || ':' || CAST(sollwert AS VARCHAR), '~'), coalesce(length(CAST(toleranzun AS VARCHAR)) || ':' || CAST(toleranzun AS VARCHAR), '~'), coalesce(length(CAST(toleranzob AS VARCHAR)) || ':' || CAST(toleranzob AS VARCHAR), '~'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS raw_hash, TIMESTAMP '2026-06-30 23:00:00' AS creation_datetime, TIMESTAMP '2026-06-30 23:00:00' AS update_datetime
FROM stg_characteristic
