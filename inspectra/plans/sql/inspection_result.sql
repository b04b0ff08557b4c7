-- uses: stg_inspection_result
-- One row per staged lot and characteristic with deviation and in-spec verdict.
SELECT prueflos AS inspection_lot_number, merknr AS characteristic_code, mittelwert AS measured_value,
  sollwert AS target_value, toleranzun AS lower_spec_limit, toleranzob AS upper_spec_limit,
  round(mittelwert - sollwert, 4) AS deviation_from_target,
  (mittelwert >= toleranzun) AND (mittelwert <= toleranzob) AS is_in_spec,
  true AS is_active, sync_datetime, 'sap' AS source_system, NULL::TIMESTAMP AS source_system_creation_datetime,
  sync_datetime AS source_system_update_datetime, ('0x' || substr(md5(concat_ws(',', coalesce(length(CAST(prueflos AS VARCHAR)) || ':' || CAST(prueflos AS VARCHAR), '~'), coalesce(length(CAST(merknr AS VARCHAR)) || ':' || CAST(merknr AS VARCHAR), '~'), coalesce(length(CAST(mittelwert AS VARCHAR)) || ':' || CAST(mittelwert AS VARCHAR), '~'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS raw_hash,
  TIMESTAMP '2026-06-30 23:00:00' AS creation_datetime, TIMESTAMP '2026-06-30 23:00:00' AS update_datetime
FROM stg_inspection_result
