-- uses: stg_inspection_lot, stg_usage_decision
-- One row per staged lot with its latest decision, flags, status and audit columns.
SELECT l.prueflos AS inspection_lot_number, l.matnr AS material_number, l.werks AS plant,
  l.aufnr AS production_order_number, l.art AS inspection_type, l.losmenge AS lot_quantity,
  CASE WHEN regexp_full_match(l.entstehdat, '[0-9]{8}') THEN try_strptime(l.entstehdat, '%Y%m%d')::DATE END AS lot_creation_date, d.vcode AS usage_decision_code, d.vmenge AS accepted_quantity,
  CASE WHEN regexp_full_match(d.vdatum, '[0-9]{8}') THEN try_strptime(d.vdatum, '%Y%m%d')::DATE END AS usage_decision_date, d.vcode IS NOT NULL AS is_decision_made,
  coalesce(d.vcode = 'A', false) AS is_accepted, coalesce(d.vcode = 'R', false) AS is_rejected,
  CASE WHEN d.vcode IS NULL THEN 'IN_INSPECTION' WHEN d.vcode = 'A' THEN 'ACCEPTED'
       WHEN d.vcode = 'R' THEN 'REJECTED' ELSE 'UNKNOWN' END AS lot_status,
  true AS is_active, greatest(coalesce(l.sync_datetime, TIMESTAMP '1900-01-01 00:00:00'), coalesce(d.sync_datetime, TIMESTAMP '1900-01-01 00:00:00')) AS sync_datetime, 'sap' AS source_system,
  NULL::TIMESTAMP AS source_system_creation_datetime, greatest(coalesce(l.sync_datetime, TIMESTAMP '1900-01-01 00:00:00'), coalesce(d.sync_datetime, TIMESTAMP '1900-01-01 00:00:00')) AS source_system_update_datetime,
  ('0x' || substr(md5(concat_ws(',', coalesce(length(CAST(l.prueflos AS VARCHAR)) || ':' || CAST(l.prueflos AS VARCHAR), '~'), coalesce(length(CAST(d.vcode AS VARCHAR)) || ':' || CAST(d.vcode AS VARCHAR), '~'), coalesce(length(CAST(CASE WHEN d.vcode IS NULL THEN 'IN_INSPECTION' WHEN d.vcode = 'A' THEN 'ACCEPTED' WHEN d.vcode = 'R' THEN 'REJECTED' ELSE 'UNKNOWN' END AS VARCHAR)) || ':' || CAST(CASE WHEN d.vcode IS NULL THEN 'IN_INSPECTION' WHEN d.vcode = 'A' THEN 'ACCEPTED' WHEN d.vcode = 'R' THEN 'REJECTED' ELSE 'UNKNOWN' END AS VARCHAR), '~'), coalesce(length(CAST(d.vmenge AS VARCHAR)) || ':' || CAST(d.vmenge AS VARCHAR), '~'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS raw_hash,
  TIMESTAMP '2026-06-30 23:00:00' AS creation_datetime, TIMESTAMP '2026-06-30 23:00:00' AS update_datetime
FROM stg_inspection_lot l LEFT JOIN stg_usage_decision d ON l.prueflos = d.prueflos
