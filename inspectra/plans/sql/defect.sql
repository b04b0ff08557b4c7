-- uses: stg_defect_item, stg_notification, stg_defect_code
-- One row per staged defect item with its notification's lot, order, date and the catalog text.
SELECT i.qmnum AS notification_number, i.fenum AS defect_item_number, n.prueflos AS inspection_lot_number,
  n.aufnr AS production_order_number, CASE WHEN regexp_full_match(n.erdat, '[0-9]{8}') THEN try_strptime(n.erdat, '%Y%m%d')::DATE END AS notification_date, i.fecod AS defect_code,
  i.fegrp AS code_group, c.kurztext AS defect_description, i.anzfehler AS defect_quantity,
  true AS is_active, greatest(coalesce(i.sync_datetime, TIMESTAMP '1900-01-01 00:00:00'), coalesce(n.sync_datetime, TIMESTAMP '1900-01-01 00:00:00')) AS sync_datetime, 'sap' AS source_system,
  NULL::TIMESTAMP AS source_system_creation_datetime, greatest(coalesce(i.sync_datetime, TIMESTAMP '1900-01-01 00:00:00'), coalesce(n.sync_datetime, TIMESTAMP '1900-01-01 00:00:00')) AS source_system_update_datetime,
  ('0x' || substr(md5(concat_ws(',', coalesce(length(CAST(i.qmnum AS VARCHAR)) || ':' || CAST(i.qmnum AS VARCHAR), '~'), coalesce(length(CAST(i.fenum AS VARCHAR)) || ':' || CAST(i.fenum AS VARCHAR), '~'), coalesce(length(CAST(i.fecod AS VARCHAR)) || ':' || CAST(i.fecod AS VARCHAR), '~'), coalesce(length(CAST(i.anzfehler AS VARCHAR)) || ':' || CAST(i.anzfehler AS VARCHAR), '~'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS raw_hash, TIMESTAMP '2026-06-30 23:00:00' AS creation_datetime, TIMESTAMP '2026-06-30 23:00:00' AS update_datetime
FROM stg_defect_item i
LEFT JOIN stg_notification n ON i.qmnum = n.qmnum
LEFT JOIN stg_defect_code c ON i.fegrp = c.codegruppe AND i.fecod = c.code
