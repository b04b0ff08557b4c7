-- uses: inspection_lot
SELECT ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(inspection_type AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(lot_status AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(usage_decision_code AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(is_decision_made AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(is_accepted AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(is_rejected AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS lot_profile_sid, inspection_type, lot_status, usage_decision_code, is_decision_made, is_accepted, is_rejected,
  CASE WHEN usage_decision_code IS NOT NULL THEN lot_status || ' (' || usage_decision_code || ')' ELSE lot_status END AS profile_label
FROM (SELECT DISTINCT inspection_type, lot_status, usage_decision_code, is_decision_made, is_accepted, is_rejected FROM inspection_lot)
