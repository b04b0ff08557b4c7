-- uses: stg_defect_code
SELECT ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(codegruppe AS VARCHAR))), '«null»'), coalesce(upper(trim(CAST(code AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS defect_code_sid, code AS defect_code, codegruppe AS code_group,
  kurztext AS defect_description,
  CASE codegruppe WHEN 'VIS' THEN 'Visuel' WHEN 'DIM' THEN 'Dimensionnel' WHEN 'FUN' THEN 'Fonctionnel' ELSE codegruppe END AS code_group_label,
  CAST(CASE codegruppe WHEN 'FUN' THEN 1 WHEN 'DIM' THEN 2 WHEN 'VIS' THEN 3 ELSE 9 END AS INTEGER) AS code_group_priority,
  coalesce(codegruppe = 'VIS', false) AS is_visual_defect, coalesce(codegruppe = 'FUN', false) AS is_critical_defect
FROM stg_defect_code
