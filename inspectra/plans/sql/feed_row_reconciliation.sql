-- uses: stg_inspection_lot, stg_usage_decision, stg_inspection_result, stg_notification, stg_defect_item, inspection_lot
-- Rows of each feed by what became of them.
SELECT feed, CASE WHEN kept IS NULL THEN 'superseded' WHEN l.inspection_lot_number IS NULL THEN 'no_lot'
    WHEN inspection_type IS DISTINCT FROM '04' THEN 'other_type' WHEN lot_creation_date IS NULL THEN 'no_date'
    WHEN lot_creation_date < DATE '2023-06-30' THEN 'too_old' ELSE 'used' END AS outcome, sum(n)::BIGINT AS row_count
FROM (
  SELECT 'sap_qals' AS feed, prueflos, 1 AS n, true AS kept FROM stg_inspection_lot
  UNION ALL SELECT 'sap_qave', prueflos, 1, true FROM stg_usage_decision
  UNION ALL SELECT 'sap_qamr', prueflos, 1, true FROM stg_inspection_result
  UNION ALL SELECT 'sap_qmel', prueflos, 1, true FROM stg_notification
  UNION ALL SELECT 'sap_qmfe', m.prueflos, 1, true FROM stg_defect_item i LEFT JOIN stg_notification m ON i.qmnum = m.qmnum
  UNION ALL SELECT 'sap_qals', NULL, (SELECT count(*) FROM sap_qals) - (SELECT count(*) FROM stg_inspection_lot), NULL
  UNION ALL SELECT 'sap_qave', NULL, (SELECT count(*) FROM sap_qave) - (SELECT count(*) FROM stg_usage_decision), NULL
  UNION ALL SELECT 'sap_qamr', NULL, (SELECT count(*) FROM sap_qamr) - (SELECT count(*) FROM stg_inspection_result), NULL
  UNION ALL SELECT 'sap_qmel', NULL, (SELECT count(*) FROM sap_qmel) - (SELECT count(*) FROM stg_notification), NULL
  UNION ALL SELECT 'sap_qmfe', NULL, (SELECT count(*) FROM sap_qmfe) - (SELECT count(*) FROM stg_defect_item), NULL
) f LEFT JOIN inspection_lot l ON f.prueflos = l.inspection_lot_number
GROUP BY 1, 2 HAVING sum(n) > 0
