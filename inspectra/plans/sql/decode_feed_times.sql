-- Lot-feed rows with decoded creation date and change stamp; no trimming.
SELECT prueflos, CASE WHEN regexp_full_match(entstehdat, '[0-9]{8}') THEN try_strptime(entstehdat, '%Y%m%d')::DATE END AS lot_creation_date,
  CASE WHEN regexp_full_match(glchangetime, '[0-9]{14}\.[0-9]{9}') THEN try_strptime(glchangetime, '%Y%m%d%H%M%S.%n') END AS change_datetime
FROM sap_qals
