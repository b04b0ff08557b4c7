-- Latest trimmed change row per key of sap_qmel.
SELECT *, 'sap' AS source_system, CASE WHEN regexp_full_match(glchangetime, '[0-9]{14}\.[0-9]{9}') THEN try_strptime(glchangetime, '%Y%m%d%H%M%S.%n') END AS sync_datetime
FROM (SELECT trim(qmnum) AS qmnum, trim(prueflos) AS prueflos, trim(aufnr) AS aufnr, trim(qmart) AS qmart, trim(erdat) AS erdat, trim(glchangetime) AS glchangetime FROM sap_qmel)
QUALIFY row_number() OVER (PARTITION BY qmnum ORDER BY glchangetime DESC NULLS LAST, prueflos DESC NULLS LAST, aufnr DESC NULLS LAST, qmart DESC NULLS LAST, erdat DESC NULLS LAST) = 1
