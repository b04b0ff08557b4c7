-- Latest trimmed change row per key of sap_qals.
SELECT *, 'sap' AS source_system, CASE WHEN regexp_full_match(glchangetime, '[0-9]{14}\.[0-9]{9}') THEN try_strptime(glchangetime, '%Y%m%d%H%M%S.%n') END AS sync_datetime
FROM (SELECT trim(prueflos) AS prueflos, trim(matnr) AS matnr, trim(werks) AS werks, losmenge, trim(art) AS art, trim(entstehdat) AS entstehdat, trim(aufnr) AS aufnr, trim(glchangetime) AS glchangetime FROM sap_qals)
QUALIFY row_number() OVER (PARTITION BY prueflos ORDER BY glchangetime DESC NULLS LAST, matnr DESC NULLS LAST, werks DESC NULLS LAST, losmenge DESC NULLS LAST, art DESC NULLS LAST, entstehdat DESC NULLS LAST, aufnr DESC NULLS LAST) = 1
