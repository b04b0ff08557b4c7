-- Latest trimmed change row per key of sap_qave.
SELECT *, 'sap' AS source_system, CASE WHEN regexp_full_match(glchangetime, '[0-9]{14}\.[0-9]{9}') THEN try_strptime(glchangetime, '%Y%m%d%H%M%S.%n') END AS sync_datetime
FROM (SELECT trim(prueflos) AS prueflos, trim(vcode) AS vcode, vmenge, trim(vdatum) AS vdatum, trim(glchangetime) AS glchangetime FROM sap_qave)
QUALIFY row_number() OVER (PARTITION BY prueflos ORDER BY glchangetime DESC NULLS LAST, vcode DESC NULLS LAST, vmenge DESC NULLS LAST, vdatum DESC NULLS LAST) = 1
