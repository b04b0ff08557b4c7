-- Latest trimmed change row per key of sap_qpct.
SELECT *, 'sap' AS source_system, CASE WHEN regexp_full_match(glchangetime, '[0-9]{14}\.[0-9]{9}') THEN try_strptime(glchangetime, '%Y%m%d%H%M%S.%n') END AS sync_datetime
FROM (SELECT trim(codegruppe) AS codegruppe, trim(code) AS code, trim(kurztext) AS kurztext, trim(glchangetime) AS glchangetime FROM sap_qpct)
QUALIFY row_number() OVER (PARTITION BY codegruppe, code ORDER BY glchangetime DESC NULLS LAST, kurztext DESC NULLS LAST) = 1
