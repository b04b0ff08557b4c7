-- Latest trimmed change row per key of sap_qmfe.
SELECT *, 'sap' AS source_system, CASE WHEN regexp_full_match(glchangetime, '[0-9]{14}\.[0-9]{9}') THEN try_strptime(glchangetime, '%Y%m%d%H%M%S.%n') END AS sync_datetime
FROM (SELECT trim(qmnum) AS qmnum, fenum, trim(fecod) AS fecod, trim(fegrp) AS fegrp, anzfehler, trim(glchangetime) AS glchangetime FROM sap_qmfe)
QUALIFY row_number() OVER (PARTITION BY qmnum, fenum ORDER BY glchangetime DESC NULLS LAST, fecod DESC NULLS LAST, fegrp DESC NULLS LAST, anzfehler DESC NULLS LAST) = 1
