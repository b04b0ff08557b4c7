-- Latest trimmed change row per key of sap_qamr.
SELECT *, 'sap' AS source_system, CASE WHEN regexp_full_match(glchangetime, '[0-9]{14}\.[0-9]{9}') THEN try_strptime(glchangetime, '%Y%m%d%H%M%S.%n') END AS sync_datetime
FROM (SELECT trim(prueflos) AS prueflos, trim(merknr) AS merknr, mittelwert, sollwert, toleranzun, toleranzob, trim(glchangetime) AS glchangetime FROM sap_qamr)
QUALIFY row_number() OVER (PARTITION BY prueflos, merknr ORDER BY glchangetime DESC NULLS LAST, mittelwert DESC NULLS LAST, sollwert DESC NULLS LAST, toleranzun DESC NULLS LAST, toleranzob DESC NULLS LAST) = 1
