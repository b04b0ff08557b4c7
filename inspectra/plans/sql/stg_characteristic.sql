-- Latest trimmed change row per key of qm_characteristic.
SELECT *, 'sap' AS source_system, CASE WHEN regexp_full_match(glchangetime, '[0-9]{14}\.[0-9]{9}') THEN try_strptime(glchangetime, '%Y%m%d%H%M%S.%n') END AS sync_datetime
FROM (SELECT trim(merknr) AS merknr, trim(kurztext) AS kurztext, sollwert, toleranzun, toleranzob, trim(unit) AS unit, trim(glchangetime) AS glchangetime FROM qm_characteristic)
QUALIFY row_number() OVER (PARTITION BY merknr ORDER BY glchangetime DESC NULLS LAST, kurztext DESC NULLS LAST, sollwert DESC NULLS LAST, toleranzun DESC NULLS LAST, toleranzob DESC NULLS LAST, unit DESC NULLS LAST) = 1
