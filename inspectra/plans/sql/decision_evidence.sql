-- uses: dim_inspection_lot, stg_usage_decision, inspection_result
-- Results known when each lot was decided, and now.
SELECT d.inspection_lot_number, d.is_accepted, v.sync_datetime AS decided_at,
  CASE WHEN v.sync_datetime IS NOT NULL THEN count(t.merknr) END AS known_results,
  CASE WHEN v.sync_datetime IS NOT NULL THEN count(*) FILTER (NOT t.good) END AS known_out_of_spec,
  count(r.characteristic_code) AS final_results, count(*) FILTER (NOT r.is_in_spec) AS final_out_of_spec,
  CASE WHEN v.sync_datetime IS NOT NULL THEN count(*) FILTER (t.merknr IS NOT NULL AND t.good IS DISTINCT FROM r.is_in_spec) END AS changed_verdicts
FROM dim_inspection_lot d LEFT JOIN stg_usage_decision v ON d.inspection_lot_number = v.prueflos
LEFT JOIN inspection_result r ON r.inspection_lot_number = d.inspection_lot_number
LEFT JOIN (
  SELECT trim(q.prueflos) AS prueflos, trim(merknr) AS merknr, mittelwert >= toleranzun AND mittelwert <= toleranzob AS good
  FROM sap_qamr q JOIN stg_usage_decision u ON trim(q.prueflos) = u.prueflos
  WHERE CASE WHEN regexp_full_match(trim(q.glchangetime), '[0-9]{14}\.[0-9]{9}') THEN try_strptime(trim(q.glchangetime), '%Y%m%d%H%M%S.%n') END <= u.sync_datetime
  QUALIFY row_number() OVER (PARTITION BY trim(q.prueflos), trim(merknr) ORDER BY trim(q.glchangetime) DESC, mittelwert DESC NULLS LAST, sollwert DESC NULLS LAST, toleranzun DESC NULLS LAST, toleranzob DESC NULLS LAST) = 1
) t ON t.prueflos = r.inspection_lot_number AND t.merknr = r.characteristic_code
WHERE d.is_decision_made
GROUP BY d.inspection_lot_number, d.is_accepted, v.sync_datetime
