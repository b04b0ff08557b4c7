-- uses: stg_inspection_result
SELECT merknr, mittelwert, glchangetime, sync_datetime FROM stg_inspection_result WHERE prueflos IS NULL
