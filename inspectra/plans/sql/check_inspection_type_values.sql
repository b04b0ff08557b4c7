-- uses: stg_inspection_lot
SELECT art AS value, count(*)::BIGINT AS n_records FROM stg_inspection_lot
WHERE art IS NOT NULL AND art NOT IN ('01', '03', '04') GROUP BY art
