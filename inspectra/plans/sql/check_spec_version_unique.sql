-- uses: dim_characteristic_history
SELECT characteristic_code, version, count(*)::BIGINT AS n_records FROM dim_characteristic_history GROUP BY 1, 2 HAVING count(*) > 1
