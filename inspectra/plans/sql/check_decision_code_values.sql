-- uses: stg_usage_decision
SELECT vcode AS value, count(*)::BIGINT AS n_records FROM stg_usage_decision
WHERE vcode IS NOT NULL AND vcode NOT IN ('A', 'R') GROUP BY vcode
