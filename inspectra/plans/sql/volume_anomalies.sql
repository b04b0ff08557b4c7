-- Days whose result-feed volume departs from the previous fourteen load days.
SELECT build_date, row_count, baseline_mean, baseline_stddev FROM (
  SELECT build_date, row_count,
    count(row_count) OVER w AS n, avg(row_count) OVER w AS baseline_mean, stddev_samp(row_count) OVER w AS baseline_stddev
  FROM (SELECT CAST(try_strptime(glchangetime, '%Y%m%d%H%M%S.%n') AS DATE) AS build_date, count(*)::BIGINT AS row_count
        FROM sap_qamr WHERE regexp_full_match(glchangetime, '[0-9]{14}\.[0-9]{9}')
          AND try_strptime(glchangetime, '%Y%m%d%H%M%S.%n') IS NOT NULL GROUP BY 1)
  WINDOW w AS (ORDER BY build_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
WHERE n >= 7 AND CASE WHEN baseline_stddev = 0 THEN row_count <> baseline_mean ELSE abs(row_count - baseline_mean) > 3 * baseline_stddev END
