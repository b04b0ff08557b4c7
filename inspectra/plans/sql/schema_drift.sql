-- Columns added, removed or retyped between consecutive loads of each feed.
WITH cols AS (SELECT DISTINCT ON (feed_name, load_date, column_name) feed_name, load_date, column_name, data_type FROM feed_schema_log),
loads AS (SELECT feed_name, load_date, lag(load_date) OVER (PARTITION BY feed_name ORDER BY load_date) AS prev_load
          FROM (SELECT DISTINCT feed_name, load_date FROM cols)),
pairs AS (SELECT * FROM loads WHERE prev_load IS NOT NULL),
now AS (SELECT p.feed_name, p.load_date, c.column_name, c.data_type AS new_type FROM pairs p JOIN cols c USING (feed_name, load_date)),
bef AS (SELECT p.feed_name, p.load_date, c.column_name, c.data_type AS old_type FROM pairs p JOIN cols c ON c.feed_name = p.feed_name AND c.load_date = p.prev_load)
SELECT coalesce(n.feed_name, b.feed_name) AS feed_name, coalesce(n.load_date, b.load_date) AS load_date,
  coalesce(n.column_name, b.column_name) AS column_name,
  CASE WHEN b.old_type IS NULL THEN 'added' WHEN n.new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
  b.old_type, n.new_type
FROM now n FULL OUTER JOIN bef b ON n.feed_name = b.feed_name AND n.load_date = b.load_date AND n.column_name = b.column_name
WHERE b.old_type IS NULL OR n.new_type IS NULL OR b.old_type <> n.new_type
