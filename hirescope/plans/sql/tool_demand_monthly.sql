WITH posts AS (
  SELECT DISTINCT snapshot_date, id, tools,
         CASE WHEN postedAt IS NULL THEN snapshot_date - INTERVAL 1 DAY
              ELSE make_timestamp(postedAt * 1000) END AS posted
  FROM api_posts
),
last_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) AS rn FROM posts
  ) WHERE rn = 1
),
tools AS (
  SELECT id, CAST(date_trunc('month', posted) AS DATE) AS Month,
         lower(regexp_replace(t, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS Tool
  FROM last_rows, unnest(tools) AS u(t)
)
SELECT Month, Tool, count(DISTINCT id) AS Posts
FROM tools
WHERE Tool <> ''
GROUP BY Month, Tool
