WITH c AS (
  SELECT DISTINCT snapshot_date, id, company.id AS CompanyId, company.brand AS brand, salaryMin FROM api_posts
),
last_day AS (SELECT max(snapshot_date) AS d FROM c),
brand_day AS (SELECT CompanyId, snapshot_date, min(brand) AS brand FROM c GROUP BY CompanyId, snapshot_date),
brands AS (
  SELECT CompanyId, brand AS Brand FROM (
    SELECT *, row_number() OVER (PARTITION BY CompanyId ORDER BY snapshot_date DESC) AS rn FROM brand_day
  ) WHERE rn = 1
),
last_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) AS rn FROM c
  ) WHERE rn = 1
),
medians AS (SELECT CompanyId, CAST(median(salaryMin) AS DOUBLE) AS MedianSalaryMin FROM last_rows GROUP BY CompanyId),
counts AS (
  SELECT CompanyId, count(DISTINCT id) AS TotalPosts,
         count(DISTINCT CASE WHEN snapshot_date = (SELECT d FROM last_day) THEN id END) AS OpenPosts
  FROM c GROUP BY CompanyId
)
SELECT counts.CompanyId, Brand, TotalPosts, OpenPosts, MedianSalaryMin
FROM counts LEFT JOIN brands USING (CompanyId) LEFT JOIN medians USING (CompanyId)
