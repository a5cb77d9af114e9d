WITH last_day AS (SELECT max(snapshot_date) AS d FROM api_posts),
posts AS (
  SELECT DISTINCT snapshot_date, id, postedAt, seniority, salaryMin, salaryMax FROM api_posts
),
posted AS (
  SELECT id, max(CASE WHEN postedAt IS NULL THEN CAST(snapshot_date - INTERVAL 1 DAY AS DATE)
                      ELSE CAST(make_timestamp(postedAt * 1000) AS DATE) END) AS d
  FROM posts GROUP BY id
),
open_posts AS (
  SELECT p.* FROM posts p JOIN last_day l ON p.snapshot_date = l.d
)
SELECT CASE WHEN year(posted.d) BETWEEN 2020 AND 2050 THEN CAST(year(posted.d) AS INTEGER) END AS CalendarYear,
       CASE WHEN year(posted.d) BETWEEN 2020 AND 2050 THEN CAST(month(posted.d) AS INTEGER) END AS MonthOfYear,
       seniority AS Seniority,
       count(*) AS OpenPosts,
       count(salaryMin) AS WithSalary,
       avg(salaryMin) AS AvgSalaryMin,
       avg(salaryMax) AS AvgSalaryMax,
       CAST(min(salaryMin) AS INTEGER) AS MinSalaryMin,
       CAST(max(salaryMax) AS INTEGER) AS MaxSalaryMax
FROM open_posts JOIN posted USING (id)
GROUP BY ALL
