WITH base AS (
  SELECT DISTINCT snapshot_date, id, companyId, postedAt, title, slug, role, seniority, jobType, jobTypeComment,
         businessTravelComment,
         replace(replace(regexp_replace(description, '<[^<>]*>', '', 'g'), '&nbsp;', ''), '&amp;', '') AS description,
         replace(replace(regexp_replace(productDescription, '<[^<>]*>', '', 'g'), '&nbsp;', ''), '&amp;', '')
           AS productDescription,
         homeOfficeDays, homeOfficePer, mainDatabase, primaryLanguage, secondaryLanguage, primaryPlatform,
         secondaryPlatform, salaryMin, salaryMax, salaryCurrency, salaryPeriod, teamSizeMin, teamSizeMax, teamLead,
         teamLeadName, teamLeadRole, businessTraveling, customerFacing, fullyRemote, offeringStock, public,
         CASE WHEN postedAt IS NULL THEN CAST(snapshot_date - INTERVAL 1 DAY AS TIMESTAMP)
              ELSE make_timestamp(postedAt * 1000) END AS postedAt_Timestamp,
         'Noblehire.io' AS Source
  FROM api_posts
),
days AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS d,
         CAST(snapshot_date AS TIMESTAMP) + INTERVAL 5 HOUR AS t
  FROM (SELECT DISTINCT snapshot_date FROM base)
),
last_day AS (SELECT max(d) AS last_d FROM days),
signed AS (
  SELECT b.*, days.d,
         to_json(struct_pack(companyId, postedAt, title, slug, role, seniority, jobType, jobTypeComment,
                             businessTravelComment, description, productDescription, homeOfficeDays, homeOfficePer,
                             mainDatabase, primaryLanguage, secondaryLanguage, primaryPlatform, secondaryPlatform,
                             salaryMin, salaryMax, salaryCurrency, salaryPeriod, teamSizeMin, teamSizeMax, teamLead,
                             teamLeadName, teamLeadRole, businessTraveling, customerFacing, fullyRemote,
                             offeringStock, public, postedAt_Timestamp, Source)) AS sig
  FROM base b JOIN days USING (snapshot_date)
),
marked AS (
  SELECT *, lag(d) OVER (PARTITION BY id ORDER BY d) AS prev_d,
         lag(sig) OVER (PARTITION BY id ORDER BY d) AS prev_sig
  FROM signed
),
runs AS (
  SELECT *, sum(CASE WHEN prev_d IS NULL OR prev_d <> d - 1 OR sig <> prev_sig THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v,
         prev_d IS NULL OR prev_d <> d - 1 OR sig <> prev_sig AS starts
  FROM marked
),
ends AS (SELECT *, max(d) OVER (PARTITION BY id, v) AS end_seen FROM runs)
SELECT e.id, companyId, postedAt, title, slug, role, seniority, jobType, jobTypeComment, businessTravelComment,
       description, productDescription, homeOfficeDays, homeOfficePer, mainDatabase, primaryLanguage,
       secondaryLanguage, primaryPlatform, secondaryPlatform, salaryMin, salaryMax, salaryCurrency, salaryPeriod,
       teamSizeMin, teamSizeMax, teamLead, teamLeadName, teamLeadRole, businessTraveling, customerFacing,
       fullyRemote, offeringStock, public, postedAt_Timestamp, Source,
       st.t AS IngestionDate, e.end_seen = l.last_d AS IsActive, st.t AS StartDate,
       en.t AS EndDate
FROM ends e
CROSS JOIN last_day l
JOIN days st ON st.d = e.d
LEFT JOIN days en ON en.d = CASE WHEN e.end_seen < l.last_d THEN e.end_seen + 1 END
WHERE e.starts
