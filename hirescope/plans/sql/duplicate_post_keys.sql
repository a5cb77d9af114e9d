WITH rows AS (
  SELECT snapshot_date, id,
         to_json(struct_pack(companyId, postedAt, title, slug, role, seniority, jobType, jobTypeComment,
                             businessTravelComment, description, productDescription, homeOfficeDays, homeOfficePer,
                             mainDatabase, primaryLanguage, secondaryLanguage, primaryPlatform, secondaryPlatform,
                             salaryMin, salaryMax, salaryCurrency, salaryPeriod, teamSizeMin, teamSizeMax, teamLead,
                             teamLeadName, teamLeadRole, teamLeadImage, businessTraveling, customerFacing,
                             fullyRemote, offeringStock, public, activities, benefits, requirements,
                             responsibilities, hiringProcessSteps, tools, locations, productImages, company)) AS content
  FROM api_posts
)
SELECT snapshot_date, id, count(*) AS Rows, count(DISTINCT content) AS DistinctRows
FROM rows
GROUP BY snapshot_date, id
HAVING count(*) > 1
