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
       'Noblehire.io' AS Source,
       CAST(snapshot_date AS TIMESTAMP) + INTERVAL 5 HOUR AS IngestionDate
FROM api_posts
