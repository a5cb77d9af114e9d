SELECT snapshot_date,
       CAST(max(coalesce(len(activities), 0)) AS INTEGER) AS Activities,
       CAST(max(coalesce(len(benefits), 0)) AS INTEGER) AS Benefits,
       CAST(max(coalesce(len(requirements), 0)) AS INTEGER) AS Requirements,
       CAST(max(coalesce(len(responsibilities), 0)) AS INTEGER) AS Responsibilities,
       CAST(max(coalesce(len(hiringProcessSteps), 0)) AS INTEGER) AS HiringProcessSteps,
       CAST(max(coalesce(len(tools), 0)) AS INTEGER) AS Tools,
       CAST(max(coalesce(len(locations), 0)) AS INTEGER) AS Locations,
       CAST(max(coalesce(len(company.awards), 0)) AS INTEGER) AS Awards,
       CAST(max(coalesce(len(company.perks), 0)) AS INTEGER) AS Perks,
       CAST(max(coalesce(len(company."values"), 0)) AS INTEGER) AS "Values",
       CAST(max(coalesce(len(company.locations), 0)) AS INTEGER) AS CompanyLocations
FROM api_posts
GROUP BY snapshot_date
