WITH d AS (
  SELECT CAST(ts AS DATE) AS CalendarDate
  FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2051-01-01', INTERVAL 1 DAY) AS t(ts)
)
SELECT CAST(year(CalendarDate) * 10000 + month(CalendarDate) * 100 + day(CalendarDate) AS INTEGER) AS DateKey,
       CalendarDate,
       CAST(year(CalendarDate) AS INTEGER) AS CalendarYear,
       strftime(CalendarDate, '%B') AS CalendarMonth,
       CAST(month(CalendarDate) AS INTEGER) AS MonthOfYear,
       strftime(CalendarDate, '%A') AS CalendarDay,
       CAST(dayofweek(CalendarDate) + 1 AS INTEGER) AS DayOfWeek,
       CAST(isodow(CalendarDate) AS INTEGER) AS DayOfWeekStartMonday,
       CASE WHEN isodow(CalendarDate) <= 5 THEN 'Y' ELSE 'N' END AS IsWeekDay,
       CAST(day(CalendarDate) AS INTEGER) AS DayOfMonth,
       CASE WHEN last_day(CalendarDate) = CalendarDate THEN 'Y' ELSE 'N' END AS IsLastDayOfMonth,
       CAST(dayofyear(CalendarDate) AS INTEGER) AS DayOfYear,
       CAST(weekofyear(CalendarDate) AS INTEGER) AS WeekOfYearIso,
       CAST(quarter(CalendarDate) AS INTEGER) AS QuarterOfYear
FROM d
