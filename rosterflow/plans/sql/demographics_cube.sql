SELECT grouping(nation, gender, age_band)::INTEGER AS rolled_up, nation, gender, age_band, count(*) AS accounts,
    avg(age) FILTER (age >= 0) AS mean_age
FROM (SELECT *, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_band FROM {{_current}})
GROUP BY CUBE (nation, gender, age_band)
HAVING count(*) > 0
