SELECT countries.nation, country_code, world_region, count(username) AS accounts,
    CASE WHEN population > 0 THEN count(username) * 1000000 / population END AS per_million, median(age) AS median_age
FROM countries FULL JOIN {{_current}} people ON people.nation = countries.nation
GROUP BY countries.nation, country_code, world_region, population
