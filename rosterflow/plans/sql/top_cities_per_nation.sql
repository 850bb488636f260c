SELECT nation, (row_number() OVER (PARTITION BY nation ORDER BY count(*) DESC, city))::INTEGER AS city_rank, city,
    count(*) AS accounts, count(*) / sum(count(*)) OVER (PARTITION BY nation) AS nation_share
FROM {{_current}}
WHERE nation IS NOT NULL AND city IS NOT NULL
GROUP BY nation, city
QUALIFY city_rank <= 5
