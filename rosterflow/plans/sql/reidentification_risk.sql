SELECT nation, sum(size)::BIGINT AS accounts, count(*) AS peer_groups, min(size) AS smallest_group,
    count(*) FILTER (size = 1) AS unique_accounts, coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS at_risk_accounts,
    at_risk_accounts / accounts AS at_risk_share
FROM (SELECT nation, city, gender, age, count(*) AS size FROM {{_current}} GROUP BY ALL)
GROUP BY nation
