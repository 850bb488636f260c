SELECT split_part(email, '@', 2) AS email_domain, count(*) AS accounts,
    count(*) / sum(count(*)) OVER () AS account_share,
    sum(count(*)) OVER (ORDER BY count(*) DESC, email_domain) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT lower(trim(email, ' ')) AS email FROM {{_current}})
WHERE regexp_full_match(email, '[^@]+@[^@]+')
GROUP BY email_domain
