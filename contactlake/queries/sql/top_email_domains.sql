SELECT (row_number() OVER (ORDER BY count(*) DESC, email_domain))::INT AS domain_rank,
    email_domain, count(*) AS row_count
FROM (SELECT split(emails, '@')[-1] AS email_domain FROM {{present_contacts(contacts)}} WHERE emails IS NOT NULL)
GROUP BY email_domain
QUALIFY domain_rank <= 10
