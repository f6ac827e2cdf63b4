SELECT count(*) AS customers, count(*) FILTER (tenure > 1) AS past_first_month
FROM subscribers
