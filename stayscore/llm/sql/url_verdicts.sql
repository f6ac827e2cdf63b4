WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract_all(lower(coalesce(try(url_decode(url)), url, '')), '\p{L}+') AS words
    FROM pages
), counted AS (
    SELECT *,
           len(list_intersect(words, [
               'casino', 'cialis', 'hentai', 'porn', 'porno', 'viagra', 'xxx'])) AS strict_hits,
           len(list_intersect(words, [
               'ads', 'adult', 'bet', 'bets', 'betting', 'bonus', 'cheap', 'dating', 'escort',
               'farm', 'free', 'jackpot', 'loans', 'nude', 'pills', 'poker', 'sex', 'slots', 'spam',
               'track', 'webcam', 'win'])) AS soft_hits
    FROM parsed
)
SELECT page_id, host, path, fitting.rule,
       coalesce(fitting.verdict, if(strict_hits > 0 OR soft_hits > 1, 'block', 'allow')) AS verdict,
       strict_hits, soft_hits
FROM counted
LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, rules.verdict
    FROM rules
    WHERE (counted.host = rules.host OR ends_with(counted.host, '.' || rules.host))
      AND starts_with(counted.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) AS fitting ON true
