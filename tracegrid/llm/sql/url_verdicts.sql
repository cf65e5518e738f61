WITH parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), words AS (
    SELECT unnest(['ads', 'adult', 'bets', 'betting', 'casino', 'pills', 'poker', 'porn', 'spam', 'xxx']) AS word
), matched AS (
    SELECT page_id, p.host, p.path, min(word) AS word,
        arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
        arg_max(r.verdict, length(r.host || r.path)) AS verdict
    FROM parsed p
    LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    LEFT JOIN words ON contains('.' || replace(p.host, '-', '.'), '.' || word || '.')
    GROUP BY ALL
)
SELECT page_id, host, path, rule, coalesce(verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
    coalesce('*.' || rule || '**', '*[.-]' || word || '[.-]**') AS pattern
FROM matched
