WITH parts AS (
    SELECT page_id, translate(coalesce(url, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        regexp_extract(folded, '://([^/?#]*)', 1) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), patterns(verdict, pattern, on_host, expression) AS (
    SELECT if(word = 'adult-education', 'allow', 'block'), '^' || word || '^', true,
        '(^|[^a-z0-9])' || word || '($|[^a-z0-9])'
    FROM unnest(['casino', 'bets', 'poker', 'adult', 'porn', 'xxx', 'pills', 'viagra', 'spam', 'ads', 'adserver',
        'adult-education']) AS words(word)
    UNION ALL VALUES ('block', '/wp-login.php', false, '/wp-login\.php'),
        ('block', '^phpsessid=', false, '(^|[^a-z0-9])phpsessid='),
        ('block', '/download/*.exe|', false, '(?s)/download/.*\.exe$')
), by_site AS (
    SELECT page_id, sites.host || sites.path AS rule, verdict
    FROM parts JOIN sites ON ends_with('.' || parts.host, '.' || sites.host) AND starts_with(parts.path, sites.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), by_pattern AS (
    SELECT page_id, pattern, verdict
    FROM parts JOIN patterns ON regexp_matches(if(on_host, host, folded), expression)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(pattern) DESC, verdict DESC, pattern DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(by_site.verdict, by_pattern.verdict, 'allow') AS verdict, pattern
FROM parts LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
