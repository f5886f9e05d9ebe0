WITH trimmed AS (
    SELECT url, trim(url, ' ') AS u
    FROM (SELECT url FROM search_results UNION SELECT url FROM location_urls)
), cut AS (
    SELECT url,
        if(contains(u, '://'), substr(u, instr(u, '://') + 3), u) AS url_noscheme,
        if(ends_with(u, '/'), substr(u, 1, length(u) - 1), u) AS url_noslash
    FROM trimmed
), bare AS (
    SELECT *, if(url IS NULL, NULL, split_part(url_noscheme, '/', 1)) AS host,
        if(contains(url_noslash, '://'),
            substr(url_noslash, instr(url_noslash, '://') + 3), url_noslash) AS plain
    FROM cut
)
SELECT url, url_noscheme, url_noslash,
    CASE WHEN plain = 'quillmerecare.example' THEN 'qmc.example'
        WHEN starts_with(plain, 'www.') THEN substr(plain, 5) ELSE plain END AS url_norm,
    host,
    if(host LIKE '%.%.%', substr(host, instr(host, '.') + 1), host) AS domain
FROM bare
