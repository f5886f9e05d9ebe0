WITH trimmed AS (
    SELECT DISTINCT web, trim(web, ' ') AS a FROM locations
), no_scheme AS (
    SELECT web, if(contains(a, '://'), substr(a, instr(a, '://') + 3), a) AS b FROM trimmed
), no_slash AS (
    SELECT web, if(ends_with(b, '/'), substr(b, 1, length(b) - 1), b) AS c FROM no_scheme
), no_www AS (
    SELECT web, if(starts_with(c, 'www.'), substr(c, 5), c) AS d FROM no_slash
), aliased AS (
    SELECT web, if(d = 'quillmerecare.example', 'qmc.example', d) AS hp FROM no_www
), hosts AS (
    SELECT web, hp, split_part(hp, '/', 1) AS host FROM aliased
)
SELECT web, hp, if(host LIKE '%.%.%', substr(host, instr(host, '.') + 1), host) AS hp_domain
FROM hosts
