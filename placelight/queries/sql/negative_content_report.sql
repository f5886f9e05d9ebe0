-- uses: unique_results, result_urls
SELECT tenant_id, domain, count(*) AS n_results, count(DISTINCT location_code) AS n_codes,
    min(result_rank) AS best_rank, max(search_date) AS last_seen,
    sum(coalesce(0.75 * (SELECT min(bad_value) FROM bad_domains WHERE domain_name = domain)
        * (SELECT max(pos_parameter) FROM position_weights p WHERE p.result_rank = r.result_rank)
        / 2, 0)) AS penalty
FROM unique_results r JOIN result_urls USING (result_id)
WHERE result_rank >= 0 AND domain IN (SELECT domain_name FROM bad_domains)
GROUP BY tenant_id, domain
