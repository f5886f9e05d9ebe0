-- uses: best_search_details, domain_scores, slot_union
SELECT s.result_id, b.location_id, b.search_term_type, b.term, b.search_date, b.tenant_id,
    b.max_hp_score, s.domain, s.result_rank, s.url
FROM best_search_details b
JOIN slot_union s ON s.location_id = b.location_id
    AND (s.search_term_type, s.term, s.search_date)
        IS NOT DISTINCT FROM (b.search_term_type, b.term, b.search_date)
WHERE b.hp_group = -1 AND s.kind = 'found' AND EXISTS (
    SELECT 1 FROM domain_scores d
    WHERE d.location_id = b.location_id AND d.domain = s.domain
        AND (d.search_term_type, d.term, d.search_date)
            IS NOT DISTINCT FROM (b.search_term_type, b.term, b.search_date)
        AND abs(d.max_hp_score - b.max_hp_score) <= 1e-9)
