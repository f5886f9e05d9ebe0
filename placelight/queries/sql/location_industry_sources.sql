-- uses: location_profile, industry_source_ranks
SELECT location_id, source_code, country, industry, weight, src_rank, industry_rank
FROM location_profile JOIN industry_source_ranks USING (industry, country)
