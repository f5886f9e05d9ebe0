-- uses: domain_baselines, known_url_profile
SELECT * FROM domain_baselines ANTI JOIN known_url_profile USING (industry, domain)
WHERE industry IS NOT NULL AND domain IS NOT NULL
