"""Ordered column lists for the output tables that are projected from wider stages."""

LOCATION_PROFILE = """
    location_id tenant_id location_code country country_lookup industry web hp_count
""".split()

KNOWN_URL_PROFILE = """
    location_id source_code url is_competitor industry country_lookup weight domain num_ratings
    num_display_ratings overall_rating created_date in_serp best_rank
""".split()

MISSING_LISTINGS = """
    location_id source_code url is_competitor location_name industry domain weight overall_rating
    num_ratings src_base_rating src_base_reviews src_avg_rank
""".split()

# All result columns required by downstream stages.
ENRICHED_STAGE = """
    result_id is_first_crawl search_term_type term search_date result_rank subrank url map_link
    rating review_link_text has_map is_map indent_count rating_num reviews_num domain location_id
    location_name web industry is_hp is_hp_domain src is_comp is_my_src dom_wgt map_wgt top_src
    weight weight2 num_ratings num_display_ratings overall_rating created_date total_search_count
""".split()

ENRICHED_RESULTS = """
    result_id search_term_type term search_date result_rank subrank url has_map is_map
    indent_count rating_num reviews_num domain location_id industry is_hp is_hp_domain src is_comp
    is_my_src dom_wgt map_wgt top_src weight2 overall_rating is_bad_domain
""".split()

SCORE_INPUTS = """
    result_id weight weight2 num_ratings num_display_ratings overall_rating created_date category
    average_star_rating characteristic_frequency ideal_review_num min_number_total_reviews
""".split()

SLOT_WEIGHTS = """
    kind result_id location_id source_code url is_comp w_rank w_hp w_map w_indent w_src
""".split()

SLOT_SCORES = """
    kind result_id location_id source_code url is_comp net_ct net_rating net_me w_else slot_score
    slot_agg cat
""".split()

SEARCH_TOTALS = """
    location_id industry search_term_type term search_date num_results num_hp w_else max_hp_score
    max_map_score max_indents max_map hp_group sum_src_score tot_score tot_abs_score num_srcs
    num_my_srcs
""".split()

SEARCH_SCORES = """
    location_id industry search_term_type term search_date tenant_id num_results tot_score
    tot_abs_score serp_score serp_score_gp old_rep_score new_rep_score score_change
    flag_no_reviews flag_results src_diff
""".split()

BEST_SEARCHES = """
    location_id search_term_type term search_date tenant_id industry tot_score tot_abs_score
    serp_score serp_score_gp old_rep_score new_rep_score score_change hp_group
""".split()

LOCATION_OVERVIEW = """
    location_id search_term_type term search_date broad_term bad_term missing_map hp_group
    min_hp_rank hp_missing_rhs hp_indents neg_content_ct neg_content_worst_rank src1 src1_cat
    src1_rank src1_rating src2 src2_cat src2_rank src2_rating term_ct hp_count total_search_count
    num_hp max_hp_score sum_src_score max_map_score w_else max_indents max_map tot_score
    tot_abs_score serp_score flag_no_reviews num_srcs num_my_srcs flag_results
""".split()
