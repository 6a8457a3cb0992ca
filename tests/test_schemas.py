"""Every job keeps its documented output columns and types."""

import pytest

from regionlens.plans import jobs

SCHEMAS = {
    "approx_distinct_tags_by_region": "struct<region:string,distinct_tags:double>",
    "approx_new_cases_quantiles":
        "struct<region:string,median_new_cases:double,p90_new_cases:double,n:bigint>",
    "approx_top_hashtags": "struct<hashtag:string,est_count:bigint>",
    "avg_new_case_rates_summed": "struct<region:string,new_cases_per_million:double>",
    "avg_new_cases": "struct<region:string,new_cases:double>",
    "avg_new_cases_per_million": "struct<region:string,new_cases_per_million:double>",
    "border_rate_gaps": "struct<country_a:string,country_b:string,gap:double>",
    "builtin_region_dim": "struct<region:string,country:string,posts:bigint>",
    "case_discussion_daily": "struct<region:string,date:date,new_cases:double,topic_posts:bigint>",
    "case_economy_panel":
        "struct<year:int,region:string,country:string,current_prices_gdp:double,gdp_per_capita:double,total_cases:double,new_cases:double,new_cases_per_million:double,total_cases_per_million:double,date:date>",
    "cases_with_region":
        "struct<region:string,country:string,date:date,total_cases:double,total_cases_per_million:double,new_cases:double,new_cases_per_million:double>",
    "cohort_discussion_correlation": "struct<correlation:double,weeks:bigint>",
    "cooccurring_hashtags": "struct<hashtag:string,count:bigint>",
    "country_mean_gdp": "struct<region:string,country:string,gdp_per_capita:double>",
    "country_series": "struct<date:date,new_cases:double>",
    "daily_normalized": "struct<region:string,date:date,new_cases_per_million:double>",
    "daily_scaled": "struct<region:string,date:date,new_cases_thousands:double>",
    "daily_topic_posts": "struct<day:date,posts:bigint,topic_posts:bigint,share_pct:double>",
    "days_to_first_peak": "struct<region:string,avg_days:double>",
    "discussion_trend": "struct<slope:double,trend:string,days:bigint>",
    "distinct_observations": "struct<region:string,country:string,date:date,new_cases:double>",
    "economy_with_region":
        "struct<region:string,country:string,year:int,current_prices_gdp:double,gdp_per_capita:double>",
    "first_local_peak":
        "struct<region:string,country:string,found:boolean,peak_day:int,peak_value:double,first_day:int,first_value:double>",
    "first_major_peak":
        "struct<region:string,country:string,found:boolean,peak_day:int,peak_value:double,first_day:int,first_value:double>",
    "gdp_change": "struct<region:string,delta_gdp:double>",
    "gdp_peak_correlation": "struct<region:string,correlation:double>",
    "gdp_per_capita_change": "struct<region:string,delta_gdp:double>",
    "grouped_correlation": "struct<region:string,correlation:double,countries:bigint>",
    "hashtags_by_builtin_region": "struct<region:string,hashtag:string,count:bigint>",
    "hashtags_by_region": "struct<region:string,hashtag:string,count:bigint>",
    "hashtags_each_region": "struct<scope:string,region:string,hashtag:string,count:bigint>",
    "ingest_daily_cases":
        "struct<country:string,date:date,total_cases:double,total_cases_per_million:double,new_cases:double,new_cases_per_million:double>",
    "ingest_gdp_years":
        "struct<country:string,year:int,current_prices_gdp:double,gdp_per_capita:double>",
    "ingest_posts":
        "struct<id:bigint,created_at:timestamp,country:string,tags:array<string>,located:boolean>",
    "landlocked_rate_gaps": "struct<country:string,max_gap:double>",
    "list_regions": "struct<region:string>",
    "live_hashtag_counts": "struct<region:string,hashtag:string,count:bigint>",
    "live_region_totals": "struct<region:string,total_cases:double>",
    "multi_region_countries": "struct<country:string,regions:array<string>,region_count:bigint>",
    "multi_tag_posts": "struct<id:bigint,n_tags:int>",
    "pair_years": "struct<region:string,gdp_2019:double,gdp_2020:double>",
    "panel_with_population":
        "struct<year:int,region:string,country:string,current_prices_gdp:double,gdp_per_capita:double,total_cases:double,new_cases:double,new_cases_per_million:double,total_cases_per_million:double,date:date,population:double>",
    "peak_discussion_days": "struct<day:date,topic_posts:bigint>",
    "period_change": "struct<region:string,change_pct:double>",
    "post_regions":
        "struct<id:bigint,created_at:timestamp,country:string,region:string,tags:array<string>>",
    "posts_with_topic": "struct<id:bigint,created_at:timestamp,topic_tags:int>",
    "rank_avg": "struct<region:string,new_cases_per_million:double>",
    "rank_latest": "struct<region:string,total_cases:double>",
    "rank_max": "struct<region:string,total_cases_per_million:double>",
    "rank_sum": "struct<region:string,new_cases:double>",
    "region_countries": "struct<region:string,country:string>",
    "region_dimension": "struct<region:string,country:string>",
    "region_population": "struct<region:string,population:double>",
    "region_series": "struct<region:string,date:date,day:int,new_cases:double>",
    "region_series_per_million":
        "struct<region:string,date:date,day:int,new_cases_per_million:double>",
    "regional_scorecard": "struct<report:string,region:string,value:double>",
    "rollup_avg": "struct<region:string,new_cases:double>",
    "rollup_avg_per_million": "struct<region:string,new_cases_per_million:double>",
    "rollup_max": "struct<region:string,total_cases:double>",
    "rollup_max_per_million": "struct<region:string,total_cases_per_million:double>",
    "share_rising": "struct<countries:bigint,rising:bigint,share_pct:double>",
    "stage_panel_table":
        "struct<year:int,region:string,country:string,current_prices_gdp:double,gdp_per_capita:double,total_cases:double,new_cases:double,new_cases_per_million:double,total_cases_per_million:double,date:date>",
    "tag_counts": "struct<hashtag:string,count:bigint>",
    "tag_counts_by_region": "struct<region:string,hashtag:string,count:bigint>",
    "topic_share_by_region":
        "struct<region:string,posts:bigint,topic_posts:bigint,share_pct:double>",
    "total_case_rates_summed": "struct<region:string,total_cases_per_million:double>",
    "total_cases": "struct<region:string,total_cases:double>",
    "total_cases_per_million": "struct<region:string,total_cases_per_million:double>",
    "unknown_countries": "struct<source:string,country:string,rows:bigint>",
    "weekly_tag_trend_by_region": "struct<region:string,week:date,hashtag:string,count:bigint>",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_output_schema(spark, sf0001, name):
    assert getattr(jobs, name)(spark, sf0001).schema.simpleString() == SCHEMAS[name]
