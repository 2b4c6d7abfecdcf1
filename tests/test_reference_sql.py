"""Table jobs against their DuckDB reference statements, on sf0.01 and the odd tables."""

import os

import pytest

from conftest import assert_same, duck
from favscope.plans import jobs, refresh

CASES = {
    "current_posts": (jobs.current_posts, jobs.CURRENT_POSTS_SQL),
    "live_posts": (jobs.live_posts, jobs.LIVE_POSTS_SQL),
    "parse_timestamps": (jobs.parse_timestamps, jobs.PARSE_TIMESTAMPS_SQL),
    "pool_members": (jobs.pool_members, jobs.POOL_MEMBERS_SQL),
    "pooled_post_ids": (jobs.pooled_post_ids, jobs.POOLED_POST_IDS_SQL),
    "exclude_pooled": (jobs.exclude_pooled, jobs.EXCLUDE_POOLED_SQL),
    "exclude_blocklisted": (jobs.exclude_blocklisted, jobs.EXCLUDE_BLOCKLISTED_SQL),
    "fill_created_backward": (jobs.fill_created_backward, jobs.FILL_CREATED_BACKWARD_SQL),
    "post_age_hours": (jobs.post_age_hours, jobs.POST_AGE_HOURS_SQL),
    "count_tags": (jobs.count_tags, jobs.COUNT_TAGS_SQL),
    "scaler_statistics": (jobs.scaler_statistics, jobs.SCALER_STATISTICS_SQL),
    "standardize_measures": (jobs.standardize_measures, jobs.STANDARDIZE_MEASURES_SQL),
    "prepare_posts": (jobs.prepare_posts, jobs.PREPARE_POSTS_SQL),
    "fill_age_forward": (jobs.fill_age_forward, jobs.FILL_AGE_FORWARD_SQL),
    "target_stats": (jobs.target_stats, jobs.TARGET_STATS_SQL),
    "tag_vocabulary": (jobs.tag_vocabulary, jobs.TAG_VOCABULARY_SQL),
    "tag_vocabulary_literal": (jobs.tag_vocabulary_literal, jobs.TAG_VOCABULARY_LITERAL_SQL),
    "rating_codes": (jobs.rating_codes, jobs.RATING_CODES_SQL),
    "hash_buckets": (jobs.hash_buckets, jobs.HASH_BUCKETS_SQL),
    "bucket_load": (jobs.bucket_load, jobs.BUCKET_LOAD_SQL),
    "lookup_tag_ids": (jobs.lookup_tag_ids, jobs.LOOKUP_TAG_IDS_SQL),
    "post_tag_ids": (jobs.post_tag_ids, jobs.POST_TAG_IDS_SQL),
    "truncation_report": (jobs.truncation_report, jobs.TRUNCATION_REPORT_SQL),
    "unknown_tag_report": (jobs.unknown_tag_report, jobs.UNKNOWN_TAG_REPORT_SQL),
    "recount_tag_usage": (jobs.recount_tag_usage, jobs.RECOUNT_TAG_USAGE_SQL),
    "ingest_daily_dumps": (refresh.ingest_daily_dumps, refresh.INGEST_DAILY_DUMPS_SQL),
    "validate_posts_dump": (refresh.validate_posts_dump, refresh.VALIDATE_POSTS_DUMP_SQL),
    "validate_pools_dump": (refresh.validate_pools_dump, refresh.VALIDATE_POOLS_DUMP_SQL),
    "merge_posts_dump": (refresh.merge_posts_dump, refresh.MERGE_POSTS_DUMP_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)
