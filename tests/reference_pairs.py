"""Queries paired with the DuckDB reference SQL stating their result."""

from __future__ import annotations

from postpulse import jobs
from postpulse.plans import reference_sql as R

PAIRS = {
    "windowed_analytics": (jobs.windowed_analytics, R.HOURLY_ENGAGEMENT_SQL),
    "windowed_analytics_strict": (jobs.windowed_analytics_strict, R.HOURLY_ENGAGEMENT_STRICT_SQL),
    "daily_engagement_analytics": (jobs.daily_engagement_analytics, R.DAILY_ENGAGEMENT_SQL),
    "enriched_analytics": (jobs.enriched_analytics, R.ENRICHED_HOURLY_ENGAGEMENT_SQL),
    "analytics_from_parsed_archive": (jobs.analytics_from_parsed_archive, R.ARCHIVE_HOURLY_ENGAGEMENT_SQL),
    "deduplicated_archive_analytics": (jobs.deduplicated_archive_analytics,
                                       R.LATEST_CAPTURE_HOURLY_ENGAGEMENT_SQL),
    "hashtag_counts": (jobs.hashtag_counts, R.HOURLY_HASHTAG_COUNTS_SQL),
    "trending_hashtags": (jobs.trending_hashtags, R.HOURLY_TRENDING_HASHTAGS_SQL),
    "incremental_post_state": (jobs.incremental_post_state, R.UPSERTED_POST_STATE_SQL),
    "hashtag_counts_daily": (jobs.hashtag_counts_daily, R.DAILY_HASHTAG_COUNTS_SQL),
    "mention_counts": (jobs.mention_counts, R.HOURLY_MENTION_COUNTS_SQL),
    "mention_counts_daily": (jobs.mention_counts_daily, R.DAILY_MENTION_COUNTS_SQL),
    "author_mention_counts": (jobs.author_mention_counts, R.HOURLY_AUTHOR_MENTION_COUNTS_SQL),
    "word_counts": (jobs.word_counts, R.HOURLY_WORD_COUNTS_SQL),
    "word_counts_daily": (jobs.word_counts_daily, R.DAILY_WORD_COUNTS_SQL),
    "word_counts_no_stop_words": (jobs.word_counts_no_stop_words, R.HOURLY_CONTENT_WORD_COUNTS_SQL),
    "language_names": (jobs.language_names, R.LANGUAGE_NAMES_SQL),
    "language_daily_activity": (jobs.language_daily_activity, R.DAILY_LANGUAGE_ACTIVITY_SQL),
    "engagement_by_part_of_day": (jobs.engagement_by_part_of_day, R.PART_OF_DAY_ENGAGEMENT_SQL),
    "text_lengths": (jobs.text_lengths, R.POST_TEXT_LENGTHS_SQL),
    "engagement_flags": (jobs.engagement_flags, R.POST_ENGAGEMENT_FLAGS_SQL),
    "event_times": (jobs.event_times, R.POST_EVENT_TIMES_SQL),
    "part_of_day": (jobs.part_of_day, R.POST_PART_OF_DAY_SQL),
    "tokenize_posts": (jobs.tokenize_posts, R.POST_TOKENS_SQL),
    "post_hashtag_rows": (jobs.post_hashtag_rows, R.POST_HASHTAG_ROWS_SQL),
    "latest_post_state": (jobs.latest_post_state, R.LATEST_POST_STATE_SQL),
    "stop_word_removal": (jobs.stop_word_removal, R.POST_STOP_WORD_REMOVAL_SQL),
    "location_bigrams": (jobs.location_bigrams, R.LOCATION_BIGRAMS_SQL),
    "location_bigram_counts": (jobs.location_bigram_counts, R.LOCATION_BIGRAM_COUNTS_SQL),
    "parse_posts": (jobs.parse_posts, R.FLAT_POSTS_SQL),
    "parse_landed_files": (jobs.parse_landed_files, R.LANDED_FLAT_POSTS_SQL),
    "quarantine_bad_messages": (jobs.quarantine_bad_messages, R.QUARANTINE_SQL),
    "post_features": (jobs.post_features, R.POST_FEATURES_SQL),
    "sql_functions": (jobs.sql_functions, R.FEATURE_FUNCTIONS_SQL),
    "source_app_counts": (jobs.source_app_counts, R.HOURLY_SOURCE_APP_COUNTS_SQL),
    "reply_counts": (jobs.reply_counts, R.HOURLY_REPLY_COUNTS_SQL),
    "token_buckets": (jobs.token_buckets, R.TOKEN_BUCKETS_SQL),
    "tf_bucket_collisions": (jobs.tf_bucket_collisions, R.BUCKET_COLLISIONS_SQL),
    "term_frequencies": (jobs.term_frequencies, R.POST_TERM_FREQUENCIES_SQL),
    "term_frequencies_no_stop_words": (jobs.term_frequencies_no_stop_words, R.POST_CONTENT_TERM_FREQUENCIES_SQL),
    "archive_term_frequencies": (jobs.archive_term_frequencies, R.ARCHIVE_TERM_FREQUENCIES_SQL),
}
