"""Every batch plan by name, for running a job by its name (``textkv.plans.catalog.PLANS``)."""

from __future__ import annotations

from textkv.plans import (estimates, exports, incremental, jobs, line_records, routing, runs, sales, sellers,
                          vocabulary, words)

PLANS = {
    **{name: getattr(words, name) for name in (
        "word_count", "extract_words", "blank_line_count", "key_by_length", "word_count_per_file",
        "file_line_summary", "case_folded_word_count", "distinct_word_count",
        "line_quality_report", "top_words", "top_words_per_file", "word_length_histogram",
        "document_frequency", "tf_idf", "bigram_count", "collocations", "repeated_lines", "dedup_line_rows",
        "late_line_report", "daily_line_volume")},
    **{name: getattr(jobs, name) for name in (
        "file_word_count", "words_by_length_files", "write_manifest", "shard_named_files",
        "flat_map_udtf", "text_roundtrip")},
    "combine_per_key": jobs.combine_words_by_length,
    **{name: getattr(routing, name) for name in (
        "keyed_text_files", "framed_key_files", "key_named_files", "keyed_write_overwrite",
        "planned_file_names", "routed_files_by_day", "group_by_key", "hot_key_fanout_combine",
        "routed_key_files", "null_key_quarantine", "key_skew_report", "route_volume_daily",
        "route_key_variants", "file_name_collisions")},
    **{name: getattr(sales, name) for name in (
        "sales_total_per_person", "hot_key_fanout_sum", "mean_sale_combiner",
        "format_sales_counts", "top_sellers", "daily_sales_per_person", "late_sales_report",
        "duplicate_delivery_report", "sales_merge_by_record", "person_key_variants")},
    **{name: getattr(runs, name) for name in (
        "resolve_run_paths", "run_word_counts", "run_write_summary", "finalize_write_attempts",
        "temp_file_cleanup", "resume_stopped_write", "overwritten_run_outputs",
        "stale_run_outputs")},
    **{name: getattr(vocabulary, name) for name in (
        "search_text_files", "trending_words", "spelling_suggestions")},
    **{name: getattr(line_records, name) for name in ("log_message_patterns", "text_table_load")},
    **{name: getattr(sellers, name) for name in (
        "sales_ledger", "seller_retention", "unusual_sales", "seller_statement_files")},
    **{name: getattr(exports, name) for name in ("route_export_snapshots", "restore_text_files")},
    **{name: getattr(estimates, name) for name in (
        "approx_distinct_words", "heavy_hitter_words", "approx_sale_quantiles",
        "sampled_word_count", "approx_distinct_sellers_daily")},
    "incremental_word_count_merge": incremental.incremental_word_count_merge,
    "compact_word_count_table": incremental.compact_word_count_table,
}
