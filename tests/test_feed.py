"""Tests for the side outputs of the feed jobs: quarantined rows and saved scaling ranges."""

from neighborframe.plans import feed, feed_sql
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.statements import assert_matches_sql


def test_audit_quarantines_each_invalid_assay_once(spark, odd_dir, output):
    audit_counts_df = (
        feed.vector_shape_audit(spark, odd_dir, output.path).groupBy().sum(*feed.FAULTS)
    )
    quarantine_counts_df = (output / "quarantine").read().groupBy("reason").count()
    assert dict(quarantine_counts_df.collect()) == dict(
        zip(feed.FAULTS, audit_counts_df.first())
    )


def test_saved_ranges_are_applied_without_samples_table(
    spark, odd_dir, tmp_path, output
):
    feed.subset_scale_saved_ranges(spark, odd_dir, output.path)
    feed_only_dir = write_tables(
        tmp_path / "tables", {"assay_feed": make_edge_case_tables()["assay_feed"]}
    )
    scaled_df = feed.subset_scale_saved_ranges(spark, feed_only_dir, output.path)
    assert_matches_sql(scaled_df.toArrow(), feed_sql.SUBSET_SCALE_SAVED_RANGES, odd_dir)
