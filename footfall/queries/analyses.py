"""Analytics queries on collector hits: quality, tuning, traffic, navigation and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.measures import sessions_with_urls
from footfall.operators.sessions import sessionize
from footfall.plans import (
    conversion,
    identity,
    navigation,
    quality,
    sketches,
    traffic,
    tuning,
)
from footfall.plans.page_graph import PageGraph
from footfall.runtime import scratch_folder
from footfall.sources.tables import read_hits, read_table


def hit_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate, early and late rows in the feed per day."""
    return quality.feed_quality(read_table(spark, data_dir, "page_hits"))


def repeated_hit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare report metrics before and after deduplicating resent hits."""
    return quality.repeated_hit_impact(read_hits(spark, data_dir))


def window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report metrics for session windows ranging from 0 to one day."""
    return tuning.window_sweep(read_hits(spark, data_dir))


def session_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anchored, inactivity and tumbling-window sessions per client."""
    return tuning.compare_session_rules(read_hits(spark, data_dir))


def hit_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of time gaps between a client's consecutive hits."""
    return tuning.gap_histogram(read_hits(spark, data_dir))


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, new and returning clients, bounces, duration and unique URLs by day."""
    return traffic.daily_metrics(sessions_with_urls(read_hits(spark, data_dir)))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients that return on each day after their first session."""
    return traffic.retention_cohorts(sessionize(read_hits(spark, data_dir)))


def session_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of session duration and size, by hour of day and overall."""
    return traffic.session_percentiles(sessionize(read_hits(spark, data_dir)))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open sessions per minute, including peak instantaneous concurrency."""
    return traffic.concurrent_sessions(sessionize(read_hits(spark, data_dir)))


def client_burst_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's busiest 60-second window, to help detect scrapers and gateways."""
    return traffic.burst_rates(read_hits(spark, data_dir))


def url_session_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and clients that visited each URL."""
    return navigation.url_reach(read_hits(spark, data_dir))


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session entries, exits and bounces per page."""
    return navigation.entry_exit_pages(read_hits(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site's navigation graph, with the dwell time before each transition."""
    return navigation.page_transitions(read_hits(spark, data_dir))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 three-page paths by session count."""
    return navigation.top_paths(read_hits(spark, data_dir))


def item_covisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-visited item pages (viewed close together) for each item page."""
    return navigation.item_covisits(read_hits(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank over in-session page transitions."""
    return PageGraph(read_hits(spark, data_dir)).importance()


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's distance from the home page, up to ten observed transitions."""
    return PageGraph(read_hits(spark, data_dir)).click_depth()


def page_order_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session on each page converts to an order."""
    return PageGraph(read_hits(spark, data_dir)).order_chance()


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions at each funnel step: item, basket, checkout and order."""
    return conversion.compute_funnel(read_hits(spark, data_dir))


def site_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure same-session conversion to item views and orders for each search term."""
    return conversion.search_outcomes(read_hits(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sessions with an order to the client's last-touch campaign source."""
    return conversion.campaign_attribution(read_hits(spark, data_dir))


def linked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IP addresses by shared visitor tokens, with each group's combined sessions."""
    return identity.linked_clients(read_hits(spark, data_dir))


def approx_active_clients(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct clients (daily, weekly) and URLs (daily) from stored daily sketches."""
    path = f"{folder or scratch_folder(spark, 'sketches')}/daily_sketches"
    return sketches.active_clients(
        sketches.update_sketches(read_hits(spark, data_dir), path)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of session duration, size and number of URLs hit exactly once."""
    return sketches.session_quantiles(sessions_with_urls(read_hits(spark, data_dir)))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients and URLs that account for at least 0.5% of all hits."""
    return sketches.heavy_hitters(read_hits(spark, data_dir))
