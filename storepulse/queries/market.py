"""Queries that compare apps: rankings, market segments and competitors."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import descriptions, market, rankings, rivals, searches
from storepulse.sources.tables import APP_LISTINGS, APP_REVIEWS, SEARCH_HITS


def _read_reviews_and_listings(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return APP_REVIEWS.read(spark, tables_dir), APP_LISTINGS.read(spark, tables_dir)


def best_worst_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten highest-rated and ten lowest-rated apps that meet the minimum review count."""
    return rankings.rank_best_and_worst_apps(APP_REVIEWS.read(spark, tables_dir))


def monthly_leaderboard_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each month's ten most reviewed apps with their share and previous month's rank."""
    return rankings.compute_monthly_rank_changes(APP_REVIEWS.read(spark, tables_dir))


def app_kpi_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each app's percentile rank by volume, rating and engagement."""
    return rankings.compute_app_percentiles(APP_REVIEWS.read(spark, tables_dir))


def genre_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the top ten apps per genre, shrinking small-sample ratings toward the genre mean."""
    return rankings.genre_leaderboards(*_read_reviews_and_listings(spark, tables_dir))


def genre_developer_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up review metrics from developer to genre to the whole market."""
    return market.genre_developer_rollup(*_read_reviews_and_listings(spark, tables_dir))


def category_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the app count, review count and rating per category tag."""
    return market.category_kpis(*_read_reviews_and_listings(spark, tables_dir))


def install_band_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute benchmarks for free and paid apps in each install band."""
    return market.install_band_benchmarks(
        *_read_reviews_and_listings(spark, tables_dir)
    )


def star_mix_vs_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each app's collected rating distribution with the store's histogram."""
    return market.star_mix_vs_store(*_read_reviews_and_listings(spark, tables_dir))


def ratings_by_price_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each app's ratings by the price in effect at review time."""
    return market.compute_ratings_by_effective_price(
        *_read_reviews_and_listings(spark, tables_dir)
    )


def app_search_rivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each app's five closest competitors in search results."""
    return rivals.find_search_competitors(SEARCH_HITS.read(spark, tables_dir))


def shared_reviewer_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare pairs of apps among the users who reviewed both."""
    return rivals.shared_reviewer_apps(APP_REVIEWS.read(spark, tables_dir))


def search_visibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each app's monthly share of voice in search results."""
    return searches.search_visibility(SEARCH_HITS.read(spark, tables_dir))


def listing_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each app's HTML description to plain text."""
    return descriptions.listing_descriptions(APP_LISTINGS.read(spark, tables_dir))


def advertised_feature_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute review ratings for the features advertised in each app's description."""
    return descriptions.advertised_feature_ratings(
        *_read_reviews_and_listings(spark, tables_dir)
    )
