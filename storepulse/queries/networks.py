"""Graph queries over apps linked by contact details, ids and searches."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import identity, search_graph
from storepulse.sources.tables import APP_LISTINGS, APP_REVIEWS, SEARCH_HITS


def publisher_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group apps that belong to the same publisher."""
    return identity.find_publisher_groups(APP_LISTINGS.read(spark, tables_dir))


def app_id_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map the app id aliases in the stored reviews to one canonical id per app."""
    return identity.find_app_id_alias_groups(APP_REVIEWS.read(spark, tables_dir))


def seed_app_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each app's hop distance from the seed app in the search co-occurrence graph."""
    return search_graph.compute_seed_app_distances(SEARCH_HITS.read(spark, tables_dir))


def app_search_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each app's search graph centrality: the probability that a browsing user visits it."""
    return search_graph.compute_search_centrality(SEARCH_HITS.read(spark, tables_dir))
