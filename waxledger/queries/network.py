"""Graph queries on the network of artists and labels."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans import network
from waxledger.queries.sql_terms import IS_MAIN_CREDIT, IS_REAL_LABEL
from waxledger.sources.catalog import Catalog


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of artists with main credits on the same release, and their shared release counts."""
    return network.collaborations(Catalog(spark, data_dir)["release_artist"])


ARTIST_COLLABORATIONS_SQL = f"""
WITH billed AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS billings
    FROM (SELECT DISTINCT release_id, artist_id FROM release_artist WHERE {IS_MAIN_CREDIT})
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared_releases,
       a.billings AS releases_a, b.billings AS releases_b
FROM billed a JOIN billed b ON a.release_id = b.release_id AND a.artist_id < b.artist_id
GROUP BY ALL
"""


def label_roster_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of labels that share at least three main artists, with their Jaccard similarity."""
    tables = Catalog(spark, data_dir)
    return network.roster_overlap(tables["release_artist"], tables["release_label"])


LABEL_ROSTER_OVERLAP_SQL = f"""
WITH signed AS (
    SELECT *, count(*) OVER (PARTITION BY label_name) AS roster
    FROM (
        SELECT DISTINCT label_name, artist_id FROM release_artist JOIN release_label USING (release_id)
        WHERE {IS_MAIN_CREDIT} AND {IS_REAL_LABEL}
    )
)
SELECT a.label_name AS label_a, b.label_name AS label_b, count(*) AS shared_artists,
       a.roster AS roster_a, b.roster AS roster_b, count(*) / (a.roster + b.roster - count(*)) AS jaccard
FROM signed a JOIN signed b ON a.artist_id = b.artist_id AND a.label_name < b.label_name
GROUP BY a.label_name, b.label_name, a.roster, b.roster
HAVING count(*) >= 3
"""


def artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of main artists linked by shared releases."""
    return network.artist_components(Catalog(spark, data_dir)["release_artist"])


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph."""
    return network.artist_pagerank(Catalog(spark, data_dir)["release_artist"])


def artist_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's hop distance from the most credited artist, using all credit types."""
    return network.artist_hops(Catalog(spark, data_dir)["release_artist"])


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists who collaborate mostly with each other."""
    return network.artist_communities(Catalog(spark, data_dir)["release_artist"])
