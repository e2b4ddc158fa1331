"""Style-genre feature vectors, embeddings and similarity search for labels.

Every function takes `counts`, the output of `labels.style_genre_counts`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.conventions import style_genre_feature
from waxledger.operators.small_tables import create_small_dataframe
from waxledger.operators.vectors.cells import SearchOptions
from waxledger.operators.vectors.layout import plane_layout
from waxledger.operators.vectors.neighbours import find_most_similar
from waxledger.operators.vectors.points import build_points
from waxledger.operators.vectors.reachability import build_reachability_mst
from waxledger.operators.vectors.sparse import (
    CountMatrix,
    build_count_matrix,
    hashed_unit_vectors,
)
from waxledger.operators.vectors.svd import truncated_svd
from waxledger.workspace import materialize

# Number of components and random seed for the dimensionality reduction before clustering.
DEFAULT_COMPONENTS = 50
SEED = 42

DEFAULT_NEIGHBOURS = 5
# The fraction of the true nearest neighbours that an approximate search must find.
TARGET_RECALL = 0.9
# Singular values below this threshold are excluded from the spectrum.
MIN_SINGULAR_VALUE = 0.001


def build_label_matrix(counts: DataFrame) -> CountMatrix:
    """Build a count matrix with one row per label and one column per `style|genre` feature."""
    return build_count_matrix(
        counts.withColumn("feature", style_genre_feature()), "label_name"
    )


def build_label_vectors(counts: DataFrame) -> DataFrame:
    """Build a sparse, L2-normalized feature vector for each label."""
    return hashed_unit_vectors(
        counts.withColumn("feature", style_genre_feature()), "label_name"
    )


def embed_labels(
    counts: DataFrame, components: int = DEFAULT_COMPONENTS, seed: int = SEED
) -> DataFrame:
    """Reduce each label's unit vector to `components` dimensions with truncated SVD."""
    vectors = materialize(build_label_vectors(counts))
    return truncated_svd(vectors, "label_name", components, seed).vectors


def compute_singular_spectrum(
    counts: DataFrame, components: int = DEFAULT_COMPONENTS, seed: int = SEED
) -> DataFrame:
    """Return the largest singular values and the fraction of the label matrix's energy that each captures."""
    vectors = materialize(build_label_vectors(counts))
    singular_values = truncated_svd(
        vectors, "label_name", components, seed
    ).singular_values
    singular_values = singular_values[singular_values >= MIN_SINGULAR_VALUE]
    energy_shares = singular_values**2 / vectors.count()
    rows = list(
        zip(
            range(1, len(singular_values) + 1),
            singular_values,
            energy_shares,
            energy_shares.cumsum(),
        )
    )
    schema = "component int, singular_value double, energy_share double, cumulative_share double"
    return create_small_dataframe(counts.sparkSession, rows, schema)


def find_similar_labels(
    counts: DataFrame,
    num_neighbours: int = DEFAULT_NEIGHBOURS,
    search: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Find each label's nearest neighbours by cosine similarity. Results are exact unless `search` is approximate."""
    return find_most_similar(
        build_label_vectors(counts), "label_name", num_neighbours, search
    )


def build_label_spanning_tree(
    counts: DataFrame,
    num_neighbours: int = DEFAULT_NEIGHBOURS,
    search: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Build the mutual reachability minimum spanning tree over the unreduced vectors.

    Cutting the tree at any threshold yields density-based clusters.
    """
    points = build_points(build_label_vectors(counts), "label_name")
    tree = build_reachability_mst(points, num_neighbours, search)
    named_edges = tree.join(points.names("a", "label_a"), "a").join(
        points.names("b", "label_b"), "b"
    )
    return named_edges.select("label_a", "label_b", "weight")


def project_labels_2d(counts: DataFrame) -> DataFrame:
    """Return each label's `release_count`, and its `x` and `y` in a 2D projection that keeps similar labels close."""
    counts = materialize(counts)
    release_counts = counts.groupBy("label_name").agg(
        F.sum("count").alias("release_count")
    )
    return release_counts.join(
        plane_layout(build_label_vectors(counts), "label_name"), "label_name"
    )
