"""Id assignment and deduplication of vectors, so that each distinct vector is searched only once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.ranking import with_sort_ids
from waxledger.workspace import materialize

VECTOR_COLUMNS = ("indices", "weights")


@dataclass(frozen=True)
class Points:
    """Vectors before and after deduplication. `numbered` has the `key`, its vector and a `point` id in key order.

    `sites` has one row per distinct vector, with its number of `copies` and their smallest point id as `site`.
    """

    key: str
    numbered: DataFrame
    sites: DataFrame

    def names(self, id_column: str, key_column: str) -> DataFrame:
        """Return a lookup table from point ids (`id_column`) to keys (`key_column`)."""
        return self.numbered.select("point", self.key).toDF(id_column, key_column)

    def duplicates(self) -> DataFrame:
        """Return the `point` and `site` of each duplicate, excluding the first occurrence of its vector."""
        duplicated_sites = self.sites.filter("copies > 1")
        return (
            self.numbered.join(duplicated_sites, list(VECTOR_COLUMNS))
            .filter("point <> site")
            .select("point", "site")
        )

    def members(self) -> DataFrame:
        """Return the `point` and `site` of every point."""
        return self.duplicates().union(self.sites.select("site", "site"))


def build_points(vectors: DataFrame, key: str) -> Points:
    numbered = with_sort_ids(vectors.select(key, *VECTOR_COLUMNS), [key], "point")
    sites = numbered.groupBy(*VECTOR_COLUMNS).agg(
        F.min("point").alias("site"), F.count("*").alias("copies")
    )
    return Points(key, numbered, materialize(sites))
