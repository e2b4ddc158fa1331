"""Transformations for edge tables with endpoint columns `a` and `b`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, using a single scan."""
    attribute_cols = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", *attribute_cols
    )


def relabel_nodes(
    df: DataFrame, mapping: DataFrame, node_cols: Sequence[str] = ("a", "b")
) -> DataFrame:
    """Replace the node ids in `node_cols` using `mapping`, a table of (old, new) ids. Unmapped ids are unchanged."""
    columns = df.columns
    for node_col in node_cols:
        df = df.join(mapping.toDF(node_col, f"_new_{node_col}"), node_col, "left")
    return df.select(
        *(
            F.coalesce(f"_new_{name}", name).alias(name) if name in node_cols else name
            for name in columns
        )
    )
