"""Aggregate child row values into array columns on their parent rows."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ChildList(NamedTuple):
    """Spec for an array column `name` that collects the string column `value` from `rows`.

    `parent_key` is the foreign key to the parent's id. Values are sorted by the integer column `order`, keeping
    duplicates. If `order` is None, they are deduplicated and sorted by value. Nulls are kept either way.
    """

    name: str
    rows: DataFrame
    parent_key: str
    value: str
    order: str | None


def attach_child_lists(parents: DataFrame, *child_lists: ChildList) -> DataFrame:
    """Add one array column per child list to `parents`, which has one or a few rows per `id`.

    Parents without children get empty arrays. All child rows are unioned, joined and then aggregated in one
    pass. Since the join comes first, no array is built for orphaned rows, however many share the same key.
    """
    children = reduce(
        DataFrame.union,
        (
            _align_for_union(spec, list_index)
            for list_index, spec in enumerate(child_lists)
        ),
    )
    parents_by_id = parents.groupBy("id").agg(
        F.expr("collect_list(struct(*)) AS _parents")
    )
    return (
        parents_by_id.join(children.hint("merge"), "id", "left")
        .groupBy("id")
        .agg(
            F.expr("first(_parents) AS _parents"),
            *(
                _collect_child_list(spec, list_index)
                for list_index, spec in enumerate(child_lists)
            ),
        )
        .selectExpr("inline(_parents)", *(spec.name for spec in child_lists))
    )


def _align_for_union(spec: ChildList, list_index: int) -> DataFrame:
    return spec.rows.selectExpr(
        f"{spec.parent_key} AS id",
        f"{list_index} AS kind",
        f"{spec.order or '0L'} AS place",
        f"{spec.value} AS value",
    )


def _collect_child_list(spec: ChildList, list_index: int) -> Column:
    agg_function = "collect_list" if spec.order else "collect_set"
    return F.expr(
        f"sort_array({agg_function}(struct(place, value)) FILTER (WHERE kind = {list_index})).value AS {spec.name}"
    )
