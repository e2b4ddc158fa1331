"""Corpus-wide removal of exact and near-duplicate lines, without Python UDFs.

Near duplicates are found by a deletion-neighbourhood join, as in Bocek et al., "Fast Similarity Search in Large
Dictionaries" (2007). A line has about twice as many variants as characters, so each line is first reduced to its
core: the substring in which it can differ from other candidates. This step introduces no false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.llm.texts import WORD_PATTERN
from waxledger.operators.fence import optimization_barrier
from waxledger.operators.joins import lookup_join
from waxledger.operators.partitioning import repartition_by_key
from waxledger.workspace import materialize, materialize_bucketed

# Lengths are rounded down to a multiple of this, so that most lines need segment keys for only one length.
_LENGTH_STEP = 8
# Cores longer than this are reduced again before generating variants. Affects performance only, not results.
_SHORT_CORE = 96


def deduplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines, returning `doc_id`, `text`, `n_lines`, `n_exact` and `n_near` for each row of `docs`.

    Texts are split on line feeds, and lines are ordered by `doc_id` (nulls first), then by line number. A line is
    removed if any earlier line, even a removed one, is identical (`n_exact`) or otherwise within `max_edits` character
    insertions, deletions or substitutions (`n_near`). The number of variants grows as core length to the power of
    `max_edits`, so more than one edit is only practical for short lines.

    Whitespace-only lines are always kept. A null text stays null and has no lines; a text with all its lines removed
    becomes empty. Rows with the same id and text are treated as one document and get the same result. Different texts
    with the same id are ordered by their hash.
    """
    if not 0 <= max_edits <= _LENGTH_STEP:
        raise ValueError(f"max_edits must be between 0 and {_LENGTH_STEP}")
    # Bucket the texts so they are shuffled only once for both joins: fetching candidate lines and rebuilding the texts.
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc")
    texts = materialize_bucketed(docs.select(doc_key, "text"), "doc")
    lines = texts.select(
        "doc", F.posexplode(_split_lines()).alias("line_no", "line")
    ).filter(F.col("line").rlike(WORD_PATTERN))
    line_hashes = [
        F.xxhash64("line").alias("hash"),
        F.xxhash64(F.lit(1), "line").alias("check"),
    ]
    occurrences = materialize(
        lines.select(
            _line_position(),
            *line_hashes,
            _segment_keys("line", max_edits).alias("keys"),
        )
    )
    distinct_lines = materialize(
        occurrences.groupBy("hash", "check", "keys").agg(
            F.min("place").alias("first"), F.count("*").alias("times")
        )
    )

    repeated_lines = distinct_lines.filter("times > 1").select("hash", "check", "first")
    duplicates = lookup_join(occurrences, repeated_lines, ["hash", "check"]).filter(
        "first < place"
    )
    duplicates = duplicates.select("place", F.lit(True).alias("exact"))
    if max_edits:
        near_duplicates = _find_near_duplicates(
            _reduce_to_cores(_find_candidates(distinct_lines, texts), max_edits),
            max_edits,
        )
        duplicates = duplicates.unionByName(
            near_duplicates.withColumn("exact", F.lit(False))
        )
    return _remove_lines(texts, duplicates)


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_position() -> Column:
    return F.struct("doc", "line_no").alias("place")


def _segment_keys(text: str, max_edits: int) -> Column:
    """Return blocking keys such that any two strings within `max_edits` share at least one.

    At least one of `max_edits + 1` disjoint segments must be unedited. That segment is a common prefix if it is the
    first, a common suffix if it is the last, and otherwise shifted by at most `max_edits`.
    """
    length = F.length(text)

    def build_keys(length_delta: int) -> Column:
        rounded = (F.greatest(length - length_delta, F.lit(0)) / _LENGTH_STEP).cast(
            "int"
        ) * _LENGTH_STEP
        width = (rounded / (max_edits + 1)).cast("int")
        shifts = range(-max_edits, max_edits + 1)
        inner_starts = [
            (segment, segment * width + shift)
            for segment in range(1, max_edits)
            for shift in shifts
        ]
        starts = [(0, F.lit(0)), *inner_starts, (max_edits, length - width)]
        return F.array(
            *(
                F.xxhash64(rounded, F.lit(segment), F.substring(text, start + 1, width))
                for segment, start in starts
            )
        )

    return F.when(
        length % _LENGTH_STEP < max_edits,
        F.array_union(build_keys(0), build_keys(max_edits)),
    ).otherwise(build_keys(0))


def _find_candidates(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the position (`place`), key (`group`) and full text (`core`) of distinct lines sharing a segment key."""
    line_keys = distinct_lines.select(
        F.col("first").alias("place"), F.explode("keys").alias("group")
    )
    shared_keys = line_keys.groupBy("group").count().filter("count > 1").select("group")
    candidates_by_doc = lookup_join(line_keys, shared_keys, "group").groupBy(
        "place.doc"
    )
    candidates_by_doc = materialize(
        candidates_by_doc.agg(
            F.collect_set(F.struct("place.line_no", "group")).alias("wanted")
        )
    )
    joined = optimization_barrier(
        texts.join(candidates_by_doc, "doc").select(
            "doc", "wanted", _split_lines().alias("lines")
        )
    )
    return joined.select("*", F.inline("wanted")).select(
        _line_position(), "group", F.expr("lines[line_no] AS core")
    )


def _reduce_to_cores(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Strip each group's common prefix and suffix, which preserves edit distances within the group.

    Groups whose cores are still long are split by the segment keys of the cores and stripped again. For one edit,
    each iteration halves the core length.
    """
    results = []
    while not (candidates := materialize(candidates)).isEmpty():
        stripped = materialize(_strip_common_affixes(candidates))
        results.append(stripped.filter("NOT again").drop("again"))
        rekeyed = stripped.filter("again").withColumn(
            "key", F.explode(_segment_keys("core", max_edits))
        )
        candidates = rekeyed.select(
            "place", F.xxhash64("group", "key").alias("group"), "core"
        )
    return reduce(DataFrame.union, results, candidates)


def _strip_common_affixes(candidates: DataFrame) -> DataFrame:
    """Remove the prefix and suffix shared by all cores in a group.

    A group's common prefix is that of its lexicographic min and max, so two strings suffice regardless of group size.
    """
    group_bounds = candidates.groupBy("group").agg(
        *(F.expr(f"{agg}(core) AS {agg}_forward") for agg in ("min", "max")),
        *(F.expr(f"{agg}(reverse(core)) AS {agg}_backward") for agg in ("min", "max")),
        *(F.expr(f"{agg}(length(core)) AS {agg}_length") for agg in ("min", "max")),
    )
    affix_lengths = group_bounds.filter("min_forward <> max_forward").select(
        "group",
        "min_length",
        "max_length",
        _common_prefix_length("min_forward", "max_forward").alias("head"),
        _common_prefix_length("min_backward", "max_backward").alias("tail"),
    )
    common_length = F.least(F.col("head") + F.col("tail"), "min_length")
    core = F.substring("core", F.col("head") + 1, F.length("core") - common_length)
    needs_split = (common_length > 0) & (
        F.col("max_length") - common_length > _SHORT_CORE
    )
    return lookup_join(candidates, affix_lengths, "group").select(
        "place", "group", core.alias("core"), needs_split.alias("again")
    )


def _common_prefix_length(column: str, other: str) -> Column:
    """Find the common prefix length of two string columns by binary search. The strings must differ."""
    probe_length = "known + shiftleft(1, bit)"
    return F.expr(
        f"""aggregate(sequence(int(log2(length({column}) + 1)) + 1, 0), 0,
            (known, bit) -> if(left({column}, {probe_length}) = left({other}, {probe_length}), {probe_length}, known))"""
    )


def _find_near_duplicates(cores: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines within `max_edits` of an earlier line.

    A variant splits the core at `max_edits` positions and optionally deletes one character at each. Its key is a
    chained hash of the segments, so it also encodes the split positions. All lines with the same key are therefore
    within `max_edits` of each other, and each is verified only against the earliest, avoiding pairwise comparison.
    """
    variants = repartition_by_key(cores, "place").withColumns(
        {"key": F.col("group"), "rest": F.col("core")}
    )
    for _ in range(max_edits):
        splits = variants.withColumn(
            "cut", F.explode(F.sequence(F.lit(0), 2 * F.length("rest")))
        )
        variants = splits.withColumns(
            {
                "key": F.expr("xxhash64(key, left(rest, cut DIV 2))"),
                "rest": F.expr("substr(rest, (cut + 3) DIV 2)"),
            }
        )
    variants = variants.select("place", "core", F.xxhash64("key", "rest").alias("key"))
    earliest = variants.groupBy("key").agg(
        F.min(F.struct("place", "core")).alias("first"), F.count("*").alias("times")
    )
    candidates = lookup_join(variants, earliest.filter("times > 1"), "key").filter(
        "first.place < place"
    )
    return (
        candidates.filter(F.levenshtein("core", "first.core", max_edits) >= 0)
        .select("place")
        .distinct()
    )


def _remove_lines(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    removals = duplicates.groupBy("place.doc").agg(
        F.collect_set("place.line_no").alias("gone"),
        F.expr("bigint(size(collect_set(IF(exact, NULL, place.line_no)))) AS n_near"),
    )
    doc_lines = optimization_barrier(
        texts.join(materialize(removals), "doc", "left")
        .withColumn("lines", _split_lines())
        .drop("text")
    )
    retained_lines_sql = "transform(array_except(sequence(0, array_size(lines) - 1), gone), line_no -> lines[line_no])"
    return doc_lines.selectExpr(
        "doc.doc_id",
        f"array_join(if(gone IS NULL, lines, {retained_lines_sql}), chr(10)) AS text",
        "coalesce(array_size(lines), 0L) AS n_lines",
        "coalesce(array_size(gone) - n_near, 0) AS n_exact",
        "coalesce(n_near, 0) AS n_near",
    )
