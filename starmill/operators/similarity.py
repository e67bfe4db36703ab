"""Exact edit-distance matching using equi-joins on signatures, for strings of any length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    unhex,
    when,
)

from starmill.operators.filters import filter_without_pushdown
from starmill.operators.joins import lookup_join
from starmill.operators.summaries import union_all
from starmill.sources.scratch import materialize

# Hot key threshold: a signature shared by more entries than this is split further before generating pairs.
_CROWD = 100

# Block size, in characters, for single-edit matching.
_BLOCK_SIZE = 64


def find_fuzzy_matches(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Return all (`probe`, `entry`) pairs within `max_distance` edits, with their Levenshtein `distance`.

    The inputs must hold distinct strings in columns `probe` and `entry` respectively. Each entry is
    split into `max_distance + 1` segments, so a match must contain one segment unchanged (Li et al.,
    "Pass-Join", 2011). Strings that share a rare segment become candidate pairs. A hot segment, such
    as a common first word, would cause a join explosion, so its entries are segmented again based on
    the positions where they differ. This skips shared substrings of any length in one iteration
    without missing a match.
    """
    segments = range(max_distance + 1)
    entry_shifts = [(segment, 0) for segment in segments]
    probe_shifts = [
        (segment, shift)
        for segment in segments
        for shift in range(-segment, segment + 1)
    ]
    lengths_sql = f"sequence(greatest(length(probe) - {max_distance}, 0), length(probe) + {max_distance})"
    boundaries_sql = ", ".join(
        f"int(size * {i} DIV {len(segments)})" for i in range(len(segments) + 1)
    )
    entries, probes = (
        df.selectExpr(
            "text", "bigint(size) AS crowd", f"array({boundaries_sql}) AS cuts"
        )
        for df in (
            entries.selectExpr("entry AS text", "length(entry) AS size"),
            probes.selectExpr("probe AS text", f"explode({lengths_sql}) AS size"),
        )
    )

    candidates = []
    while True:
        entries = _compute_segment_signatures(entries, entry_shifts, max_distance)
        probes = _compute_segment_signatures(
            _repartition_for_fanout(probes, "text"), probe_shifts, max_distance
        )
        hot_signatures = materialize(_split_hot_signatures(entries, max_distance))
        rare_entries = lookup_join(
            entries.toDF("entry", "signature"), hot_signatures, "signature", "anti"
        )
        candidates.append(
            lookup_join(
                probes.toDF("probe", "signature"), rare_entries, "signature", "inner"
            ).drop("signature")
        )
        if hot_signatures.isEmpty():
            break
        entries, probes = (
            materialize(
                lookup_join(df, hot_signatures, "signature", "inner")
                .drop("signature")
                .distinct()
            )
            for df in (entries, probes)
        )

    pairs = (
        union_all(candidates)
        .distinct()
        .withColumn("distance", levenshtein("probe", "entry", max_distance))
    )
    return filter_without_pushdown(pairs, col("distance") >= 0)


def _compute_segment_signatures(
    df: DataFrame, segment_shifts: list[tuple[int, int]], max_distance: int
) -> DataFrame:
    """Return one row per `text` and valid (segment, shift), with a `signature` scoped to its bucket (`crowd`).

    For both entries and probes, `cuts` holds the segment boundaries of the bucket's entries. A shift
    is valid only if edits before the segment can account for it, and edits after the segment can
    account for the remaining length difference.
    """
    shifts_array = expr(
        f"array({', '.join(f'struct{pair}' for pair in segment_shifts)})"
    )
    segment_sql = (
        "substring(text, cuts[segment] + shift + 1, cuts[segment + 1] - cuts[segment])"
    )
    return (
        df.select("*", inline(shifts_array).alias("segment", "shift"))
        .filter(
            f"abs(length(text) - element_at(cuts, -1) - shift) <= {max_distance} - segment"
        )
        .filter(
            "cuts[segment] + shift >= 0 AND cuts[segment + 1] + shift <= length(text)"
        )
        .selectExpr("text", f"xxhash64(crowd, segment, {segment_sql}) AS signature")
    )


def _split_hot_signatures(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each hot `signature` a bucket ID (`crowd`) and boundaries (`cuts`) so entries vary in every segment.

    `dissent` counts the entries that lack the most frequent character at a position. Positions with
    comparatively low counts are ignored. Buckets with the same entries get the same ID, so they are split
    only once. Entries that vary in at most `max_distance` positions all match each other and are not split.
    """
    hot_signatures = materialize(
        entries.groupBy("signature")
        .count()
        .filter(col("count") > _CROWD)
        .select("signature")
    )
    inner_boundaries_sql = "".join(
        f"places[int(size(places) * {i} DIV {max_distance + 1})], "
        for i in range(1, max_distance + 1)
    )
    return (
        lookup_join(entries, hot_signatures, "signature", "semi")
        .select(
            "signature",
            posexplode(regexp_extract_all("text", lit("(?s)."), 0)).alias(
                "place", "letter"
            ),
        )
        .groupBy("signature", "place", "letter")
        .count()
        .groupBy("signature", "place")
        .agg(
            (F.sum("count") - F.max("count")).alias("dissent"),
            F.min("letter").alias("letter"),
        )
        .groupBy("signature")
        .agg(
            sort_array(collect_list(struct("place", "dissent", "letter"))).alias(
                "profile"
            )
        )
        .withColumn("bar", get(sort_array("profile.dissent", asc=False), max_distance))
        .filter("bar > 0")
        .withColumn(
            "places", expr("filter(profile, spot -> 4 * spot.dissent >= bar).place")
        )
        .selectExpr(
            "signature",
            "xxhash64(profile) AS crowd",
            f"array(0, {inner_boundaries_sql}size(profile)) AS cuts",
        )
    )


def _repartition_for_fanout(df: DataFrame, column: str) -> DataFrame:
    """Repartition to the full shuffle partition count; Spark would otherwise size partitions before the fan-out."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column
    )


def find_single_edit_links(df: DataFrame, id_column: str, text: str) -> DataFrame:
    """Return edges (`id_column`, `anchor`) with the same connected components as the single-edit graph.

    The strings must be distinct. To avoid generating all pairs, strings that differ at one position
    link to their minimum ID, and a string with one extra character links to the shorter string.
    Only the block containing the edit is compared directly; the rest is compared by hash.
    """
    block_starts = sequence(lit(1), length(text) + 1, lit(_BLOCK_SIZE))
    blocks = _repartition_for_fanout(df.select(id_column, text), id_column).withColumn(
        "start", explode(block_starts)
    )

    def extract_blocks(width: int) -> DataFrame:
        prefix = left(text, col("start") - 1)
        suffix = substr(text, col("start") + width)
        context_hash = unhex(
            sha2(concat_ws(":", col("start").cast("string"), prefix, suffix), 256)
        )
        return blocks.select(
            id_column,
            context_hash.alias("context"),
            substr(text, "start", lit(width)).alias("block"),
        )

    unedited_blocks = extract_blocks(_BLOCK_SIZE - 1).withColumn("position", lit(0))
    deletion_variants = (
        extract_blocks(_BLOCK_SIZE)
        .filter("block != ''")
        .withColumn("position", explode(sequence(lit(1), length("block"))))
        .withColumn("block", overlay("block", lit(""), "position", 1))
    )
    # Window partitions are bounded: at most one string per position and character in the alphabet.
    block_window = Window.partitionBy("context", "block")
    deletion_anchor = F.min(when(col("position") == 0, col(id_column))).over(
        block_window
    )
    substitution_anchor = F.min(id_column).over(
        block_window.orderBy("position").rangeBetween(0, 0)
    )
    return (
        unedited_blocks.unionByName(deletion_variants)
        .select(
            id_column, coalesce(deletion_anchor, substitution_anchor).alias("anchor")
        )
        .filter(col(id_column) != col("anchor"))
    )
