"""Near-duplicate clustering using SetSketch LSH banding, joint likelihood estimation and exact verification.

No step enumerates all pairs in a bucket or loads a whole bucket into memory:

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that match on a band of registers share a bucket, and each is compared only with the bucket's pivot.
   This resolves a cluster of near duplicates in linear time.
3. A bucket is unresolved if its non-pivot members still span several connected components. Oversized ones, caused
   by shared passages, are replaced by buckets keyed on rare shingles. This prefix filter loses no edges.
4. Unresolved buckets are split into tiles of bounded size, which emit only edges that merge components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.llm.components import label_components
from tellerflow.llm.runtime import (
    Step,
    clear,
    semi_join,
    select_id_and_text,
    anti_join,
    map_groups,
    deduplicate_by_key,
    with_computed_columns,
)
from tellerflow.llm.setsketch import REGISTER_DTYPE
from tellerflow.llm.shingles import Resemblance

# Unresolved buckets with more members than this go through the prefix filter.
CROWD = 32

# A tile pairs two parts of a bucket. Each holds about this many documents or shingles, whichever limit is hit first.
PART_DOCUMENTS = 250
SHINGLES_PER_PART = 150_000


def near_duplicates(docs: DataFrame, rule: Resemblance = Resemblance()) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the document's connected component, and ``kept`` marks the document with
    that id. Edges are verified on the full shingle sets of untruncated texts.

    Null or blank texts have no shingles and no edges. A row with a null id has no edges and no component, and is
    kept. Rows are deduplicated by id, keeping the text that sorts last. Other columns are ignored, and empty input
    returns an empty result.
    """
    return _group_near_duplicates(
        deduplicate_by_key(select_id_and_text(docs), "doc_id", "text"), rule
    )


def drop_near_duplicates(
    docs: DataFrame, rule: Resemblance = Resemblance()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` marks as kept, with all their columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicate_ids = (
        _group_near_duplicates(select_id_and_text(docs), rule)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return anti_join(docs, F.col("doc_id"), Step(duplicate_ids, "near-duplicates"))


def _group_near_duplicates(corpus: DataFrame, rule: Resemblance) -> DataFrame:
    sketches = _compute_sketches(corpus, rule)
    nodes = sketches.rows.filter(
        (F.col("doc_id") == F.col("node")) & (F.col("n_shingles") > 0)
    ).drop("node")
    component = F.coalesce("component", "node")
    return sketches.rows.join(
        _find_components(nodes, corpus, rule).lookup, "node", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(corpus: DataFrame, rule: Resemblance) -> Step:
    """Compute each document's sketch and set ``node`` to the minimum id with the same shingle set."""
    sketched_docs = with_computed_columns(
        corpus,
        ["text"],
        rule.sketch,
        "n_shingles long, digest binary, registers binary",
    )
    sketches = Step(sketched_docs.drop("text"), "sketches")
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    digest_groups = (
        sketches.rows.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    )
    duplicate_digests = Step(
        digest_groups.filter(F.col("n") > 1).drop("n"), "copies", F.length("digest")
    )
    node = F.coalesce(F.when(is_eligible, F.col("least")), "doc_id").alias("node")
    joined = sketches.rows.join(duplicate_digests.lookup, "digest", "left")
    result = Step(joined.select("doc_id", node, "n_shingles", "registers"), "nodes")
    clear(sketches, duplicate_digests)
    return result


def _find_components(nodes: DataFrame, corpus: DataFrame, rule: Resemblance) -> Step:
    pivot_pairs = _assign_bucket_pivots(nodes, rule)
    candidate_ids = Step(
        pivot_pairs.rows.select(F.explode(F.array("doc_id", "pivot"))).distinct(),
        "involved",
    )
    sketches, texts = (
        semi_join(df, F.col("doc_id"), candidate_ids) for df in (nodes, corpus)
    )
    candidates = Step(sketches.join(texts, "doc_id"), "candidates")

    pivot_edges = Step(
        _find_pivot_edges(pivot_pairs.rows, candidates.rows, rule), "links"
    )
    components = label_components(pivot_edges.rows, pivot_edges.count)
    labelled = pivot_pairs.rows.join(
        components.lookup, F.col("doc_id") == F.col("node"), "left"
    )
    members = labelled.select(
        "bucket",
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component"),
    )
    cross_edges = _find_cross_component_edges(members, candidates.rows, rule)
    if cross_edges.count:
        components.clear()
        components = label_components(
            pivot_edges.rows.union(cross_edges.rows),
            pivot_edges.count + cross_edges.count,
        )
    clear(pivot_pairs, candidate_ids, candidates, pivot_edges, cross_edges)
    return components


def _assign_bucket_pivots(nodes: DataFrame, rule: Resemblance) -> Step:
    """Choose a ``pivot`` for each multi-member ``bucket`` and pair it with every other member.

    The pivot is the member whose shared buckets have the largest total size. This favours the original document,
    which matches a group of edited copies in more bands than any copy does.
    """
    num_bands, registers_per_band = rule.banding
    band_bytes = registers_per_band * REGISTER_DTYPE.itemsize
    keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(num_bands)
    ]
    bands = nodes.select(
        "doc_id", "n_shingles", F.explode(F.array(*keys)).alias("bucket")
    )
    shared_buckets = Step(
        bands.groupBy("bucket").count().filter(F.col("count") > 1), "buckets"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    members = Step(
        bands.join(shared_buckets.lookup, "bucket").withColumn(
            "company", total_bucket_size
        ),
        "members",
    )
    pivot = F.max_by("doc_id", F.struct("company", "doc_id")).alias("pivot")
    pivots = Step(members.rows.groupBy("bucket").agg(pivot), "pivots")
    non_pivots = members.rows.join(pivots.lookup, "bucket").filter(
        F.col("doc_id") != F.col("pivot")
    )
    pivot_pairs = Step(
        non_pivots.select("bucket", "doc_id", "n_shingles", "pivot"), "followers"
    )
    clear(shared_buckets, members, pivots)
    return pivot_pairs


def _find_pivot_edges(
    pivot_pairs: DataFrame, candidates: DataFrame, rule: Resemblance
) -> DataFrame:
    """Return verified member-to-pivot edges. To limit shuffling, texts are joined only after sketch screening."""

    def join_endpoints(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("src", "dst"):
            pairs = pairs.join(
                candidates.select("doc_id", *columns).toDF(
                    side, *(f"{side}_{c}" for c in columns)
                ),
                side,
            )
        return pairs

    pairs = join_endpoints(
        pivot_pairs.select("doc_id", "pivot").toDF("src", "dst").distinct(),
        "registers",
        "n_shingles",
    )
    sketch_cols = ["src_registers", "dst_registers", "src_n_shingles", "dst_n_shingles"]
    screened = with_computed_columns(
        pairs, sketch_cols, rule.screen, "plausible boolean"
    ).filter("plausible")
    text_pairs = join_endpoints(screened.select("src", "dst"), "text")
    verified = with_computed_columns(
        text_pairs, ["src_text", "dst_text"], rule.verify, "linked boolean"
    )
    return verified.filter("linked").select("src", "dst")


def _find_cross_component_edges(
    members: DataFrame, candidates: DataFrame, rule: Resemblance
) -> Step:
    """Find edges between ``members`` of the same bucket that are still in different components."""
    unresolved = _filter_unresolved_buckets(members)
    large_bucket_docs = Step(
        unresolved.rows.filter("crowded").select("doc_id", "component").distinct(),
        "crowd",
    )
    steps = [unresolved, large_bucket_docs]
    remaining = unresolved.rows.filter(~F.col("crowded"))
    if large_bucket_docs.count:
        steps.append(
            _bucket_by_rare_shingles(
                candidates.join(large_bucket_docs.lookup, "doc_id"), rule
            )
        )
        remaining = remaining.unionByName(steps[-1].rows)
    split_plan = Step(_plan_bucket_splits(remaining), "layouts")
    tiled = remaining.join(split_plan.lookup, "bucket").select(
        "bucket", _assign_tiles().alias("tile"), "doc_id", "component"
    )
    tile_edges = map_groups(
        tiled.join(candidates, "doc_id"),
        ["bucket", "tile"],
        rule.spanning_links,
        "src long, dst long",
    )
    edges = Step(tile_edges, "links")
    clear(*steps, split_plan)
    return edges


def _filter_unresolved_buckets(members: DataFrame) -> Step:
    """Return the ``members`` of buckets that span components, deduplicating buckets with identical membership."""
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("open"),
        F.count("*").alias("size"),
        F.min("doc_id").alias("least"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
    )
    distinct_buckets = (
        bucket_stats.filter("open")
        .groupBy("size", "least", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    unresolved = Step(
        distinct_buckets.select("bucket", (F.col("size") > CROWD).alias("crowded")),
        "open-buckets",
    )
    result = Step(members.join(unresolved.lookup, "bucket"), "open-members")
    unresolved.clear()
    return result


def _bucket_by_rare_shingles(docs: DataFrame, rule: Resemblance) -> Step:
    """Rebucket ``docs`` by shingle using prefix filtering (Xiao et al., 2008), keeping only unresolved buckets.

    Every matching pair from different components shares a bucket. Each document's cross-component shingles are
    ranked by descending document frequency. The rank of a pair's rarest common shingle is then at least the size
    of their overlap, so shingles ranked below the required overlap can be pruned. A document with enough unique
    text besides a shared passage gets no buckets.
    """
    shingled_docs = with_computed_columns(
        docs, ["text"], rule.hash_lists, "shingles array<long>"
    )
    shingle_sets = Step(
        shingled_docs.select("doc_id", "n_shingles", "component", "shingles"),
        "shingles",
    )
    shingles = shingle_sets.rows.select(
        F.explode("shingles").alias("bucket"), "doc_id", "n_shingles", "component"
    )
    shingle_stats = shingles.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("open"),
        F.count("*").alias("holders"),
        F.min("n_shingles").alias("smallest"),
    )
    shared_shingles = Step(shingle_stats.filter("open").drop("open"), "shared-shingles")
    window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "bucket")
    ranked = shingles.join(shared_shingles.lookup, "bucket").withColumn(
        "rank", F.row_number().over(window).cast("long")
    )
    rare_shingles = ranked.filter(
        rule.holds(F.col("rank"), F.col("n_shingles"), F.greatest("smallest", "rank"))
    )
    members = Step(
        rare_shingles.select("bucket", "doc_id", "n_shingles", "component"),
        "rare-shingles",
    )
    result = _filter_unresolved_buckets(members.rows)
    clear(shingle_sets, shared_shingles, members)
    return result


def _plan_bucket_splits(members: DataFrame) -> DataFrame:
    """Return each bucket's largest (``main``) component and the part counts for it and for the other members."""
    row_cost = F.greatest("n_shingles", F.lit(SHINGLES_PER_PART // PART_DOCUMENTS))
    component_costs = members.groupBy("bucket", "component").agg(
        F.sum(row_cost).alias("load")
    )
    return component_costs.groupBy("bucket").agg(
        F.max_by("component", F.struct("load", "component")).alias("main"),
        F.ceil(F.max("load") / SHINGLES_PER_PART).alias("main_parts"),
        F.ceil((F.sum("load") - F.max("load")) / SHINGLES_PER_PART).alias(
            "other_parts"
        ),
    )


def _assign_tiles() -> Column:
    """Explode each member into its tiles (pairs of parts), skipping pairs within the main component."""
    doc_hash = F.xxhash64("doc_id")
    in_main = F.col("component") == F.col("main")
    main_parts = F.col("main_parts")
    other_parts = F.col("other_parts")
    doc_part = F.when(in_main, other_parts + F.pmod(doc_hash, main_parts)).otherwise(
        F.pmod(doc_hash, other_parts)
    )
    paired_parts = F.array_remove(
        F.sequence(
            F.lit(0), other_parts + F.when(in_main, 0).otherwise(main_parts) - 1
        ),
        doc_part,
    )
    return F.explode(
        F.transform(
            paired_parts,
            lambda part: F.array(F.least(doc_part, part), F.greatest(doc_part, part)),
        )
    )
