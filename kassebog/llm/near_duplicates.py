"""Cluster near-duplicate documents with b-bit MinHash, verified against full shingle sets.

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that
   representative is processed further.
2. Each LSH band bucket is merged into the neighbourhood of its hub, its smallest document id. This
   reduces a cluster's many buckets to a few neighbourhoods without materialising candidate pairs.
3. Neighbourhoods that are oversized due to a common passage are pruned by an exact prefix filter.
4. Neighbourhoods are compared in tiles of bounded size: by signature, then by full shingle set.
5. Connected components are computed over the verified edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassebog.llm.components import connected_components
from kassebog.llm.minhash import EDGE_SCHEMA, MinHash
from kassebog.llm.staging import broadcast_if_small, stage, stage_small_table
from kassebog.llm.words import select_texts

# Document count above which a neighbourhood is oversized or a shingle is frequent.
CROWD_DOCS = 64
# Approximate maximum number of documents and shingles per block. A tile holds up to two blocks.
BLOCK_DOCS = 512
BLOCK_SHINGLES = 1 << 19


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    ``component_id`` is the smallest id in the connected component of similar texts, and that
    document is kept. Null and blank texts have no shingles and never match; long texts are not
    truncated. Rows that share an id are one document, matched through any of its texts. A row with
    a null id never matches, has a null component and is kept. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    texts = select_texts(docs)
    sketches = stage(minhash.sketches(texts), "sketches")
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representatives = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")
    )
    representatives = stage(representatives, "distinct-sets")
    exact_match_edges = valid_sketches.join(representatives, "digest").select(
        "doc_id", "first_id"
    )

    members = stage_small_table(
        _build_band_neighbourhoods(representatives), "neighbourhoods"
    )
    candidates = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    profiles = minhash.profiles(candidates.distinct()).withColumns(
        {
            "n_shingles": F.size("shingles"),
            "profile_no": F.monotonically_increasing_id(),
        }
    )
    profiles = stage(profiles, "profiles")
    members = _with_blocks(
        _apply_prefix_filter(members, profiles, minhash.percent), profiles
    )

    edges = _find_verified_edges(
        _tiles_within_blocks(members), profiles, minhash
    ).union(exact_match_edges)
    roots = connected_components(
        stage_small_table(edges.filter("one <> other"), "links")
    )
    groups = _relabel_components(
        sketches.withColumn("component", F.col("doc_id")), roots
    )
    multi_block = members.filter(F.col("n_blocks") > 1)
    if not multi_block.isEmpty():
        multi_block = stage_small_table(
            _relabel_components(multi_block, roots), "large-neighbourhoods"
        )
        edges = _find_verified_edges(
            _tiles_across_blocks(multi_block),
            _get_member_profiles(multi_block, profiles),
            minhash,
        )
        groups = _relabel_components(
            groups, connected_components(stage_small_table(edges, "links"))
        )
    return groups.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, preserving all columns.

    Rows that share a kept id are deduplicated to the one whose text sorts last.
    """
    id_counts = (
        near_duplicate_groups(docs, minhash)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = stage_small_table(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)), "duplicates"
    )
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    retained = rows.join(broadcast_if_small(duplicates), "doc_id", "left_anti").select(
        "row"
    )
    repeated_ids = duplicates.filter("kept")
    if not repeated_ids.isEmpty():
        deduplicated = (
            rows.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.max_by("row", F.struct("text")).alias("row"))
        )
        retained = retained.union(deduplicated.select("row"))
    return retained.select("row.*")


def _build_band_neighbourhoods(representatives: DataFrame) -> DataFrame:
    """Return ``hub`` and ``doc_id`` pairs such that documents with a matching band share a hub."""
    doc_bands = representatives.select(
        F.col("first_id").alias("doc_id"), F.explode("bands").alias("band")
    )
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("size")
    )
    shared_buckets = stage_small_table(
        buckets.filter(F.col("size") > 1).drop("size"), "buckets"
    )
    return doc_bands.join(shared_buckets, "band").select("hub", "doc_id").distinct()


def _apply_prefix_filter(
    members: DataFrame, profiles: DataFrame, threshold_percent: int
) -> DataFrame:
    """Prune oversized neighbourhoods without losing any similar pair.

    With shingles sorted by ascending document frequency, two similar sets must share a shingle in
    their prefixes (Chaudhuri, Ganti and Kaushik, 2006). If that shingle is rare, both documents
    are assigned to its hub. Only documents with a frequent shingle in their prefix remain in their
    oversized neighbourhoods.
    """
    is_oversized = F.col("count") > CROWD_DOCS
    with_counts = members.join(
        stage_small_table(members.groupBy("hub").count(), "hubs"), "hub"
    )
    with_counts = stage_small_table(with_counts, "neighbourhoods")
    small, oversized = (
        with_counts.filter(condition).drop("count")
        for condition in (~is_oversized, is_oversized)
    )
    if oversized.isEmpty():
        return small
    docs = _get_member_profiles(oversized, profiles)
    shingles = docs.select(
        "doc_id", "profile_no", F.explode("shingles").alias("shingle")
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("n_docs"),
        F.min("doc_id").alias("hub"),
        F.min("profile_no").alias("owner"),
    )
    rare_shingles = stage_small_table(
        doc_frequencies.filter(F.col("n_docs") <= CROWD_DOCS), "rare-shingles"
    )
    singleton_counts = (
        rare_shingles.filter("n_docs = 1")
        .groupBy(F.col("owner").alias("profile_no"))
        .count()
    )
    shared_hubs = (
        shingles.join(rare_shingles.filter("n_docs > 1"), "shingle")
        .groupBy("profile_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("n_docs", "shingle", "hub"))
            ).hub.alias("hubs")
        )
    )
    # Singleton shingles sort first, then rare ones with their hubs, then a null for frequent ones.
    remaining_prefix = F.expr(
        f"n_shingles * {100 - threshold_percent}L div 100 + 1"
    ) - F.zeroifnull("count")
    sorted_hubs = F.array_append(
        F.coalesce("hubs", F.array()), F.lit(None).cast("bigint")
    )
    prefix_hubs = F.array_distinct(
        F.slice(sorted_hubs, 1, F.greatest(remaining_prefix, F.lit(0)).cast("int"))
    )
    assignments = (
        docs.join(singleton_counts, "profile_no", "left")
        .join(shared_hubs, "profile_no", "left")
        .select(F.explode(prefix_hubs).alias("hub"), "doc_id")
    )
    assignments = stage_small_table(assignments, "routes")
    retained = oversized.join(
        assignments.filter(F.col("hub").isNull()), "doc_id", "left_semi"
    )
    return small.unionByName(retained).unionByName(assignments.dropna()).distinct()


def _get_member_profiles(members: DataFrame, profiles: DataFrame) -> DataFrame:
    return profiles.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )


def _n_blocks(n_docs: Column, n_shingles: Column) -> Column:
    return F.ceil(F.greatest(n_docs / BLOCK_DOCS, n_shingles / BLOCK_SHINGLES))


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("hub", "doc_id"), n_blocks)


def _with_blocks(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each neighbourhood's ``n_blocks`` and smallest id, ``anchor``, to its members."""
    member_sizes = stage_small_table(
        members.join(profiles.select("doc_id", "n_shingles"), "doc_id"), "members"
    )
    hub_stats = member_sizes.groupBy("hub").agg(
        _n_blocks(F.count("*"), F.sum("n_shingles")).alias("n_blocks"),
        F.min("doc_id").alias("anchor"),
    )
    return member_sizes.join(stage_small_table(hub_stats, "hubs"), "hub").withColumn(
        "component", F.col("doc_id")
    )


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the anchor to connect a large cluster in one pass."""
    blocks = F.when(
        F.col("doc_id") == F.col("anchor"), F.sequence(F.lit(0), F.col("n_blocks") - 1)
    ).otherwise(F.array(_assign_block(F.col("n_blocks"))))
    return members.withColumn("block", F.explode(blocks)).withColumn(
        "partner", F.col("block")
    )


def _tiles_across_blocks(members: DataFrame) -> DataFrame:
    """Build tiles for all pairs in a neighbourhood, except those within its largest component."""
    component_stats = F.struct(
        F.count("*").alias("docs"), F.sum("n_shingles").alias("size"), "component"
    )
    hub_stats = (
        members.groupBy("hub", "component")
        .agg(component_stats.alias("part"))
        .groupBy("hub")
        .agg(
            F.max("part").alias("main"),
            F.sum("part.docs").alias("docs"),
            F.sum("part.size").alias("size"),
        )
        .filter("docs > main.docs")
    )
    n_other_blocks = _n_blocks(F.expr("docs - main.docs"), F.expr("size - main.size"))
    n_main_blocks = _n_blocks(F.col("main.docs"), F.col("main.size"))
    is_main = F.col("component") == F.col("main.component")
    block = F.when(is_main, n_other_blocks + _assign_block(n_main_blocks)).otherwise(
        _assign_block(n_other_blocks)
    )
    n_partners = F.when(is_main, n_other_blocks).otherwise(
        n_other_blocks + n_main_blocks
    )
    return (
        members.join(stage_small_table(hub_stats, "hubs"), "hub")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
    )


def _find_verified_edges(
    tiles: DataFrame, profiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between components that share a tile."""
    tile_key = [
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    ]
    return (
        tiles.join(profiles.select("doc_id", "signature", "shingles"), "doc_id")
        .select("hub", *tile_key, "block", "component", "signature", "shingles")
        .groupBy("hub", "low", "high")
        .applyInArrow(lambda tile: minhash.link(tile), EDGE_SCHEMA)
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("component", "root"), "component", "left")
    return joined.withColumn("component", F.coalesce("root", "component")).drop("root")
