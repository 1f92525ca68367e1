"""Cluster near-duplicate documents using MinHash LSH with sequential Bayesian verification.

1. Documents with identical shingle sets are deduplicated to one canonical document.
2. Documents whose signatures match on a band share a bucket and become candidates.
3. Each bucket picks its most connected member as pivot. Buckets with the same pivot form a
   neighbourhood, so a cluster of near duplicates is processed once rather than once per band.
4. Neighbourhoods are split into tiles that each include the pivot. Within a tile, candidates are
   pruned by signature, then verified on their full shingle sets (see :mod:`logtally.llm.tiles`).
5. In a multi-tile neighbourhood, any missing link must involve an outsider: a member outside the
   pivot's component. An exact bound prunes members with too many shingles exclusive to their own
   component, and the remaining outsiders are compared with all other members, block by block.

Buckets are never capped or expanded into pairs. Exact duplicates, near duplicates and shared
passages take linear work. Only step 5 can be quadratic, for huge groups just below the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.batches import text_column, with_computed_columns
from logtally.llm.minhash import SIGNATURE_TYPE, SKETCH_SCHEMA, MinHash
from logtally.llm.tiles import count_exclusive_shingles, link_within_tiles
from logtally.scale.components import connected_components
from logtally.scale.joins import LookupTable
from logtally.sources.scratch import materialize, materialize_with_metrics

DEFAULT_MINHASH = MinHash()

# Shingle budget per document in a tile. Longer documents reduce the number that fit.
_SHINGLES_PER_PLACE = 1_000


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH, tile_documents: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each text becomes a set of word shingles, with ASCII letters lowercased; a text shorter than
    the shingle size yields one shingle. Documents are linked if the Jaccard similarity of their
    sets is at least the threshold. ``component_id`` is the smallest id in the connected component,
    and the document with that id is ``kept``. ``tile_documents`` affects only the execution plan.

    Null texts and texts without words have no shingles or links. Rows sharing an integer ``doc_id``
    are treated as one document with the links of all their texts. Rows with a null id are not
    compared; they get a null component and are kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_column().alias("text"))
    texts = texts.withColumn("version", F.xxhash64("doc_id", "text"))
    sketches = with_computed_columns(
        texts, F.col("text"), minhash.sketch, SKETCH_SCHEMA, 1 << 20
    )
    sketches = materialize(sketches.drop("text"))

    valid_sketches = sketches.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    if (
        not valid_sketches.groupBy("version")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        # Deduplicate rows with the same id and text to avoid fan-out in the joins below.
        texts = texts.distinct()
        valid_sketches = valid_sketches.distinct()
    valid_sketches = _with_canonical_ids(valid_sketches)
    duplicate_edges = valid_sketches.filter(
        F.col("doc_id") != F.col("original")
    ).select("doc_id", "original")
    canonical = valid_sketches.filter(F.col("doc_id") == F.col("original"))

    members = _assign_tiles(
        _candidate_neighbourhoods(canonical, minhash), canonical, tile_documents
    )
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    tiles = F.when(F.col("doc_id") == F.col("pivot"), all_tiles).otherwise(
        F.array("tile")
    )
    tiled = members.withColumn("tile", F.explode(tiles)).withColumn(
        "label", F.col("doc_id")
    )
    components = connected_components(
        link_within_tiles(tiled, texts, minhash).union(duplicate_edges)
    )

    multi_tile_members = members.filter(F.col("tiles") > 1)
    unresolved = _unresolved_members(multi_tile_members, components, texts, minhash)
    if not unresolved.isEmpty():
        tiled = _outsiders_against_all(unresolved, tile_documents)
        components = connected_components(
            link_within_tiles(tiled, texts, minhash).union(components)
        )

    component = F.coalesce("component", "doc_id")
    return sketches.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns.

    Rows sharing a kept id are deduplicated to the one whose text sorts first. Null ids are kept.
    """
    keep_flags = find_near_duplicates(docs, minhash).dropna(subset="doc_id")
    keep_flags = keep_flags.groupBy("doc_id", "kept").count()
    affected_ids = LookupTable(
        keep_flags.filter(~F.col("kept") | (F.col("count") > 1)), ["doc_id"]
    )
    unaffected_docs = affected_ids.join(docs, "anti")
    duplicate_ids = affected_ids.table.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicate_rows = (
        LookupTable(duplicate_ids, ["doc_id"])
        .join(docs, "semi")
        .select(F.struct("*").alias("row"))
    )
    first_row = F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
    return unaffected_docs.union(
        duplicate_rows.groupBy("row.doc_id").agg(first_row).select("row.*")
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with the same shingle set."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = LookupTable(
        groups.filter(F.col("copies") > 1).drop("copies"), ["fingerprint"]
    )
    return duplicates.join(sketches).withColumn(
        "original", F.coalesce("original", "doc_id")
    )


def _candidate_neighbourhoods(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (``pivot``, ``doc_id``) pairs. Documents that match on a band share a pivot."""
    band_bytes = minhash.band_hashes * SIGNATURE_TYPE.itemsize
    bands = F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1))).alias("band")
    hashes = F.substring("signature", F.col("band") * band_bytes + 1, F.lit(band_bytes))
    entries = sketches.select("doc_id", "signature", bands)
    entries = entries.select("doc_id", F.xxhash64("band", hashes).alias("bucket"))

    shared_buckets = LookupTable(
        entries.groupBy("bucket").count().filter(F.col("count") > 1), ["bucket"]
    )
    candidates = shared_buckets.join(entries, "inner").groupBy("doc_id")
    candidates = materialize(
        candidates.agg(
            F.sum("count").alias("contacts"), F.collect_set("bucket").alias("buckets")
        )
    )
    entries = candidates.select(
        "doc_id", "contacts", F.explode("buckets").alias("bucket")
    )
    most_connected = F.min(F.struct(-F.col("contacts"), "doc_id"))["doc_id"]
    pivots = LookupTable(
        entries.groupBy("bucket").agg(most_connected.alias("pivot")), ["bucket"]
    )
    return pivots.join(entries, "inner").select("pivot", "doc_id").distinct()


def _assign_tiles(
    neighbourhoods: DataFrame, sketches: DataFrame, size: int
) -> DataFrame:
    """Add each member's sketch, its ``tile``, and the number of ``tiles`` in its neighbourhood."""
    sketches = sketches.select("doc_id", "version", "n_shingles", "signature")
    members = materialize(
        LookupTable(neighbourhoods, ["doc_id"]).join(sketches, "inner")
    )
    tile_counts = members.groupBy("pivot").agg(
        _blocks_needed(F.lit(True), size).alias("tiles")
    )
    multi_tile_pivots = LookupTable(tile_counts.filter(F.col("tiles") > 1), ["pivot"])
    members = multi_tile_pivots.join(members).fillna({"tiles": 1})
    return members.withColumn("tile", F.pmod("version", "tiles"))


def _unresolved_members(
    multi_tile_members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return members that could still link across components, or no rows if none is an outsider."""
    labelled = multi_tile_members.join(
        components, F.col("doc_id") == F.col("node"), "left"
    )
    labelled = labelled.select(
        *multi_tile_members.columns, F.coalesce("component", "doc_id").alias("label")
    )
    pivot_stats = labelled.groupBy("pivot").agg(
        F.max(F.when(F.col("doc_id") == F.col("pivot"), F.col("label"))).alias(
            "pivot_label"
        ),
        F.min("n_shingles").alias("smallest_set"),
        (F.min("label") < F.max("label")).alias("divided"),
    )
    unresolved_pivots = LookupTable(
        pivot_stats.filter("divided"), ["pivot"], neighbourhoods=F.count("*")
    )
    if not unresolved_pivots.measured["neighbourhoods"]:
        return multi_tile_members.limit(0)
    members = unresolved_pivots.join(labelled, "inner")
    members = materialize(
        members.withColumn("outsider", F.col("label") != F.col("pivot_label"))
    )

    # Jaccard upper bound: the best match has every non-exclusive shingle and the smallest set size.
    exclusive_counts = count_exclusive_shingles(members, texts, minhash)
    n_exclusive = F.coalesce("private", F.lit(0))
    min_union = F.greatest("n_shingles", F.col("smallest_set") + n_exclusive)
    may_link = minhash.reaches_threshold(F.col("n_shingles") - n_exclusive, min_union)
    candidates = members.join(exclusive_counts, ["pivot", "version"], "left").filter(
        may_link
    )
    candidates, metrics = materialize_with_metrics(
        candidates, outsiders=F.count_if("outsider")
    )
    return candidates if metrics["outsiders"] else candidates.limit(0)


def _outsiders_against_all(members: DataFrame, size: int) -> DataFrame:
    """Split members into blocks, outsiders first, with one tile per block pair with outsiders."""
    is_outsider = F.col("outsider")
    block_counts = members.groupBy("pivot").agg(
        _blocks_needed(is_outsider, size).alias("outer"),
        _blocks_needed(~is_outsider, size).alias("inner"),
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    row_hash = F.col("version")
    block = F.when(is_outsider, F.pmod(row_hash, n_outer)).otherwise(
        n_outer + F.pmod(row_hash, n_inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outsider, n_outer + n_inner).otherwise(n_outer) - 1
    )
    return (
        LookupTable(block_counts.filter(n_outer > 0), ["pivot"])
        .join(members, "inner")
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("partner"))
        .filter(F.col("block") != F.col("partner"))
        .withColumn(
            "tile",
            F.greatest("block", "partner") * n_outer + F.least("block", "partner"),
        )
    )


def _blocks_needed(condition: Column, size: int) -> Column:
    shingle_cost = F.greatest("n_shingles", F.lit(_SHINGLES_PER_PLACE))
    return F.ceil(
        F.sum(F.when(condition, shingle_cost).otherwise(0))
        / (size * _SHINGLES_PER_PLACE)
    )
