"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

The join is implemented in ``metric_join``. Unrelated documents are all at a distance of about 1
from each other and from any pivot, so pivots alone cannot separate them. Two filters with no false
negatives therefore run first. One excludes documents with too many unique shingles. The other, a
prefix filter, builds the initial regions from the rarest shingles of the remaining documents.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.errors import InvalidArgumentError
from staylens.llm.arrays import rebatch_by_size, duplicate_mask, run_start_mask
from staylens.llm.exchange import PACKET_SCHEMA, Exchange
from staylens.llm.metric_join import REGION_ELEMENTS, join_regions
from staylens.llm.running import (
    ROW_KEY_TYPE,
    sort_partitions_deterministically,
    map_batches,
    row_key,
    materialize,
    settled,
    select_id_and_text,
    join_document_results,
)
from staylens.llm.shingles import compute_shingle_hashes
from staylens.operators.components import connected_components
from staylens.operators.joins import lookup_join
from staylens.plans.sizing import repartition_if_small

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TEXT_SIZE_PER_BUCKET = 8 << 20


def find_near_duplicate_groups(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    region_elements: int = REGION_ELEMENTS,
    text_per_bucket: int = TEXT_SIZE_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    Two rows match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent``. ``component_id`` is the lowest id in the connected component. Shingles are compared
    by 64-bit hashes. The last two arguments limit memory use and never change the result.

    Null, empty or blank text has no shingles and no matches. Long texts are not truncated. Rows are
    treated independently, so duplicate rows match but rows that only share an id need not. Rows
    with null ids match normally, but ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input returns no rows.
    """
    groups = _groups(documents, percent, width, region_elements, text_per_bucket)
    return groups.selectExpr(
        "key.id AS doc_id", "n_shingles", "first.id AS component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    Ties are broken by a hash of the text, then by the other columns. Rows with the same id and text
    are deduplicated even if they have no words.
    """
    groups = _groups(documents, percent, width, REGION_ELEMENTS, TEXT_SIZE_PER_BUCKET)
    duplicates = groups.where("key <> first").select("key").distinct()
    duplicates = duplicates.withColumn("is_surplus", F.lit(True))
    row_number = F.expr("row_number() OVER (PARTITION BY key ORDER BY rest)")
    unique_rows = (
        documents.select(row_key().alias("key"), F.struct("*").alias("document"))
        .withColumn("rest", F.col("document").dropFields("text").cast("string"))
        .withColumn("place", row_number)
        .where("place = 1")
    )
    # An anti join would be pushed below the window, which prunes duplicate rows before the shuffle.
    return (
        join_document_results(unique_rows, duplicates, "key")
        .where("is_surplus IS NULL")
        .select("document.*")
    )


@settled
def similar_pairs(
    documents: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each similar pair once, as ``doc_id``, ``other_id`` and ``similarity``.

    Rows with identical shingle sets are represented by their lowest id, which is paired with each
    of the others at a similarity of 1. All similar pairs of representatives are returned, so prefer
    ``find_near_duplicate_groups`` for large clusters of near duplicates. Edge cases are handled the
    same way as in that function.
    """
    profiles, sets = _find_candidate_sets(
        documents, percent, width, TEXT_SIZE_PER_BUCKET
    )
    rows = (
        profiles.where("digest IS NOT NULL")
        .selectExpr("digest", "key.id AS id")
        .distinct()
    )
    representatives = (
        rows.groupBy("digest").agg(F.expr("min(id) AS doc_id")).join(sets, "digest")
    )
    representatives = materialize(representatives.drop("elements"), "representatives")
    pairs = join_regions(
        sets, _build_initial_regions(sets, percent), percent, spanning=False
    )
    pairs = pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
    ).distinct()
    pairs = materialize(pairs, "pairs")
    for side in "ab":
        pairs = lookup_join(
            pairs,
            representatives.selectExpr(f"node AS {side}", f"doc_id AS {side}_id"),
            [side],
        )
    duplicates = lookup_join(rows, representatives, ["digest"]).where(
        "NOT id <=> doc_id"
    )
    other_id_sql = "if(least(a_id, b_id) = a_id, b_id, a_id) AS other_id"
    representative_pairs = pairs.selectExpr(
        "least(a_id, b_id) AS doc_id", other_id_sql, "similarity"
    )
    return representative_pairs.union(duplicates.selectExpr("doc_id", "id", "1D"))


@settled
def _groups(
    documents: DataFrame,
    percent: int,
    width: int,
    region_elements: int,
    text_per_bucket: int,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``component_size`` and group's ``first`` key."""
    profiles, sets = _find_candidate_sets(documents, percent, width, text_per_bucket)
    regions = _build_initial_regions(sets, percent)
    edges = join_regions(
        sets, regions, percent, spanning=True, region_elements=region_elements
    )
    components = connected_components(edges.select("a", "b"))
    components = sets.drop("elements").join(components, "node", "left")
    labels = materialize(
        components.selectExpr("digest", "coalesce(component, node) class"), "classes"
    )

    candidates = profiles.where("digest IS NOT NULL").drop("elements")
    candidates = materialize(
        lookup_join(candidates, labels, ["digest"]).drop("digest"), "suspects"
    )
    representatives = candidates.groupBy("class").agg(
        F.expr("min(struct(key.id IS NULL, key)).key AS first"),
        F.expr("count(*) component_size"),
    )
    singletons = profiles.where("digest IS NULL").selectExpr(
        "key", "n_shingles", "key AS first", "1L AS component_size"
    )
    return (
        lookup_join(candidates, representatives, ["class"])
        .drop("class")
        .unionByName(singletons)
    )


def _find_candidate_sets(
    documents: DataFrame, percent: int, width: int, text_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return row profiles and distinct candidate shingle sets, with ``digest`` as the join key."""
    if not 0 < percent <= 100 or width < 1:
        raise InvalidArgumentError(
            "the percentage must be 1 to 100, and the width at least 1"
        )
    rows = select_id_and_text(documents).select(
        row_key().alias("key"), F.expr("coalesce(doc_id, 0) AS owner"), "text"
    )
    shared_counts = materialize(
        _estimate_shared_shingles(rows, width, text_per_bucket), "shared-shingles"
    )
    profiles = materialize(
        map_batches(
            join_document_results(rows, shared_counts, "owner"),
            _profile,
            f"key {ROW_KEY_TYPE}, n_shingles bigint, digest binary, elements array<bigint>",
            percent=percent,
            width=width,
        ),
        "profiles",
    )
    sets = materialize(
        profiles.where("elements IS NOT NULL")
        .dropDuplicates(["digest"])
        .selectExpr("digest", "monotonically_increasing_id() AS node", "elements"),
        "sets",
    )
    return profiles, sets


def _estimate_shared_shingles(
    df: DataFrame, width: int, text_per_bucket: int
) -> DataFrame:
    """Compute an upper bound on the number of shingles each ``owner`` shares with other rows.

    Fingerprint collisions and duplicate ids can only increase the count, so no match is lost.
    """
    text_bytes = df.selectExpr("sum(octet_length(text))").first()[0] or 1
    n_buckets = math.ceil(text_bytes / text_per_bucket)
    out = Exchange(n_buckets, (np.uint32, np.int64, np.uint32, bool))
    back = Exchange(n_buckets, (np.int64, np.int64))
    texts = sort_partitions_deterministically(
        repartition_if_small(df.select("owner", "text"))
    )
    shingles = map_batches(
        texts, _post_shingles, PACKET_SCHEMA, exchange=out, width=width
    )
    counts = map_batches(
        out.deliver(shingles), _count_shared, PACKET_SCHEMA, out=out, back=back
    )
    return map_batches(
        back.deliver(counts), _add_up, "owner bigint, shared bigint", back=back
    )


def _post_shingles(
    batches: Iterator[pa.RecordBatch], exchange: Exchange, width: int
) -> Iterator[dict]:
    """Emit records of fingerprint, owner, weight, and whether the weight is a pre-aggregated count.

    Each shingle is emitted once per block to avoid hot keys. A shingle repeated within the block is
    counted for its owners locally and emitted with zero weight, so other blocks can still match it.
    """
    for block in rebatch_by_size(batches, "text"):
        sets = compute_shingle_hashes(block["text"], width)
        owners = block["owner"].to_numpy()
        hashes = np.concatenate(sets)
        row_indices = np.repeat(
            np.arange(len(sets)), [len(shingles) for shingles in sets]
        )
        order = np.argsort(hashes)
        run_starts = run_start_mask(hashes[order])
        is_emitted = np.empty_like(run_starts)
        is_duplicate = np.empty_like(run_starts)
        is_emitted[order], is_duplicate[order] = run_starts, duplicate_mask(run_starts)
        shared_rows, shared_counts = np.unique(
            row_indices[is_duplicate], return_counts=True
        )

        random_keys = np.random.default_rng(hashes[:1]).bit_generator.random_raw(
            len(shared_rows)
        )
        hashes = np.append(hashes[is_emitted], random_keys)
        yield exchange.parcels(
            hashes >> np.uint64(32),
            hashes.astype(np.uint32),
            owners[np.append(row_indices[is_emitted], shared_rows)],
            np.append(~is_duplicate[is_emitted], shared_counts).astype(np.uint32),
            np.arange(len(hashes)) >= np.count_nonzero(is_emitted),
        )


def _count_shared(
    batches: Iterator[pa.RecordBatch], out: Exchange, back: Exchange
) -> Iterator[dict]:
    for fingerprints, owners, weights, is_shared in out.opened(batches):
        order = np.argsort(fingerprints)
        is_shared[order[duplicate_mask(run_start_mask(fingerprints[order]))]] = True
        owners, shared_counts = _sum_by_owner(owners[is_shared], weights[is_shared])
        yield back.parcels(hash_array(owners), owners, shared_counts)


def _add_up(batches: Iterator[pa.RecordBatch], back: Exchange) -> Iterator[dict]:
    for owners, shared_counts in back.opened(batches):
        yield dict(zip(("owner", "shared"), _sum_by_owner(owners, shared_counts)))


def _sum_by_owner(
    owners: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_owners, owner_indices = np.unique(owners, return_inverse=True)
    return unique_owners, np.bincount(owner_indices, counts).astype(np.int64)


def _profile(
    batches: Iterator[pa.RecordBatch], percent: int, width: int
) -> Iterator[dict]:
    """Profile each row. Only candidates get a ``digest``, and its ``elements`` once per block."""
    for block in rebatch_by_size(batches, "text"):
        sets = compute_shingle_hashes(block["text"], width)
        digests = [
            (
                xxhash.xxh3_128_digest(hashes)
                if 100 * n_shared >= percent * len(hashes) > 0
                else None
            )
            for hashes, n_shared in zip(sets, block["shared"].fill_null(0).to_pylist())
        ]
        last_row_by_digest = {
            digest: row for row, digest in enumerate(digests) if digest
        }
        yield {
            "key": block["key"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": digests,
            "elements": [
                (
                    sets[row].view(np.int64)
                    if last_row_by_digest.get(digest) == row
                    else None
                )
                for row, digest in enumerate(digests)
            ],
        }


def _build_initial_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Build regions by prefix filtering, so that any two similar sets share at least one.

    Shingles are ordered by increasing frequency. At least ``percent`` of a set lies at or after the
    first shingle it shares with a similar set, so only its prefix needs to be checked. A shingle's
    region id is the lowest node containing it, which groups near duplicates into a few regions
    rather than one per shingle.
    """
    postings = sets.selectExpr(
        "node", "size(elements) AS size", "explode(elements) AS shingle"
    )
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(F.expr("count(*) AS holders"), F.expr("min(node) AS region"))
        .where("holders > 1"),
        "holders",
    )
    suffix_size = (
        "sum(count) OVER (PARTITION BY node ORDER BY holders DESC, region DESC)"
    )
    # Both sides come directly from a shuffle, so AQE can split partitions skewed by a hot shingle.
    return materialize(
        postings.join(shared_shingles, "shingle")
        .groupBy("node", "size", "holders", "region")
        .count()
        .withColumn("from_here_on", F.expr(suffix_size))
        .where(f"100 * from_here_on >= {percent}L * size")
        .select("region", "node", "size")
        .distinct(),
        "regions",
    )
