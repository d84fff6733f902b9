"""Exact n-gram Jaccard self-join that uses parity sketches to group near-duplicate texts.

1. *Prefilter.* A sketch with more than ``slack`` keys unique to its text cannot match any other
   text. One aggregation over a prefix of the keys prunes most texts; the remaining candidates are
   called ``suspects``.
2. *Bucket.* Each candidate's sketch is assigned to the buckets of its ``slack + 1`` rarest keys. By
   the pigeonhole principle, similar texts share a bucket.
3. *Refine.* Boilerplate and large groups skew some buckets with texts that overlap but fall below
   the threshold. Their members are re-bucketed by individual shingles, the finest possible
   segments. If a shingle is the rarest that two texts share, they share none of the rarer ones,
   which gives an upper bound on the size of the other text: the member's ``reach``.
4. *Link.* Bucket members are compared with a few pivots within that size bound, first by Hamming
   distance and then exactly. The pivots are then removed, along with fully connected buckets. This
   repeats with more pivots until no buckets remain. Connected texts are never compared, so a
   million near-duplicates cost a few million comparisons without losing any connectivity.

Hot keys are partially aggregated before the shuffle. In joins, the side with one row per key is
materialized, which lets adaptive query execution split skewed partitions on the other side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions import named_columns
from hoopline.llm.arrays import to_list_array, lengths_to_offsets, iter_slices
from hoopline.llm.components import leaders_of
from hoopline.llm.frames import Materializer, map_batches, stored_steps, sanitized_text
from hoopline.llm.parity_sketch import ParitySketcher
from hoopline.storage import checkpoint

# Buckets with more candidates than this are re-bucketed by individual shingles.
_LARGE_BUCKET_THRESHOLD = 32
# The first pass uses one pivot per bucket; later passes use enough to generate this many pairs.
# For buckets too large for that budget, the pivot count quadruples with each pass.
_PAIRS_PER_BUCKET = 1 << 22
_PIVOT_GROWTH = 4
_MAX_PIVOTS = 4096

_PREFIX_KEYS_SCHEMA = "text_id long, sketch long, keys array<long>"
_SHINGLE_SETS_SCHEMA = (
    "doc_id long, text_id long, size long, own_band long, shingles array<long>, "
    "sketches array<struct<band long, slack long, bits array<long>, keys array<long>>>"
)


def find_near_duplicate_groups(
    docs: DataFrame, sketcher: ParitySketcher = ParitySketcher()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``group_size`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least ``sketcher.percent`` percent.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``group_size`` is
    the component's row count. Texts and shingles are compared by 64-bit hashes.

    Null or blank texts have no shingles and no links. Rows with duplicate ids are treated as
    separate documents. Rows with a null id are matched normally, but ``component_id`` is null only
    if every id in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    texts = texts.withColumn("text_id", F.xxhash64("text"))
    with stored_steps(docs.sparkSession) as materialize:
        with_key_counts = texts.join(
            materialize(_count_unique_keys(texts, sketcher)), "text_id", "left"
        )
        shingle_sets = materialize(
            map_batches(
                with_key_counts,
                partial(_compute_shingle_sets, sketcher),
                _SHINGLE_SETS_SCHEMA,
            )
        )
        prefiltered = shingle_sets.filter("size(sketches) > 0").drop("doc_id")
        candidates = materialize(prefiltered.dropDuplicates(["text_id"]))
        members = _build_bucket_members(candidates, sketcher.percent, materialize)
        merges = _merge_components(members, candidates, sketcher.percent, materialize)
        rows = shingle_sets.selectExpr(
            "doc_id", "size AS n_shingles", "text_id AS component"
        )
        return checkpoint(
            _assign_group_ids(
                materialize(reduce(_apply_component_merges, merges, rows)), materialize
            )
        )


def drop_near_duplicates(
    docs: DataFrame, sketcher: ParitySketcher = ParitySketcher()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each near-duplicate group and all columns.

    Rows are filtered by id only. Rows with a null id are kept, and all rows sharing an id are kept
    if that id is the smallest in any of their groups.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, sketcher)
        .groupBy("doc_id")
        .agg(*named_columns(leads="bool_or(doc_id = component_id)"))
        .filter("NOT leads")
    )
    return docs.join(
        checkpoint(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])


def _to_long_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate(
        [np.empty(0, np.int64), *(array.view(np.int64) for array in arrays)]
    )
    return to_list_array(flat, lengths_to_offsets([len(array) for array in arrays]))


def _compute_prefix_keys(
    sketcher: ParitySketcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            row_indices, sketch_indices, keys = [], [], []
            for row_index, shingles in enumerate(
                sketcher.shingle_sets(batch["text"][row_slice]), row_slice.start
            ):
                for sketch_index, band in enumerate(sketcher.bands(len(shingles))):
                    row_indices.append(row_index)
                    sketch_indices.append(sketch_index)
                    keys.append(sketcher.leading_keys(shingles, band))
            if row_indices:
                columns = [
                    batch["text_id"].take(row_indices),
                    sketch_indices,
                    _to_long_list_array(keys),
                ]
                yield pa.record_batch(columns, ["text_id", "sketch", "keys"])


def _count_unique_keys(texts: DataFrame, sketcher: ParitySketcher) -> DataFrame:
    """For each text and sketch, count the prefix keys that occur in no other text."""
    count_exprs = ", ".join(
        f"count_if(sketch = {sketch_index})"
        for sketch_index in range(sketcher.most_bands)
    )
    return (
        map_batches(
            texts.drop("doc_id"),
            partial(_compute_prefix_keys, sketcher),
            _PREFIX_KEYS_SCHEMA,
        )
        .selectExpr("explode(keys) AS key", "text_id", "sketch")
        .groupBy("key")
        .agg(
            *named_columns(
                text_id="min(text_id)", last="max(text_id)", sketch="min(sketch)"
            )
        )
        .filter("text_id = last")
        .groupBy("text_id")
        .agg(*named_columns(lone=f"array({count_exprs})"))
    )


def _compute_shingle_sets(
    sketcher: ParitySketcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingle count, plus its shingles and sketches if it passes the prefilter."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            rows = batch[row_slice]
            sizes, candidate_shingles, sketch_counts, bands, slacks, bits, keys = (
                [],
                [],
                [],
                [],
                [],
                [],
                [],
            )
            shingle_sets = sketcher.shingle_sets(rows["text"])
            for shingles, unique_key_counts in zip(
                shingle_sets, rows["lone"].to_pylist()
            ):
                size = len(shingles)
                slack_by_band = {
                    band: sketcher.slack(size, band) for band in sketcher.bands(size)
                }
                unique_key_counts = dict(zip(slack_by_band, unique_key_counts or ()))
                candidate_bands = [
                    band
                    for band in slack_by_band
                    if unique_key_counts.get(band, 0) <= slack_by_band[band]
                ]
                sizes.append(size)
                candidate_shingles.append(shingles if candidate_bands else shingles[:0])
                sketch_counts.append(len(candidate_bands))
                for band in candidate_bands:
                    bands.append(band)
                    slacks.append(slack_by_band[band])
                    bits.append(sketcher.bits(shingles, band))
                    keys.append(sketcher.keys(shingles, band))
            sketches = pa.StructArray.from_arrays(
                [
                    np.int64(bands),
                    np.int64(slacks),
                    _to_long_list_array(bits),
                    _to_long_list_array(keys),
                ],
                ["band", "slack", "bits", "keys"],
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "text_id": rows["text_id"],
                    "size": sizes,
                    "own_band": [sketcher.bands(size).start for size in sizes],
                    "shingles": _to_long_list_array(candidate_shingles),
                    "sketches": to_list_array(
                        sketches, lengths_to_offsets(sketch_counts)
                    ),
                }
            )


def _build_bucket_members(
    suspects: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Assign texts to buckets: ``key``, ``text_id``, ``size``, ``component`` and ``reach``."""
    sketches = suspects.selectExpr("text_id", "size", "inline(sketches)")
    segment_keys = materialize(
        _select_rarest_keys(sketches, "size(keys) - slack - 1", materialize)
    )
    large_bucket_text_ids = (
        segment_keys.filter(f"count > {_LARGE_BUCKET_THRESHOLD}")
        .select("text_id")
        .distinct()
    )
    shingles = suspects.selectExpr(
        "text_id", "size", "own_band AS band", "shingles AS keys"
    )
    shingles = materialize(shingles.join(large_bucket_text_ids, "text_id"))
    shingle_keys = _select_rarest_keys(
        shingles, f"(size * {percent} - 1) DIV 100", materialize
    )

    member_cols = ["key", "text_id", "size", "text_id AS component"]
    small_buckets = segment_keys.filter(f"count <= {_LARGE_BUCKET_THRESHOLD}")
    return small_buckets.selectExpr(
        *member_cols, f"size * 100 DIV {percent} AS reach"
    ).union(
        shingle_keys.selectExpr(
            *member_cols, f"commonness * {100 + percent} DIV {percent} - size"
        )
    )


def _select_rarest_keys(
    key_sets: DataFrame, skip_count_expr: str, materialize: Materializer
) -> DataFrame:
    """Explode each set's shared ``keys``, skipping the ``skip_count_expr`` most frequent ones."""
    keys = key_sets.selectExpr("*", f"{skip_count_expr} AS spared").selectExpr(
        "text_id", "size", "band", "spared", "explode(keys) AS key"
    )
    shared_keys = materialize(keys.groupBy("key").count().filter("count > 1"))
    frequency_rank = (
        "row_number() OVER (PARTITION BY text_id, band ORDER BY count DESC, key)"
    )
    ranked = keys.join(shared_keys, "key").selectExpr(
        "*", f"CAST({frequency_rank} AS BIGINT) AS commonness"
    )
    return ranked.filter("commonness > spared")


def _merge_components(
    members: DataFrame, suspects: DataFrame, percent: int, materialize: Materializer
) -> list[DataFrame]:
    """Process buckets until none remain, returning one old-to-new component mapping per pass."""
    merges: list[DataFrame] = []
    while True:
        members = materialize(members)
        pivots = materialize(
            _select_next_pivots(members, len(merges), materialize)
            if merges
            else _select_initial_pivots(members)
        )
        members_with_pivots = members.join(pivots, "key")
        edges = materialize(
            _similar(_candidate_pairs(members_with_pivots), suspects, percent)
        )
        merges.append(materialize(leaders_of(edges)))
        if pivots.filter("NOT is_last").isEmpty():
            return merges
        remaining = members_with_pivots.filter(
            "NOT is_last AND NOT array_contains(pivots.text_id, text_id)"
        )
        members = _apply_component_merges(
            remaining.drop("pivots", "is_last"), merges[-1]
        )


def _select_initial_pivots(members: DataFrame) -> DataFrame:
    """Select each bucket's first pivot: the member with the highest ``reach / size`` ratio."""
    pivot_expr = "max(struct(reach / size AS width, text_id, component, size, reach))"
    return (
        members.groupBy("key")
        .agg(*named_columns(pivots=f"array({pivot_expr})", members="count(*)"))
        .filter("members > 1")
        .selectExpr("key", "pivots", "members = 2 AS is_last")
    )


def _select_next_pivots(
    members: DataFrame, completed_passes: int, materialize: Materializer
) -> DataFrame:
    """Sample each bucket's next ``pivots`` from the members outside its largest component.

    That component needs no pivots, because its members are compared with all the others anyway. A
    bucket without pivots is treated as finished, but a hash sample can be empty. The sample
    therefore always includes two members of different components, at least one of which is outside
    the largest.
    """
    min_pivots = min(_PIVOT_GROWTH**completed_passes, _MAX_PIVOTS)
    target_pivots = f"greatest({_PAIRS_PER_BUCKET} DIV sum(count), {min_pivots})"
    unresolved_buckets = materialize(
        members.groupBy("key", "component")
        .agg(*named_columns(count="count(*)", delegate="min(text_id)"))
        .groupBy("key")
        .agg(
            *named_columns(
                largest="max_by(component, count)",
                one_in=f"ceil((sum(count) - max(count)) / {target_pivots})",
                lowest="min(delegate)",
                highest="max(delegate)",
            )
        )
        .filter("one_in > 0")
    )
    is_sampled = f"text_id IN (lowest, highest) OR xxhash64(text_id, {completed_passes}) % one_in = 0"
    return (
        members.join(unresolved_buckets, "key")
        .filter(f"component != largest AND ({is_sampled})")
        # Grouping by the key alone would reuse the join's partitioning and prevent skew splitting.
        .groupBy(*named_columns(bucket="struct(key, one_in = 1 AS is_last)"))
        .agg(
            *named_columns(
                pivots="collect_list(struct(text_id, component, size, reach))"
            )
        )
        .select("bucket.*", "pivots")
    )


def _candidate_pairs(members_with_pivots: DataFrame) -> DataFrame:
    """Pair each member with its bucket's pivots that meet the size bounds and are not connected."""
    is_candidate = (
        "pivot.size <= reach AND size <= pivot.reach AND pivot.component != component"
    )
    return (
        members_with_pivots.selectExpr(
            "*", f"explode(filter(pivots, pivot -> {is_candidate})) AS pivot"
        )
        .select(
            *named_columns(
                a="struct(text_id, component)",
                b="struct(pivot.text_id, pivot.component)",
            )
        )
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .select(
            *named_columns(
                a_id="a.text_id", b_id="b.text_id", a="a.component", b="b.component"
            )
        )
        .distinct()
    )


def _similar(pairs: DataFrame, suspects: DataFrame, percent: int) -> DataFrame:
    """Return components ``a`` and ``b`` of pairs that pass the Hamming and exact Jaccard checks."""
    text_struct = "struct(size, own_band, shingles, map_from_arrays(sketches.band, sketches.bits) AS bits)"
    for join_key, alias in (("a_id", "one"), ("b_id", "other")):
        pairs = pairs.join(
            suspects.selectExpr(f"text_id AS {join_key}", f"{text_struct} AS {alias}"),
            join_key,
        )
    total_size = "(one.size + other.size)"
    band = "greatest(one.own_band, other.own_band)"
    xor_bit_counts = (
        f"zip_with(one.bits[{band}], other.bits[{band}], (x, y) -> bit_count(x ^ y))"
    )
    hamming = f"aggregate({xor_bit_counts}, 0L, (total, bits) -> total + bits)"
    intersection_size = "size(array_intersect(one.shingles, other.shingles))"
    within_hamming_bound = (
        f"{100 + percent} * {hamming} <= {100 - percent} * {total_size}"
    )
    is_similar = f"{100 + percent}L * {intersection_size} >= {percent} * {total_size}"
    return pairs.filter(f"{within_hamming_bound} AND {is_similar}").select("a", "b")


def _apply_component_merges(rows: DataFrame, merge: DataFrame) -> DataFrame:
    joined = rows.join(
        merge.withColumnRenamed("node", "component"), "component", "left"
    )
    return joined.withColumn("component", F.coalesce("leader", "component")).drop(
        "leader"
    )


def _assign_group_ids(rows: DataFrame, materialize: Materializer) -> DataFrame:
    groups = materialize(
        rows.filter("n_shingles > 0")
        .groupBy("component")
        .agg(*named_columns(smallest="min(doc_id)", members="count(*)"))
        .filter("members > 1")
    )
    return rows.join(groups, "component", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "coalesce(members, 1) AS group_size",
    )
