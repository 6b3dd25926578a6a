"""Exact Jaccard similarity join on word shingles, as a grouped prefix join (Bouros et al., 2012).

Shingles are ordered by ascending corpus frequency. Two sets can reach the threshold only if their
*prefixes*, the leading shingles of each in that order, overlap. Sets with the same size and prefix
form one *group*. Group pairs are filtered by size and by the position of the shared shingle. The
remaining candidates are expanded to member pairs, which are verified against the original words.

To avoid comparing every pair in a cluster of near duplicates, groups are first compared with one
pivot per shingle, which connects most of the cluster. They are then compared with increasingly
large samples of candidates for as long as too many pairs remain. A final round checks all pairs
that are still unconnected, so the connected components match those of the full join exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.functions.hashing import to_uniform
from clickscore.llm.arrays import (
    CHUNK_BYTES,
    Texts,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sum_by_item,
    text_chunks,
)
from clickscore.llm.blocks import TextBlocks, RepeatedKeys
from clickscore.llm.components import connected_components
from clickscore.llm.shingles import exact_shingle_sets, hashed_shingle_sets
from clickscore.llm.tables import literal_column, write_scratch_table, stored

_BYTES_PER_WORD = 6

# Approximate number of groups per tile when pairing the groups that share a shingle.
_TILE_GROUPS = 128

# Candidate limit per group and shingle in the first round. It grows by a factor of 8 each round.
_FIRST_REACH = 32

_PROFILE_SCHEMA = (
    "row_no long, doc_id long, size long, set_digest binary, group_digest binary,"
    " n_unique long, prefix array<long>, text binary"
)
_LINK_SCHEMA = "left_no long, right_no long, n_shared long, n_union long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, and the Jaccard ``threshold`` at which two documents match."""

    width: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so comparisons use only integers."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


class JaccardJoin:
    """Jaccard similarity self-join for finding and removing near duplicates in a corpus.

    Null texts and texts without words have no shingles and match nothing. Duplicate rows match like
    any other duplicates. Ids only label the results, so they may be null or non-unique. Texts are
    compared without truncation. Other columns are passed through, and empty input produces empty
    output.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        *,
        block_bytes: int = CHUNK_BYTES,
    ):
        self._similarity = similarity
        self._names = docs.columns
        self._stored_names = [
            name if name in ("doc_id", "text") else f"extra_{index}"
            for index, name in enumerate(docs.columns)
        ]
        self._blocks = TextBlocks(docs.toDF(*self._stored_names), block_bytes)
        profiles = self._blocks.map_with_counts(
            partial(_shingle_hashes, similarity.width),
            _BYTES_PER_WORD,
            partial(_profile_block, similarity),
            _PROFILE_SCHEMA,
        )
        self._profiles = stored(profiles, "shingle-prefixes")
        self._sets = stored(_distinct_sets(self._profiles), "shingle-sets")
        self._members = self._sets.select("group_digest", "set_no")
        self._groups = stored(_groups(self._sets), "prefix-groups")

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (min connected id)."""
        component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
        return self._classified().select(
            "doc_id", F.col("size").alias("n_shingles"), component_id
        )

    def representatives(self) -> DataFrame:
        """Return one row per component, the one with the smallest ``doc_id``, with all columns."""
        duplicates = (
            self._classified()
            .where(F.col("row_no") != F.col("first.row_no"))
            .select("row_no")
        )
        duplicates = stored(duplicates, "near-copies").hint("shuffle_hash")
        deduplicated = self._blocks.rows.join(duplicates, "row_no", "left_anti")
        return deduplicated.select(*map(literal_column, self._stored_names)).toDF(
            *self._names
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct shingle sets.

        The columns are ``left_id``, ``right_id``, ``n_shared`` and ``n_union``. Each set is
        identified by its smallest ``doc_id``. Unlike ``components``, the output grows quadratically
        with the size of a near-duplicate cluster.
        """
        cells = self._groups.withColumn("root", F.col("leader_no"))
        members = self._members.join(
            cells.select("group_digest", "leader_no"), "group_digest"
        )
        self_pairs = cells.select(F.col("leader_no").alias("left_no"), "leader_no")
        pairs = self._unconnected_pairs(cells, _cross_component_shingles(cells))
        candidates = _expand_to_member_pairs(pairs.union(self_pairs), members)
        doc_ids = self._sets.select("set_no", "doc_id")
        with_left_id = self._verify(candidates).join(
            doc_ids.toDF("left_no", "one"), "left_no"
        )
        return with_left_id.join(doc_ids.toDF("right_no", "other"), "right_no").select(
            F.least("one", "other").alias("left_id"),
            F.greatest("one", "other").alias("right_id"),
            "n_shared",
            "n_union",
        )

    def _classified(self) -> DataFrame:
        """Label each row with its component's ``first`` row, or null if it cannot have a match."""
        sets = _with_roots(
            self._sets.select("set_digest", "set_no", "doc_id"), self._set_roots()
        )
        first_rows = sets.groupBy("root").agg(
            F.min(_row_sort_key("set_no")).alias("first")
        )
        labelled = sets.join(stored(first_rows, "component-firsts"), "root")
        labels = stored(labelled.select("set_digest", "first"), "set-components")
        return self._profiles.join(labels, "set_digest", "left")

    def _set_roots(self) -> DataFrame:
        leaders = self._groups.select("group_digest", "leader_no")
        member_leader_pairs = self._members.join(leaders, "group_digest").select(
            "set_no", "leader_no"
        )
        initial_links = self._verify(self._pivot_pairs().union(member_leader_pairs))
        roots = connected_components(initial_links.select("left_no", "right_no"))

        for max_candidates in (_FIRST_REACH * 8**round_no for round_no in count()):
            roots, is_complete = self._join_components(roots, max_candidates)
            if is_complete:
                return roots

    def _join_components(
        self, roots: DataFrame, max_candidates: int
    ) -> tuple[DataFrame, bool]:
        """Merge components by verifying unconnected pairs, sampling if over ``max_candidates``.

        Returns the updated roots and whether all remaining pairs were checked.
        """
        # A cell is the subset of a group that belongs to one of the components found so far.
        members = _with_roots(self._members, roots)
        cells = members.groupBy("group_digest", "root").agg(
            F.min("set_no").alias("leader_no")
        )
        cells = stored(
            cells.join(self._groups.drop("leader_no"), "group_digest"), "prefix-cells"
        )
        shared_shingles = _cross_component_shingles(cells)
        [mean_candidates] = shared_shingles.selectExpr(
            "sum(1D * n_seekers * n_cells) / sum(n_cells)"
        ).first()
        if mean_candidates is None:
            return roots, True
        is_complete = mean_candidates <= max_candidates
        pairs = self._unconnected_pairs(
            cells, shared_shingles, math.inf if is_complete else max_candidates
        )
        links = self._verify(
            _expand_to_member_pairs(
                pairs, members.join(cells, ["group_digest", "root"])
            )
        )
        if not links.isEmpty():
            roots = connected_components(
                links.select("left_no", "right_no").union(roots)
            )
        return roots, is_complete

    def _pivot_pairs(self) -> DataFrame:
        """Pair each group with the pivot of each of its prefix shingles.

        A shingle's pivot is the group in its posting list with the lowest share of unique shingles.
        """
        postings = _build_postings(self._groups)
        sort_key = F.struct(
            (F.col("n_unique") / F.col("size")).alias("own_share"), "side.*"
        )
        pivots = postings.groupBy("shingle").agg(F.min(sort_key).alias("pivot"))
        pairs = postings.join(stored(pivots, "pivots"), "shingle")
        filtered = pairs.where(self._may_link(F.col("side"), F.col("pivot")))
        return filtered.select(
            "side.leader_no", F.col("pivot.leader_no").alias("pivot_no")
        )

    def _unconnected_pairs(
        self,
        cells: DataFrame,
        shared_shingles: DataFrame,
        max_candidates: float = math.inf,
    ) -> DataFrame:
        """Return pairs of cells in different components that share a shingle and pass the filter.

        For each shingle, only cells outside its largest component probe for candidates (up to about
        ``max_candidates`` each), so pairs within that component are never generated. Frequent
        shingles are split into tiles to limit skew.
        """
        postings = stored(
            _build_postings(cells, "root").join(shared_shingles, "shingle"),
            "contested-postings",
        )
        n_candidates = F.least("n_cells", F.lit(float(max_candidates)))
        postings = postings.withColumn("n_tiles", F.ceil(n_candidates / _TILE_GROUPS))
        sample_value = to_uniform(F.xxhash64(F.lit(max_candidates), "side.leader_no"))
        all_tiles = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
        probes = postings.where("root != main_root").select(
            "shingle", all_tiles.alias("tile"), "root", "side"
        )
        candidates = postings.where(
            sample_value <= n_candidates / F.col("n_cells")
        ).select(
            "shingle",
            F.pmod(F.xxhash64("side.leader_no"), F.col("n_tiles")).alias("tile"),
            F.nullif("root", "main_root").alias("other_root"),
            F.col("side").alias("other"),
        )
        is_canonical_order = F.col("other_root").isNull() | (
            F.col("root") < F.col("other_root")
        )
        pairs = probes.join(candidates.hint("merge"), ["shingle", "tile"])
        filtered = pairs.where(
            is_canonical_order & self._may_link(F.col("side"), F.col("other"))
        )
        return _canonicalize_pairs(
            filtered.select("side.leader_no", F.col("other.leader_no").alias("other"))
        )

    def _may_link(self, left: Column, right: Column) -> Column:
        """Positional filter: check whether two sets can match if this is their first overlap."""
        numerator, denominator = self._similarity.ratio
        max_overlap = F.least(left["remaining"], right["remaining"])
        return (numerator + denominator) * max_overlap >= numerator * (
            left["size"] + right["size"]
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
        texts = self._sets.select("set_no", "text").hint("shuffle_hash")
        with write_scratch_table(
            _canonicalize_pairs(pairs), "candidate-pairs"
        ) as candidates:
            with_right = candidates.join(
                texts.toDF("right_no", "other_text"), "right_no"
            )
            with_both = with_right.join(texts.toDF("left_no", "text"), "left_no")
            verified = with_both.mapInArrow(
                partial(_verify_pairs, self._similarity), _LINK_SCHEMA
            )
            return stored(verified, "verified-links")


def _row_sort_key(row_no: str) -> Column:
    """Build a sort key that orders by ``doc_id``, nulls last, and breaks ties by row number."""
    is_null_id = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(is_null_id, "doc_id", F.col(row_no).alias("row_no"))


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct set that may have a match, identified by its first row number."""
    shared_cols = ("group_digest", "size", "n_unique", "prefix", "text")
    candidates = profiles.where(F.col("group_digest").isNotNull())
    sets = candidates.groupBy("set_digest").agg(
        F.min(_row_sort_key("row_no")).alias("first"),
        *(F.first(name).alias(name) for name in shared_cols),
    )
    return sets.select(
        "set_digest",
        F.col("first.row_no").alias("set_no"),
        "first.doc_id",
        *shared_cols,
    )


def _groups(sets: DataFrame) -> DataFrame:
    shared_cols = (F.first(name).alias(name) for name in ("size", "n_unique", "prefix"))
    return sets.groupBy("group_digest").agg(
        F.min("set_no").alias("leader_no"), *shared_cols
    )


def _build_postings(groups: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per group and prefix shingle, with the shingle count from that position on."""
    exploded = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    remaining = (F.col("size") - F.col("n_unique") - F.col("place")).alias("remaining")
    side = F.struct("leader_no", "size", remaining).alias("side")
    return exploded.select("shingle", "size", "n_unique", side, *extra_cols)


def _cross_component_shingles(cells: DataFrame) -> DataFrame:
    """Return the shingles shared by multiple components, with the largest component for each."""
    cell_counts = _build_postings(cells, "root").groupBy("shingle", "root").count()
    shingles = cell_counts.groupBy("shingle").agg(
        F.max_by("root", "count").alias("main_root"),
        F.sum("count").alias("n_cells"),
        (F.sum("count") - F.max("count")).alias("n_seekers"),
    )
    return stored(shingles.where("n_seekers > 0"), "contested-shingles")


def _with_roots(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots.toDF("set_no", "root"), "set_no", "left")
    return joined.withColumn("root", F.coalesce("root", "set_no"))


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    id_cols = pairs.columns
    ordered = pairs.select(
        F.least(*id_cols).alias("left_no"), F.greatest(*id_cols).alias("right_no")
    )
    return ordered.where("left_no < right_no").distinct()


def _expand_to_member_pairs(leader_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each pair of cells into all pairs of their member sets."""
    members = stored(members.select("leader_no", "set_no"), "cell-members")
    with_left = leader_pairs.join(members.toDF("left_no", "one"), "left_no")
    return with_left.join(members.toDF("right_no", "other"), "right_no").select(
        "one", "other"
    )


def _shingle_hashes(width: int, texts: Texts) -> np.ndarray:
    return hashed_shingle_sets(texts, width)[0]


def _profile_block(
    similarity: SimilarityConfig, block: pa.Table, repeats: RepeatedKeys
) -> pa.Table:
    """Compute each document's shingle set size and prefix.

    Shingles unique to one document cannot match, so they are counted but left out of the prefix.
    """
    hashes, offsets = hashed_shingle_sets(block["text"], similarity.width)
    keys = repeats.keys_of(hashes)
    counts = repeats.counts_of(keys)
    sizes = np.diff(offsets)
    n_unique = sum_by_item(counts == 1, offsets)
    numerator, denominator = similarity.ratio
    min_overlap = -(-numerator * sizes // denominator)
    prefix_lengths = np.clip(sizes - min_overlap + 1 - n_unique, 0, sizes)
    is_candidate = prefix_lengths > 0

    row_indices = parent_indices(offsets)
    shared = np.flatnonzero((counts > 1) & is_candidate[row_indices])
    rarest_first = shared[
        np.lexsort((keys[shared], counts[shared], row_indices[shared]))
    ]
    row_starts = lengths_to_offsets((sizes - n_unique) * is_candidate)[:-1]
    prefixes = keys[rarest_first[concat_ranges(row_starts, prefix_lengths)]]
    prefix_offsets = lengths_to_offsets(prefix_lengths)
    return pa.table(
        {
            "row_no": block["row_no"],
            "doc_id": block["doc_id"].cast(pa.int64()),
            "size": sizes,
            "set_digest": _digests(hashes, offsets, sizes),
            "group_digest": pc.if_else(
                is_candidate, _digests(prefixes, prefix_offsets, sizes), None
            ),
            "n_unique": n_unique,
            "prefix": to_list_array(prefixes, prefix_offsets),
            "text": pc.if_else(is_candidate, block["text"].cast(pa.binary()), None),
        }
    )


def _digests(
    values: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> pa.BinaryArray:
    """Compute a 128-bit digest of each item's values, seeded with the corresponding size."""
    parts = zip(np.split(values, offsets[1:-1]), sizes.tolist())
    return pa.array(
        [xxhash.xxh3_128_digest(part, seed=size) for part, size in parts], pa.binary()
    )


def _verify_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = similarity.ratio
    for pairs in text_chunks(batches):
        texts = pa.concat_arrays(
            [pairs["text"], pairs["other_text"]]
        ).dictionary_encode()
        shingles, offsets = exact_shingle_sets(texts.dictionary, similarity.width)
        sets = np.split(shingles, offsets[1:-1])
        left, right = texts.indices.to_numpy().reshape(2, -1)
        n_shared = np.array(
            [_intersection_size(sets[i], sets[j]) for i, j in zip(left, right)]
        )
        n_union = np.diff(offsets)[left] + np.diff(offsets)[right] - n_shared
        columns = [pairs["left_no"], pairs["right_no"], n_shared, n_union]
        links = pa.record_batch(columns, ["left_no", "right_no", "n_shared", "n_union"])
        yield links.filter(denominator * n_shared >= numerator * n_union)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])
