"""Near-duplicate detection using SimHash and pivot-based filtering.

Hamming distances are computed from each distinct fingerprint to a set of pivot fingerprints. By
the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
bound on their distance. Pairs whose bound exceeds the threshold are pruned; the rest are verified.

The distance table is too large for one task, so it is partitioned into cells. With the bits split
into ``max_distance + 1`` bands, a matching pair agrees on at least one band and shares the cell for
that band's value. Oversized cells are split recursively on their remaining free bits. No match is
missed, cell size is bounded, and each cell emits only enough edges to connect its near duplicates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hireledger.llm.frames import materialize_parquet, document_key, temp_column_name
from hireledger.llm.tasks import Columns, map_batches, with_derived_columns
from hireledger.operators.components import connected_components
from hireledger.operators.frames import union_all
from hireledger.operators.skew import Lookup, broadcast_if_few
from hireledger.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
PIVOTS = 24
MAX_CELL_SIZE = 512

_SEED = 42
_CELL_KEYS = ["free", "fixed"]
_DOCUMENT_KEY_COLUMNS = ["document", "leader"]
_HASHES_PER_BATCH = 2**15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash (bitwise majority of the shingle hashes) as a signed integer."""
    # On bytes, lower() only affects A to Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _HASHES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_hashes), "little", signed=True)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of all word shingles of ``text``, including duplicates.

    A text shorter than ``shingle_words`` is one shingle. Null and blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return [[_fingerprint(text, shingle_words) for text in encoded]]

    return with_derived_columns(docs, compute_fingerprints, "fingerprint bigint")


def _compute_pivot_distances(fingerprints: DataFrame, n_pivots: int) -> DataFrame:
    distances = (
        F.expr(f"tinyint(bit_count(fingerprint ^ xxhash64({pivot})))")
        for pivot in range(n_pivots)
    )
    return fingerprints.select("fingerprint", F.array(*distances).alias("distances"))


def _narrower_masks(free_mask: int, n_bands: int) -> list[int]:
    """Split the signed 64-bit ``free_mask`` into bands and return it with each cleared in turn."""
    bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if free_mask & bit
    ]
    return [free_mask & ~sum(bits[band::n_bands]) for band in range(n_bands)]


def _assign_to_cells(
    pivot_distances: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Replicate each row into cells whose members agree on all bits outside the ``free`` mask."""
    members, masks, completed = pivot_distances.selectExpr("*", "-1L AS free"), [-1], []
    while True:
        map_entries = ", ".join(
            f"{mask}L, array({'L, '.join(map(str, _narrower_masks(mask, max_distance + 1)))}L)"
            for mask in masks
        )
        members = members.withColumn(
            "free", F.expr(f"explode(map({map_entries})[free])")
        )
        members = members.withColumn("fixed", F.expr("fingerprint & ~free"))
        oversized = materialize(
            members.groupBy(*_CELL_KEYS).count().filter(f"count > {cell_size:d}")
        )
        # There are at most (max_distance + 1) ** depth masks, however many cells are oversized.
        masks = oversized.selectExpr("collect_set(free)").first()[0]
        if not masks:
            return union_all(*completed, members)
        oversized = broadcast_if_few(oversized.select(*_CELL_KEYS))
        completed.append(members.join(oversized, _CELL_KEYS, "left_anti"))
        members = materialize(members.join(oversized, _CELL_KEYS, "left_semi"))


def _find_component_roots(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given edges ``src, dst``."""
    root = np.arange(n_rows)
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
    return root


def _cell_indices(rows: pa.RecordBatch) -> np.ndarray:
    free, fixed = (rows[name].to_numpy() for name in _CELL_KEYS)
    return np.append(0, np.cumsum((free[1:] != free[:-1]) | (fixed[1:] != fixed[:-1])))


def _search_cells(rows: pa.RecordBatch, max_distance: int) -> Columns:
    """Return near-duplicate edges. Each cell must be complete and sorted by first-pivot distance."""
    fingerprints = rows["fingerprint"].to_numpy()
    cell_ids = _cell_indices(rows)
    distances = rows["distances"].flatten().to_numpy().reshape(len(rows), -1)
    active = np.arange(len(rows))
    offset = 0
    edges = []
    # Compare each row with the one `offset` rows ahead until the first pivot rules out a match.
    while len(active):
        offset += 1
        active = active[active + offset < len(rows)]
        in_range = distances[active + offset, 0] - distances[active, 0] <= max_distance
        active = active[in_range & (cell_ids[active + offset] == cell_ids[active])]
        candidates = active[
            np.abs(distances[active + offset] - distances[active]).max(axis=1)
            <= max_distance
        ]
        diff_bits = (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
            np.uint64
        )
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        edges.append([matches, matches + offset])
    root = _find_component_roots(len(rows), *np.concatenate(edges, axis=1))
    is_non_root = root != np.arange(len(rows))
    return fingerprints[root[is_non_root]], fingerprints[is_non_root]


def _search_partition(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    """Run ``_search_cells`` per batch, buffering the last cell as it may continue in the next."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = int(_cell_indices(rows).argmax())
        pending = [rows[last_cell_start:]]
        if last_cell_start:
            yield _search_cells(rows[:last_cell_start], max_distance)
    for rows in pending:
        yield _search_cells(rows, max_distance)


def near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_pivots: int = PIVOTS,
    cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return edges ``a, b`` with the same components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. ``n_pivots`` and
    ``cell_size`` affect only performance, not the resulting components.
    """
    if cell_size < 2**max_distance:
        raise ValueError("cell_size must be at least 2 ** max_distance")
    cells = _assign_to_cells(
        _compute_pivot_distances(fingerprints, n_pivots), max_distance, cell_size
    )
    sorted_cells = cells.repartition(*_CELL_KEYS).sortWithinPartitions(
        *_CELL_KEYS, F.col("distances")[0], "fingerprint"
    )
    search = partial(_search_partition, max_distance=max_distance)
    return map_batches(sorted_cells, search, "a bigint, b bigint")


def _build_representative_lookup(
    distinct_fingerprints: DataFrame, components: DataFrame
) -> Lookup:
    """Build a ``fingerprint, leader`` lookup, omitting single-document groups (the majority)."""
    component_lookup = Lookup.counted(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    members = materialize_parquet(
        component_lookup.join(distinct_fingerprints, spread="fingerprint", how="left")
        .filter("n > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    n_members = members.count()
    representatives = members.groupBy("component").agg(F.expr("min(first) AS leader"))
    assignments = Lookup(representatives, ["component"], n_members).join(
        members, spread="fingerprint"
    )
    return Lookup(
        assignments.select("fingerprint", "leader"), ["fingerprint"], n_members
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    n_pivots: int = PIVOTS,
    cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``, including duplicates.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. The trailing ``document`` and
    ``leader`` columns hold the keys of the row and of that representative document. Null and empty
    texts have fingerprint 0 and are matched like any other. A row with a null id is still grouped;
    ``component_id`` is null only if no group member has an id.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    fingerprints = materialize_parquet(
        with_fingerprint(docs.select("doc_id", "text"), shingle_words).select(
            document_key().alias("document"), "fingerprint"
        )
    )
    distinct_fingerprints = materialize_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        near_duplicate_edges(distinct_fingerprints, max_distance, n_pivots, cell_size)
    )
    return (
        _build_representative_lookup(distinct_fingerprints, components)
        .join(fingerprints, spread="document", how="left")
        .withColumn("leader", F.coalesce("leader", "document"))
        .selectExpr(
            "document.doc_id",
            "fingerprint",
            "leader.doc_id AS component_id",
            *_DOCUMENT_KEY_COLUMNS,
        )
    )


def remove_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping the representative row of each of its ``near_duplicate_groups``.

    If several rows share the representative's id and text, one is kept. Only the keys of duplicate
    rows are joined to ``docs``, so no text is shuffled if they are few enough to broadcast.
    """
    key_col = temp_column_name(docs)
    duplicate_keys = materialize_parquet(
        groups.groupBy(
            F.col("document").alias(key_col), F.expr("document = leader AS leads")
        )
        .count()
        .filter("count > 1 OR NOT leads")
    )
    keyed_docs = docs.select("*", document_key().alias(key_col))
    deduplicated = keyed_docs.join(
        broadcast_if_few(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    duplicated_representatives = duplicate_keys.filter("leads").select(key_col)
    if not duplicated_representatives.isEmpty():
        copies = keyed_docs.join(
            broadcast_if_few(duplicated_representatives), key_col, "left_semi"
        )
        deduplicated = deduplicated.union(copies.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)
