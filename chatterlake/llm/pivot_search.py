"""Link near-duplicate 64-bit fingerprints using pivot distance tables (Micó, Oncina and Vidal, 1994).

Each fingerprint is described by its Hamming distances to a fixed set of pivots. By the triangle inequality, the
difference between two fingerprints' distances to any pivot is a lower bound on their distance to each other. Pairs
whose largest bound exceeds the threshold are pruned, and the remaining candidates are verified exactly.

Pivot distances cluster around 32, so they are too skewed to partition a large table. Banding partitions it into cells
instead, with no false negatives: with ``max_distance + 1`` bands, two close fingerprints match on at least one band.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.joins import union_all
from chatterlake.sources.scratch import materialize

NUM_PIVOTS = 32
CELL_SIZE = 2048


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the connected components of distinct fingerprints within ``max_distance`` bits.

    Each cell emits at most one edge per fingerprint, regardless of how many close pairs it contains.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    assignments = (
        _assign_cells(fingerprints, max_distance, cell_size)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return assignments.mapInArrow(
        partial(_find_cell_edges, max_distance), "a bigint, b bigint"
    )


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return ``(cell, fingerprint)`` rows such that every close pair shares a cell.

    Cells larger than ``cell_size`` are split again on the bits that vary within them, making some of those bits constant
    each round. Splitting also stops once at most ``max_distance`` bits vary, as such a cell has few distinct values.
    """
    assignments = _split_cells_by_band(
        fingerprints.selectExpr(
            "0L AS cell", "fingerprint", _initial_band_masks(max_distance)
        )
    )
    final_assignments = []
    while True:
        varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
        oversized_cells = materialize(
            assignments.groupBy("cell")
            .agg(F.expr("count(*) AS size"), varying_bits)
            .filter(f"size > {cell_size} AND bit_count(varying) > {max_distance}")
            .selectExpr("cell", _varying_band_masks(max_distance))
        )
        if oversized_cells.isEmpty():
            return union_all([*final_assignments, assignments])
        final_assignments.append(assignments.join(oversized_cells, "cell", "left_anti"))
        assignments = materialize(
            _split_cells_by_band(assignments.join(oversized_cells, "cell"))
        )


def _initial_band_masks(max_distance: int) -> str:
    masks = [
        sum(1 << bit for bit in range(band, 64, max_distance + 1))
        for band in range(max_distance + 1)
    ]
    return f"array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))}) AS hands"


def _varying_band_masks(max_distance: int) -> str:
    bits_sql = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> varying & bit <> 0)"
    mask_sql = f"aggregate(filter({bits_sql}, (bit, turn) -> turn % {max_distance + 1} = hand), 0L, (mask, bit) -> mask | bit)"
    return f"transform(sequence(0, {max_distance}), hand -> {mask_sql}) AS hands"


def _split_cells_by_band(assignments: DataFrame) -> DataFrame:
    exploded = assignments.selectExpr("cell", "fingerprint", "explode(hands) AS hand")
    return exploded.selectExpr(
        "xxhash64(cell, hand, fingerprint & hand) AS cell", "fingerprint"
    )


def _find_cell_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_cell(batches):
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(fingerprints))
        for left, right in find_close_pairs(
            batch["cell"].to_numpy(), fingerprints.view(np.uint64), max_distance
        ):
            roots = _union_components(roots, left, right)
        has_edge = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[roots[has_edge]], "b": fingerprints[has_edge]}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no cell is split across batches. The input must be sorted by cell."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = rows["cell"].index(rows["cell"][-1]).as_py()
        yield rows[:last_cell_start]
        pending = [rows[last_cell_start:]]
    yield from pending


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each unsigned fingerprint to each pivot."""
    pivots = np.random.default_rng(0).integers(0, 1 << 64, NUM_PIVOTS, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs within each cell, in batches of at most one pair per fingerprint.

    Fingerprints are scanned in order of distance to the first pivot, so pairs pruned by that pivot are never generated.
    """
    distances = compute_pivot_distances(fingerprints)
    order = np.lexsort([distances[:, 0], cells])
    positions = np.arange(len(order))
    for lag in count(1):
        positions = positions[positions + lag < len(order)]
        left = order[positions]
        right = order[positions + lag]
        in_range = (cells[left] == cells[right]) & (
            distances[right, 0] - distances[left, 0] <= max_distance
        )
        if not in_range.any():
            return
        positions = positions[in_range]
        left = left[in_range]
        right = right[in_range]
        is_candidate = (
            np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs (union-find) and return the root of each element."""
    while (
        (pair_roots := np.sort([roots[left], roots[right]], axis=0))[0] != pair_roots[1]
    ).any():
        np.minimum.at(roots, pair_roots[1], pair_roots[0])
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
