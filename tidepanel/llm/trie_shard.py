"""Build the prefix trie for one shard of conversations from padded matrices of turn ids.

Once the matrix rows are sorted, the conversations under a node are adjacent. A node of depth d
starts at every row that differs from the previous row in any of its first d columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidepanel.llm.words import concat_ranges, sizes_to_offsets

SHARD_NODES_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "depth": pa.int64(),
        "parent_conv_id": pa.int64(),
        "n_convs": pa.int64(),
        "n_children": pa.int64(),
        "n_leaves": pa.int64(),
        "saved_tokens": pa.int64(),
        "tokens": pa.int64(),
        "ends": pa.list_(pa.int64()),
        "boundary": pa.binary(),
    }
)

_NARROWEST_BAND, _WIDEST_BAND = 8, 1024


def build_shard_nodes(paths: pa.Table) -> pa.Table:
    """Build a `SHARD_NODES_SCHEMA` table from non-empty `paths` (conv_id, turn_ids, tokens).

    Only nodes on the first and last conversations' paths can be shared with other range shards.
    These nodes store a digest of their turn prefix in `boundary`.
    """
    paths = paths.sort_by("conv_id")
    order, lcp_lengths = _sort_paths(paths["turn_ids"].combine_chunks())
    paths = paths.take(order)
    conv_ids = paths["conv_id"].to_numpy()
    turn_ids = paths["turn_ids"].combine_chunks()
    lengths = turn_ids.value_lengths().to_numpy()
    is_new_branch = lcp_lengths < np.roll(lengths, 1)

    # One cell per (conversation, depth), traversed in column-major order.
    row_offsets = sizes_to_offsets(lengths + 1)[:-1]
    tokens = np.insert(
        pc.list_flatten(paths["tokens"]).to_numpy(), sizes_to_offsets(lengths)[:-1], 0
    )
    cells = np.argsort(
        concat_ranges(np.zeros_like(lengths), lengths + 1), kind="stable"
    )
    rows = np.repeat(np.arange(len(lengths)), lengths + 1)[cells]
    depths = cells - row_offsets[rows]
    is_node_start = lcp_lengths[rows] < depths
    is_path_end = lengths[rows] == depths
    node_starts = np.flatnonzero(is_node_start)

    def sum_by_node(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, node_starts, dtype=np.int64)

    # Every row in a node except the first saves the tokens of turns shared with the previous row.
    token_offsets = sizes_to_offsets(tokens)
    saved_tokens = np.where(
        is_node_start,
        0,
        token_offsets[(row_offsets + lcp_lengths + 1)[rows]] - token_offsets[cells],
    )
    cell_conv_ids = conv_ids[rows]
    min_conv_ids = np.minimum.reduceat(cell_conv_ids, node_starts)
    cell_to_node = np.empty_like(cells)
    cell_to_node[cells] = np.cumsum(is_node_start) - 1
    boundary = np.full(len(node_starts), None)
    for row in (0, -1):
        nodes = cell_to_node[row_offsets[row] : row_offsets[row] + lengths[row] + 1]
        boundary[nodes] = np.fromiter(_prefix_digests(turn_ids[row].as_py()), object)
    columns = {
        "conv_id": min_conv_ids,
        "depth": depths[node_starts],
        "parent_conv_id": pa.array(
            min_conv_ids[cell_to_node[cells[node_starts] - 1]],
            mask=depths[node_starts] == 0,
        ),
        "n_convs": np.diff(node_starts, append=len(cells)),
        "n_children": sum_by_node((lcp_lengths[rows] <= depths) & ~is_path_end),
        "n_leaves": sum_by_node(is_node_start | is_new_branch[rows]),
        "saved_tokens": sum_by_node(saved_tokens),
        "tokens": tokens[cells[node_starts]],
        "ends": pa.ListArray.from_arrays(
            sizes_to_offsets(sum_by_node(is_path_end)), cell_conv_ids[is_path_end]
        ),
        "boundary": boundary,
    }
    return pa.table(columns, SHARD_NODES_SCHEMA)


def _sort_paths(turn_ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the paths and their longest common prefix (LCP) array.

    Each LCP entry counts the turns a path shares with its predecessor. The first is -1, so that
    path starts the root node. The matrix is built in column bands, each holding only the rows long
    enough to reach it, so one long conversation does not force padding on all the others.
    """
    lengths = turn_ids.value_lengths().to_numpy()
    offsets = sizes_to_offsets(lengths)
    ranks = np.append(
        pc.rank(turn_ids.flatten(), tiebreaker="dense").to_numpy().astype(int), 0
    )
    order = np.argsort(lengths > 0, kind="stable")
    lcp_lengths = np.zeros(len(lengths), np.int64)
    band_start = 0
    while (positions := np.flatnonzero(lengths[order] > band_start)).size:
        columns = band_start + np.arange(
            np.clip(band_start, _NARROWEST_BAND, _WIDEST_BAND)
        )
        rows = order[positions]
        is_group_start = (lcp_lengths[positions] < band_start) | (
            np.diff(positions, prepend=-2) > 1
        )
        matrix = ranks[
            np.where(columns < lengths[rows, None], offsets[rows, None] + columns, -1)
        ]
        band_order = np.lexsort(
            [lengths[rows], *matrix.T[::-1], np.cumsum(is_group_start)]
        )
        order[positions], matrix = rows[band_order], matrix[band_order]
        mismatches = matrix != np.roll(matrix, 1, axis=0)
        mismatches[:, 0] |= is_group_start
        lcp_lengths[positions] += (
            ~np.logical_or.accumulate(mismatches, axis=1) & (matrix > 0)
        ).sum(axis=1)
        band_start += len(columns)
    lcp_lengths[0] = -1
    return order, lcp_lengths


def _prefix_digests(path: list[bytes]) -> Iterator[bytes]:
    hasher = xxhash.xxh3_128()
    for turn_id in [b"", *path]:
        hasher.update(turn_id)
        yield hasher.digest()
