"""Samples SentencePiece segmentations using forward filtering and backward sampling.

The lattice of a text has a node at each byte boundary and an edge for every piece that matches the
bytes between two nodes. The forward pass sums the weights of all paths into each node. The backward
pass then samples each edge in proportion to the weight of the paths that end with it, so every
segmentation is sampled in exact proportion to its weight.

No piece spans two bytes that are never adjacent in the vocabulary, so a text splits into
independent *chunks*, mostly words. The forward pass runs once per distinct chunk in a batch, and
the backward pass is vectorized over all occurrences. See Kudo, "Subword regularization", 2018.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tidemark.errors import InputError
from tidemark.functions.hashing import splitmix64_mix
from tidemark.llm.batches import (
    from_byte_buffers,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
    slices_by_size,
    to_byte_buffers,
    to_utf8_bytes,
)
from tidemark.llm.vocabularies import SENTENCE_PIECE_FILE, read_vocabulary_file

# Chunks with no natural boundary are split after about this many bytes.
MAX_CHUNK_LENGTH = 256
# Maximum input bytes per lattice, since a lattice uses about 100 times the memory of its text.
LATTICE_BYTES = 2**20

_SPACE_MARK = "▁"
_DEAD, _ROOT = 0, 1
# Edge weights are stored as integers so that a sample does not depend on other texts in the batch.
_BEST_EDGE_WEIGHT = 2**25
_SPLITMIX64_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


class Lattice(NamedTuple):
    """Forward-filtered lattices for a batch of chunks. Nodes below `len(ends)` are start nodes.

    A node's incoming edges range from `first_edge[node]` to `first_edge[node + 1]`. `tickets` holds
    cumulative edge weights: edge e covers the interval `[tickets[e], tickets[e + 1])`.
    """

    ends: np.ndarray
    first_edge: np.ndarray
    origins: np.ndarray
    pieces: np.ndarray
    tickets: np.ndarray


class PieceModel:
    """The pieces and log probabilities of a SentencePiece model with byte fallback.

    Unigram models store log probabilities. BPE models store only ranks, so a Zipf distribution over
    piece ids is used instead. The model's normalization is skipped because it is lossy.
    """

    def __init__(self, path: str | None = None):
        model = SentencePieceProcessor(
            model_proto=read_vocabulary_file(path, SENTENCE_PIECE_FILE)
        )
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(id_) for id_ in self.byte_ids.tolist()):
            raise InputError(
                "a model without byte fallback cannot encode every text without loss"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.pieces = {
            id_: model.id_to_piece(id_).replace(_SPACE_MARK, " ").encode()
            for id_ in range(len(model))
            if not any(is_special(id_) for is_special in special_checks)
        }
        scores = np.array([model.get_score(id_) for id_ in range(len(model))])
        zipf = 1 / np.arange(1, len(model) + 1)
        self.log_probabilities = (
            np.log(zipf / zipf.sum()) if (scores % 1 == 0).all() else scores
        )

        bytes_by_id = {
            **self.pieces,
            **{id_: bytes([b]) for b, id_ in enumerate(self.byte_ids)},
        }
        self._unknown_id = model.unk_id()
        bytes_by_id[self._unknown_id] = "�".encode()
        piece_bytes = [bytes_by_id.get(id_, b"") for id_ in range(len(model))]
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._lengths = np.diff(to_byte_buffers(self._spellings)[1])
        self._index_pieces()

    def _index_pieces(self) -> None:
        """Build a nibble trie and lookup tables for single-character pieces and adjacent bytes."""
        self._is_piece = np.zeros(sys.maxunicode + 1, bool)
        self._joined = np.zeros((256, 256), bool)
        transitions: dict[int, int] = {}
        piece_id_by_node = {}
        for id_, piece in self.pieces.items():
            node = _ROOT
            for nibble in (nibble for byte in piece for nibble in divmod(byte, 16)):
                node = transitions.setdefault(16 * node + nibble, len(transitions) + 2)
            piece_id_by_node[node] = id_
            for pair in zip(piece, piece[1:]):
                self._joined[pair] = True
            if len(piece.decode()) == 1:
                self._is_piece[ord(piece.decode())] = True
        self._joined[:, 0x80:0xC0] = True
        self._children = np.full(16 * (len(transitions) + 2), _DEAD, np.int32)
        self._children[list(transitions)] = list(transitions.values())
        self._piece_at = np.full(len(transitions) + 2, -1, np.int32)
        self._piece_at[list(piece_id_by_node)] = list(piece_id_by_node.values())

    def sample(
        self,
        texts: list[bytes],
        seeds: np.ndarray,
        alpha: float,
        batch_bytes: int = LATTICE_BYTES,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one segmentation per text and return the flattened piece ids and text offsets.

        A segmentation is sampled in proportion to its probability raised to `alpha`. Each random
        draw is a hash of the text's seed and the position, so it is independent of the other texts
        and of `batch_bytes`.
        """
        prefixed = pa.array(
            [b" " + text if text else b"" for text in texts], pa.large_binary()
        )
        data, offsets = to_byte_buffers(prefixed)
        if not len(data):
            return np.empty(0, np.int32), offsets
        bounds = self._cuts(data, offsets)
        text_streams = (
            splitmix64_mix(seeds.view(np.uint64))
            - offsets[:-1].view(np.uint64) * _SPLITMIX64_INCREMENT
        )
        chunk_streams = np.repeat(
            text_streams, np.diff(np.searchsorted(bounds, offsets))
        )
        sampled_ids = np.full(len(data), -1, np.int32)
        for batch in slices_by_size(bounds, batch_bytes):
            chunks = from_byte_buffers(
                data, bounds[batch.start : batch.stop + 1]
            ).dictionary_encode()
            lattice = self._filter_forward(*to_byte_buffers(chunks.dictionary), alpha)
            nodes = lattice.ends[chunks.indices.to_numpy()]
            positions = bounds[1:][batch]
            streams = chunk_streams[batch]
            while len(nodes):
                random_bits = splitmix64_mix(
                    streams + positions.view(np.uint64) * _SPLITMIX64_INCREMENT
                )
                edges = _sample_edges(lattice, nodes, random_bits)
                nodes = lattice.origins[edges]
                pieces = lattice.pieces[edges]
                positions = positions - self._lengths[pieces]
                sampled_ids[positions] = pieces
                active = np.flatnonzero(nodes >= len(lattice.ends))
                nodes = nodes[active]
                positions = positions[active]
                streams = streams[active]
        starts = np.flatnonzero(sampled_ids >= 0)
        return sampled_ids[starts], np.searchsorted(starts, offsets)

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode piece ids to texts. Control ids are skipped, and unknown ids become U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        data, piece_offsets = to_byte_buffers(self._spellings.take(ids))
        prefixed = to_utf8_bytes(from_byte_buffers(data, piece_offsets[offsets]))
        return [text.removeprefix(b" ") for text in prefixed]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of chunk boundaries, never splitting a UTF-8 character."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        split_counts = (np.diff(bounds) - 1) // MAX_CHUNK_LENGTH
        splits = np.repeat(
            bounds[:-1], split_counts
        ) + MAX_CHUNK_LENGTH * expand_ranges(1, split_counts)
        while (is_continuation := data[splits] >> 6 == 2).any():
            splits -= is_continuation
        is_boundary[splits] = True
        return np.flatnonzero(is_boundary)

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> Lattice:
        """Build the lattices and run the forward pass for all chunks at once, one byte per step.

        Chunks are sorted by descending length, so the active chunks always form a prefix.
        """
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        needs_fallback = ~self._is_piece[code_points][np.cumsum(data >> 6 != 2) - 1]
        scores = alpha * self.log_probabilities
        lengths = np.diff(offsets)
        order = np.argsort(-lengths.astype(np.int16), kind="stable")
        active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        first_node = lengths_to_offsets(active_counts)
        starts = offsets[order]
        forward = np.zeros(first_node[-1])
        in_degree = np.zeros(first_node[-1], np.int64)

        edges = []
        chunk = origin = state = np.empty(0, np.int64)
        for step, count in enumerate(active_counts[1:]):
            chunk_ids = np.arange(count)
            active = np.flatnonzero((state != _DEAD) & (chunk < count))
            chunk = np.append(chunk[active], chunk_ids)
            origin = np.append(origin[active], first_node[step] + chunk_ids)
            state = np.append(state[active], np.full(count, _ROOT))
            next_bytes = data[starts[:count] + step]
            for nibble in np.divmod(next_bytes[chunk], 16):
                state = self._children[16 * state + nibble]

            piece = self._piece_at[state]
            matched = np.flatnonzero(piece >= 0)
            fallback = chunk_ids[needs_fallback[starts[:count] + step]]
            targets = np.append(chunk[matched], fallback)
            by_target = np.argsort(targets, kind="stable")
            origins = np.append(origin[matched], first_node[step] + fallback)[by_target]
            pieces = np.append(piece[matched], self.byte_ids[next_bytes[fallback]])[
                by_target
            ]
            targets = targets[by_target]

            group_starts = run_starts(targets)
            nodes = first_node[step + 1] + targets[group_starts]
            degrees = np.diff(group_starts, append=len(targets))
            log_weights = forward[origins] + scores[pieces]
            log_max = np.maximum.reduceat(log_weights, group_starts)
            weights = np.exp(log_weights - np.repeat(log_max, degrees))
            forward[nodes], in_degree[nodes] = (
                log_max + np.log(np.add.reduceat(weights, group_starts)),
                degrees,
            )
            edges.append(
                (origins, pieces, np.rint(weights * _BEST_EDGE_WEIGHT).astype(np.int64))
            )

        ends = np.empty(len(order), np.int64)
        ends[order] = first_node[lengths[order]] + np.arange(len(order))
        origins, pieces, edge_weights = map(np.concatenate, zip(*edges))
        return Lattice(
            ends,
            lengths_to_offsets(in_degree),
            origins,
            pieces,
            lengths_to_offsets(edge_weights),
        )


def _sample_edges(
    lattice: Lattice, nodes: np.ndarray, random_bits: np.ndarray
) -> np.ndarray:
    """Sample one incoming edge per node by inverse CDF, given a 64-bit random value for each."""
    edges = lattice.first_edge[nodes]
    low = lattice.tickets[edges]
    high = lattice.tickets[lattice.first_edge[nodes + 1]]
    thresholds = low + ((random_bits >> 32).view(np.int64) * (high - low) >> 32)
    pending = np.flatnonzero(thresholds >= lattice.tickets[edges + 1])
    while len(pending):
        edges[pending] += 1
        pending = pending[thresholds[pending] >= lattice.tickets[edges[pending] + 1]]
    return edges
