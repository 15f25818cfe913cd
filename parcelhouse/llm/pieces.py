"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model is compiled into three components: the normaliser; a lexicon, which is a trie from bytes to pieces
with a fallback arc for every byte; and a weight function conditioned on the previous piece. Composing a
text with them produces a lattice, whose shortest path in the tropical semiring is the encoding.

A unigram model weights each piece by its negated score. BPE has no such weights, but a sequence of pieces
is the BPE encoding if and only if BPE preserves every adjacent pair (Berglund and van der Merwe, 2023).
Those pairs get weight 0 and all others infinity, so the only finite-cost path matches the BPE merge result.
"""

import math
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets
from parcelhouse.llm.piece_model import PieceType, Piece, PieceModel
from parcelhouse.llm.workers import (
    unflatten_bytes,
    flatten_bytes,
    apply_text_udf,
    prepare_workers,
)

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

_END_OF_SEGMENT, _SYMBOLS = 256, 257
_NO_STATE = _NO_PIECE = -1

# Sized so that a batch's lattices fit in the CPU cache.
_SEGMENT_BATCH_SIZE = 8192

# Approximate cost of one vectorised step over all lattices, relative to a scalar step over a single lattice.
_VECTORIZED_STEP_COST = 16
_SHORT_SEGMENT_LENGTH = 256


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode the full `text` of each row, returning `doc_id`, the piece `ids`, their count `n_tokens`, and
    whether decoding reproduces the text (`round_trip`).

    Null and empty texts produce no ids. A literal U+2581 decodes to a space, matching SentencePiece.
    Duplicate rows and null document ids are preserved, other columns are ignored, and empty input produces
    empty output. Does not shuffle.
    """
    broadcast_transducer = docs.sparkSession.sparkContext.broadcast(
        PieceTransducer(model)
    )

    def encode_batch(texts: pa.StringArray) -> pa.Array:
        ids = broadcast_transducer.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(broadcast_transducer.value.decode(ids), texts)],
            ["ids", "round_trip"],
        )

    return_type = pa.struct({"ids": pa.list_(pa.int32()), "round_trip": pa.bool_()})
    encoded = docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, "text", encode_batch, return_type).alias(
            "it"
        ),
    )
    return encoded.select(
        "doc_id",
        "it.ids",
        F.size("it.ids").cast("bigint").alias("n_tokens"),
        "it.round_trip",
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the `ids` of each row, returning `doc_id` and `text`.

    Null lists and control pieces decode to an empty string, null and unknown ids decode to `UNKNOWN_TEXT`,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    prepare_workers(encoded.sparkSession)
    broadcast_transducer = encoded.sparkSession.sparkContext.broadcast(
        PieceTransducer(model)
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        return broadcast_transducer.value.decode(ids)

    return encoded.select(
        "doc_id", F.arrow_udf(decode_batch, "string")("ids").alias("text")
    )


class PieceTransducer:
    """A compiled SentencePiece model. Lexicon arcs match plain spaces in place of `SPACE_MARK`."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._spellings = [_piece_to_bytes(piece) for piece in model.pieces]
        self._sizes = np.array([len(piece_bytes) for piece_bytes in self._spellings])
        self._costs = np.array([-piece.score for piece in model.pieces])
        self._merge_scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        self._fallback_cost = np.abs(self._costs).max() + 10

        self._byte_pieces = np.zeros(256, np.int32)
        self._inside_a_piece = np.zeros(256 * 256, bool)
        self._arcs: dict[int, int] = {}
        final_states = {}
        for piece_id, (piece, piece_bytes) in enumerate(
            zip(model.pieces, self._spellings)
        ):
            if piece.kind == PieceType.BYTE:
                self._byte_pieces[piece_bytes[0]] = piece_id
            elif piece.kind == PieceType.NORMAL:
                state = 0
                for byte in piece_bytes:
                    state = self._arcs.setdefault(
                        state * _SYMBOLS + byte, len(self._arcs) + 1
                    )
                final_states[state] = piece_id
                self._inside_a_piece[
                    [left << 8 | right for left, right in pairwise(piece_bytes)]
                ] = True
        self._piece_at = np.full(len(self._arcs) + 1, _NO_PIECE)
        self._piece_at[list(final_states)] = list(final_states.values())

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of piece ids.

        Two bytes that are never adjacent within a piece always have a token boundary between them. Texts are
        split at these boundaries, and the segments are deduplicated so that each is searched only once.
        """
        data, offsets = flatten_bytes(self._normalised(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = unflatten_bytes(data, boundaries).dictionary_encode()
        batch_starts = range(0, len(segments.dictionary) + 1, _SEGMENT_BATCH_SIZE)
        batch_paths = [
            self._search(segments.dictionary.slice(start, _SEGMENT_BATCH_SIZE))
            for start in batch_starts
        ]
        paths = pa.concat_arrays(batch_paths).take(segments.indices)
        return pa.ListArray.from_arrays(
            paths.offsets.take(np.searchsorted(boundaries, offsets)), paths.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of piece ids to text by applying the inverse transduction."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._sizes)), flat_ids, len(self._sizes)
        )
        data, offsets = flatten_bytes(self._spelling_table.take(flat_ids))
        texts = unflatten_bytes(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        ).to_pylist()
        prefix = b" " if self._model.adds_dummy_prefix else b""
        return pa.array(
            [text.removeprefix(prefix).decode(errors="replace") for text in texts],
            pa.string(),
        )

    def _normalised(self, texts: pa.StringArray) -> pa.StringArray:
        if self._model.removes_extra_spaces:
            texts = pc.replace_substring_regex(
                pc.utf8_ltrim(pc.utf8_rtrim(texts, f" {SPACE_MARK}"), " "), "  +", " "
            )
        if self._model.adds_dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _search(self, segments: pa.BinaryArray) -> pa.ListArray:
        """Find each segment's shortest path. Long outliers, such as a run of one letter, use the scalar search."""
        lengths = pc.binary_length(segments).to_numpy()
        is_long = lengths > max(
            lengths.sum() / _VECTORIZED_STEP_COST, _SHORT_SEGMENT_LENGTH
        )
        batch_paths = self._shortest_paths(segments.filter(~is_long))
        scalar_paths = pa.array(
            [
                self._shortest_path(segment)
                for segment in segments.filter(is_long).to_pylist()
            ],
            batch_paths.type,
        )
        return pa.concat_arrays([batch_paths, scalar_paths]).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )

    def _shortest_path(self, segment: bytes) -> list[int]:
        """Run Viterbi search on one lattice. Each partial trie match tracks its starting cost and previous piece."""
        is_valid_pair = lru_cache(2**16)(self._merging_keeps)
        byte_pieces = self._byte_pieces.tolist()
        piece_at = self._piece_at.tolist()
        costs = self._costs.tolist()
        sizes = self._sizes.tolist()

        def get_weight(previous: int, piece: int) -> float:
            if not self._model.is_bpe:
                return costs[piece]
            return 0.0 if is_valid_pair(previous * len(sizes) + piece) else math.inf

        cost = 0.0
        last_piece = array("i", byte_pieces[:1])
        matches = []
        for byte in segment:
            candidates = [(0, cost, last_piece[-1]), *matches]
            matches = []
            cost = cost + float(self._fallback_cost)
            best_piece = byte_pieces[byte]
            for state, start_cost, previous in candidates:
                if (
                    state := self._arcs.get(state * _SYMBOLS + byte, _NO_STATE)
                ) == _NO_STATE:
                    continue
                matches.append((state, start_cost, previous))
                if (piece := piece_at[state]) != _NO_PIECE and (
                    total_cost := start_cost + get_weight(previous, piece)
                ) <= cost:
                    cost, best_piece = total_cost, piece
            last_piece.append(best_piece)

        path, node = [], len(segment)
        while node:
            path.append(last_piece[node])
            node -= sizes[path[-1]]
        return path[::-1]

    def _shortest_paths(self, segments: pa.BinaryArray) -> pa.ListArray:
        """Run vectorised Viterbi search on all segments, one byte per step. A lattice node precedes each symbol."""
        data, offsets = flatten_bytes(segments)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_OF_SEGMENT)
        node_offsets = offsets + np.arange(len(offsets))
        lengths = np.diff(offsets)
        # Initialise the previous piece to a fallback byte, since any piece may follow one.
        cost = np.zeros(len(symbols))
        last_piece = np.full(len(symbols), self._byte_pieces[0])

        nodes = node_offsets[:-1]
        starts = ends = state = np.empty(0, np.int64)
        while len(nodes := nodes[symbols[nodes] != _END_OF_SEGMENT]):
            starts = np.concatenate([nodes, starts])
            ends = np.concatenate([nodes, ends])
            state = self._next_states[
                np.concatenate([np.zeros_like(nodes), state]) * _SYMBOLS + symbols[ends]
            ]
            active = np.flatnonzero(state != _NO_STATE)
            starts = starts[active]
            ends = ends[active] + 1
            state = state[active]

            cost[nodes + 1] = cost[nodes] + self._fallback_cost
            last_piece[nodes + 1] = self._byte_pieces[symbols[nodes]]
            arcs = np.flatnonzero(self._piece_at[state] != _NO_PIECE)
            source = starts[arcs]
            target = ends[arcs]
            piece = self._piece_at[state[arcs]]
            total_cost = cost[source] + self._weights(last_piece[source], piece)
            np.minimum.at(cost, target, total_cost)
            best_arcs = np.flatnonzero(total_cost == cost[target])
            last_piece[target[best_arcs]] = piece[best_arcs]
            nodes = nodes + 1

        on_path = np.zeros(len(symbols), bool)
        nodes = node_offsets[1:] - 1
        remaining = lengths
        while len(nodes):
            on_path[nodes] = True
            step = self._sizes[last_piece[nodes]]
            nodes = (nodes - step)[remaining > step]
            remaining = (remaining - step)[remaining > step]
        path_nodes = np.flatnonzero(on_path)
        return pa.ListArray.from_arrays(
            np.searchsorted(path_nodes, node_offsets), last_piece[path_nodes]
        )

    def _weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if not self._model.is_bpe:
            return self._costs[pieces]
        return np.where(
            self._may_follow[previous.astype(np.int64) * len(self._sizes) + pieces],
            0.0,
            math.inf,
        )

    def _merging_keeps(self, pair_key: int) -> bool:
        """Return whether running BPE on the concatenated text of two pieces reproduces the same pair."""
        pieces = (
            self._model.pieces[piece_id]
            for piece_id in divmod(pair_key, len(self._sizes))
        )
        expected = [piece.text for piece in pieces if piece.kind == PieceType.NORMAL]
        tokens = list("".join(expected))
        while True:
            scores = [
                self._merge_scores.get(left + right, -math.inf)
                for left, right in pairwise(tokens)
            ]
            if max(scores, default=-math.inf) == -math.inf:
                return tokens == expected
            merge_index = scores.index(max(scores))
            tokens[merge_index : merge_index + 2] = [
                tokens[merge_index] + tokens[merge_index + 1]
            ]

    @cached_property
    def _next_states(self) -> "_LazyTable":
        return _LazyTable(lambda arc: self._arcs.get(arc, _NO_STATE), np.int32, bits=19)

    @cached_property
    def _may_follow(self) -> "_LazyTable":
        return _LazyTable(self._merging_keeps, np.bool_, bits=22)

    @cached_property
    def _spelling_table(self) -> pa.BinaryArray:
        return pa.array([*self._spellings, UNKNOWN_TEXT.encode()], pa.binary())


class _LazyTable:
    """A direct-mapped cache with 2^`bits` slots and vectorised lookups for a function of integer keys."""

    def __init__(self, compute: Callable[[int], int], kind: type, bits: int):
        self._compute = compute
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(2**bits, -1)
        self._values = np.zeros(2**bits, kind)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self._shift).view(np.int64)
        values = self._values[slots]
        if len(misses := np.flatnonzero(self._keys[slots] != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values[misses] = np.array(
                [self._compute(key) for key in new_keys.tolist()]
            )[inverse]
            to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
            self._keys[slots[to_cache]], self._values[slots[to_cache]] = (
                keys[to_cache],
                values[to_cache],
            )
        return values


def _piece_to_bytes(piece: Piece) -> bytes:
    match piece.kind:
        case PieceType.BYTE:
            return bytes([int(piece.text.strip("<>"), 16)])
        case PieceType.UNKNOWN:
            return UNKNOWN_TEXT.encode()
        case PieceType.CONTROL:
            return b""
    return piece.text.replace(SPACE_MARK, " ").encode()
