"""Best and N-best segmentation of texts over a SentencePiece lattice.

Lattice nodes are byte offsets, and each occurrence of a vocabulary piece is an edge. A forward
Viterbi pass computes the minimum cost to every node. A backward A* search from the end of a text
uses those costs as its heuristic. Because the heuristic is exact, the search yields paths in cost
order without expanding any others (Nagata 1994; Kudo 2018).

Costs are negated scores in fixed point, so that ties are exact.
"""

from collections.abc import Iterator
from functools import cached_property
from heapq import heappop, heappush
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from musterroll.llm.tasks import unflatten_bytes, flatten_bytes

COST_UNIT = 2.0**-20
UNREACHABLE = 1 << 62

_SPACE_MARK = "▁"
_PRIVATE_USE = 0xF0000


class Vocabulary:
    """A SentencePiece vocabulary, with the whitespace marker replaced by plain spaces.

    A unigram model's scores are log probabilities and are used directly. A BPE model stores only
    its merge order, so piece probabilities are derived from rank using Zipf's law.
    """

    def __init__(self, model_file: bytes) -> None:
        model = self._model = SentencePieceProcessor(model_proto=model_file)
        self.unknown_id = model.unk_id()
        self.byte_ids = np.full(256, -1, np.int32)
        surfaces, pieces = [], {}
        for piece_id in range(len(model)):
            name = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(name[3:-1]))
                self.byte_ids[surfaces[-1][0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(name.replace(_SPACE_MARK, " ").encode())
                if not model.is_unused(piece_id):
                    pieces[surfaces[-1]] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""
        self.pieces = pieces
        self.words_are_separate = not any(
            b" " in piece.lstrip(b" ") for piece in pieces
        )

        ids = list(pieces.values())
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, stable=True)))
            scores = np.log(zipf_weights / zipf_weights.sum())
        # As in SentencePiece, unknown and byte fallback pieces score 10 below the minimum score.
        self.costs = np.full(len(model), round((10 - scores.min()) / COST_UNIT))
        self.costs[ids] = np.rint(-scores / COST_UNIT)

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The trie's transition table and the piece id of each state (-1 if none).

        Transitions are indexed by ``256 * state + byte``; zero means no transition.
        """
        states = {b"": 0}
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                states.setdefault(piece[:length], len(states))
        transitions = np.zeros(256 * len(states), np.int32)
        for prefix, state in states.items():
            if prefix:
                transitions[256 * states[prefix[:-1]] + prefix[-1]] = state
        return transitions, np.array(
            [self.pieces.get(prefix, -1) for prefix in states], np.int32
        )

    def normalise(self, text: str) -> bytes:
        """Apply the model's normaliser, preserving literal whitespace markers in the text."""
        if _SPACE_MARK not in text:
            return self._model.normalize(text).replace(_SPACE_MARK, " ").encode()
        used_chars = set(text)
        placeholder = next(
            char for char in map(chr, count(_PRIVATE_USE)) if char not in used_chars
        )
        normalised = self.normalise(text.replace(_SPACE_MARK, placeholder))
        return normalised.replace(placeholder.encode(), _SPACE_MARK.encode())

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids. Null or out-of-vocabulary ids map to the unknown piece."""
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self.unknown_id,
        )
        content, offsets = flatten_bytes(self._surfaces.take(valid_ids))
        ends = np.cumsum(np.append(0, ids.value_lengths().fill_null(0)))
        texts = unflatten_bytes(content, offsets[ends]).to_pylist()
        return [
            text.removeprefix(self._prefix).decode(errors="replace") for text in texts
        ]


class Lattice:
    """Concatenated lattices for a batch of normalised texts, with precomputed forward costs."""

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array) -> None:
        content, self._bounds = flatten_bytes(texts)
        self._starts, self._ends, self._ids = _build_edges(
            vocabulary, content, self._bounds
        )
        self._costs = vocabulary.costs[self._ids]
        self._forward = _viterbi(self._starts, self._ends, self._costs, len(content))

    def best_paths(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each text's best piece ids, their cost, and the margin to the second-best path."""
        num_nodes = len(self._forward)
        edges = np.arange(len(self._ids))
        slack = self._forward[self._starts] + self._costs - self._forward[self._ends]
        backpointers = np.full(num_nodes, -1)
        np.maximum.at(backpointers, self._ends[slack == 0], edges[slack == 0])
        slack[backpointers[backpointers >= 0]] = UNREACHABLE
        min_slack = np.full(num_nodes, UNREACHABLE)
        np.minimum.at(min_slack, self._ends, slack)

        on_path = np.zeros(num_nodes, bool)
        on_path[0] = True
        frontier = self._bounds
        while len(frontier := frontier[~on_path[frontier]]):
            on_path[frontier] = True
            frontier = self._starts[backpointers[frontier]]
        path = np.flatnonzero(on_path)[1:]
        offsets = np.searchsorted(path, self._bounds, side="right")
        margins = np.full(len(offsets) - 1, UNREACHABLE)
        text_indices = np.repeat(np.arange(len(margins)), np.diff(offsets))
        np.minimum.at(margins, text_indices, min_slack[path])
        ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._ids[backpointers[path]]
        )
        return ids, np.diff(self._forward[self._bounds]), margins

    def paths(self, first: int, last: int) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield every path through the texts in ``[first, last)``, in ascending cost order.

        Each result holds the path's cost and the piece ids of each text. Ties are broken in favour
        of the partial path closest to completion, so they do not widen the search.
        """
        forward, bounds, in_edge_offsets, starts, ids, costs = self._tables
        origin, counter = bounds[first], count()
        queue = [(forward[bounds[last]], bounds[last], next(counter), 0, None)]
        while queue:
            _, node, _, cost, suffix = heappop(queue)
            if node > origin:
                for edge in range(in_edge_offsets[node], in_edge_offsets[node + 1]):
                    start, total = starts[edge], cost + costs[edge]
                    step = ids[edge], node, suffix
                    heappush(
                        queue,
                        (forward[start] + total, start, next(counter), total, step),
                    )
                continue
            path = [[] for _ in range(first, last)]
            text_index = 0
            while suffix:
                piece_id, end, suffix = suffix
                while end > bounds[first + text_index + 1]:
                    text_index += 1
                path[text_index].append(piece_id)
            yield cost, path

    @cached_property
    def _tables(self) -> list[list[int]]:
        order = np.argsort(self._ends, stable=True)
        in_edge_offsets = np.searchsorted(
            self._ends[order], np.arange(len(self._forward) + 1)
        )
        edges = self._starts[order], self._ids[order], self._costs[order]
        return [
            table.tolist()
            for table in (self._forward, self._bounds, in_edge_offsets, *edges)
        ]


def _build_edges(
    vocabulary: Vocabulary, content: np.ndarray, bounds: np.ndarray
) -> list[np.ndarray]:
    """Build the lattice edges by traversing the trie from all character offsets at once.

    A character with no piece of its own falls back to byte pieces, or else to the unknown piece.
    """
    transitions, state_to_piece = vocabulary.trie
    char_starts = np.flatnonzero(content & 0xC0 != 0x80)
    char_ends = np.append(char_starts, len(content))[1:]
    is_text_end = np.zeros(len(content) + 1, bool)
    is_text_end[bounds] = True

    edges = []
    starts = char_starts
    states = np.zeros(len(char_starts), np.int32)
    for length in count(1):
        if not len(starts):
            break
        ends = starts + length
        states = transitions[256 * states + content[ends - 1]]
        piece_ids = state_to_piece[states]
        matched = np.flatnonzero(piece_ids >= 0)
        edges.append((starts[matched], ends[matched], piece_ids[matched]))
        active = np.flatnonzero((states > 0) & ~is_text_end[ends])
        starts, states = starts[active], states[active]

    nearest_end = np.zeros(len(content), np.int64)
    for starts, ends, _ in reversed(edges):
        nearest_end[starts] = ends
    missing = nearest_end[char_starts] != char_ends
    if vocabulary.byte_ids.min() >= 0:
        starts = np.flatnonzero(np.repeat(missing, char_ends - char_starts))
        edges.append((starts, starts + 1, vocabulary.byte_ids[content[starts]]))
    else:
        unknown_ids = np.full(missing.sum(), vocabulary.unknown_id, np.int32)
        edges.append((char_starts[missing], char_ends[missing], unknown_ids))
    return [np.concatenate(column) for column in zip(*edges)]


def _viterbi(
    starts: np.ndarray, ends: np.ndarray, costs: np.ndarray, size: int
) -> np.ndarray:
    """Compute the minimum cost from node zero to every node.

    Nodes that no edge spans are cut points, which every path must visit. The segments between them
    are solved together, one byte of depth at a time, and their costs are then accumulated.
    """
    max_end = np.arange(size + 1)
    np.maximum.at(max_end, starts + 1, ends)
    is_cut_point = np.maximum.accumulate(max_end) == np.arange(size + 1)
    cut_points = np.flatnonzero(is_cut_point)
    segment_ids = np.cumsum(is_cut_point) - 1

    depths = ends - cut_points[segment_ids[starts]]
    depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
    order = np.argsort(depths, stable=True)
    sources = np.where(is_cut_point[starts], 0, starts)[order]
    ends = ends[order]
    costs = costs[order]
    min_costs = np.full(size + 1, UNREACHABLE)
    min_costs[0] = 0
    for low, high in pairwise(np.cumsum(np.bincount(depths)).tolist()):
        np.minimum.at(
            min_costs, ends[low:high], min_costs[sources[low:high]] + costs[low:high]
        )
    min_costs[1:] += np.cumsum(min_costs[cut_points])[segment_ids[:-1]]
    return min_costs
