"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987).

While scanning a text, the automaton tracks the longest word sequence that ends at the current word
and occurs in some item. A *window* is an n-gram of an item long enough to count as contamination.
Each distinct window is stored as a *mark* on the state it reaches, and the marks ending at the same
word form a linked list from longest to shortest. The automaton is one Arrow row of flat arrays.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tidepanel.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    find_sorted,
    sizes_to_offsets,
    split_words,
)

AUTOMATON_SCHEMA = pa.schema(
    {
        "vocabulary": pa.list_(pa.binary()),
        # Length of the shortest window starting with each word, then the bigrams of all items.
        "shortest_window": pa.list_(pa.int32()),
        "word_pairs": pa.list_(pa.int64()),
        # Per-state arrays, then per-edge arrays sorted by state and word.
        "length": pa.list_(pa.int32()),
        "link": pa.list_(pa.int32()),
        "first_mark": pa.list_(pa.int32()),
        "first_edge": pa.list_(pa.int32()),
        "edge_word": pa.list_(pa.int32()),
        "edge_target": pa.list_(pa.int32()),
        # Per-mark arrays, then each mark's items as indices into `item_ids`.
        "mark_length": pa.list_(pa.int32()),
        "next_mark": pa.list_(pa.int32()),
        "first_item": pa.list_(pa.int32()),
        "mark_items": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)
SPAN_TYPE = pa.struct(
    dict.fromkeys(["word_start", "word_end", "byte_start", "byte_end"], pa.int32())
)
MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)

_NONE = -1


class _AutomatonBuilder:
    """Incremental suffix automaton builder. State 0 represents the empty sequence."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.length = [0]
        self.link = [_NONE]

    def add(self, sequence: Sequence[int]) -> None:
        last = 0
        for word in sequence:
            if word in self.edges[last]:
                last = self._direct_target(last, word)
                continue
            state = last
            last = self._new({}, self.length[last] + 1, 0)
            while state != _NONE and word not in self.edges[state]:
                self.edges[state][word] = last
                state = self.link[state]
            if state != _NONE:
                self.link[last] = self._direct_target(state, word)

    def windows(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        """Yield the state for each window of `size` words in a previously added sequence."""
        state = 0
        for words_read, word in enumerate(sequence, 1):
            state = self.edges[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if words_read >= size:
                yield state

    def _direct_target(self, state: int, word: int) -> int:
        """Return the target of `word` from `state`, cloning it if longer sequences also end there."""
        target = self.edges[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new(
            dict(self.edges[target]), self.length[state] + 1, self.link[target]
        )
        self.link[target] = clone
        while state != _NONE and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _new(self, edges: dict[int, int], length: int, link: int) -> int:
        self.edges.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1


def build_automaton(items: pa.Table, get_window_size: Callable[[int], int]) -> pa.Table:
    """Compile `items` (item_id, text). `get_window_size` maps item length to window size."""
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    sequences = [
        words.codes[start:end].tolist()
        for start, end in itertools.pairwise(words.bounds)
    ]
    builder = _AutomatonBuilder()
    for sequence in sequences:
        builder.add(sequence)

    shortest_window = np.full(len(words.vocabulary), np.iinfo(np.int32).max)
    items_by_state: dict[int, dict[int, set[int]]] = defaultdict(dict)
    for item_index, sequence in enumerate(sequences):
        size = get_window_size(len(sequence))
        np.minimum.at(shortest_window, sequence[: len(sequence) - size + 1], size)
        for state in builder.windows(sequence, size):
            items_by_state[state].setdefault(size, set()).add(item_index)

    first_mark = [_NONE] * len(builder.link)
    mark_length, next_mark, mark_items = [], [], []
    for state in sorted(range(1, len(builder.link)), key=builder.length.__getitem__):
        first_mark[state] = first_mark[builder.link[state]]
        for size, item_indices in sorted(items_by_state.pop(state, {}).items()):
            mark_length.append(size)
            next_mark.append(first_mark[state])
            mark_items.append(list(item_indices))
            first_mark[state] = len(next_mark) - 1

    bigrams = {
        bigram for sequence in sequences for bigram in itertools.pairwise(sequence)
    }
    arrays = {
        "vocabulary": words.vocabulary.to_pylist(),
        "shortest_window": shortest_window.tolist(),
        "word_pairs": sorted(first << 32 | second for first, second in bigrams),
        "length": builder.length,
        "link": builder.link,
        "first_mark": first_mark,
        "first_edge": sizes_to_offsets(
            [len(edges) for edges in builder.edges]
        ).tolist(),
        "edge_word": [word for edges in builder.edges for word in sorted(edges)],
        "edge_target": [
            edges[word] for edges in builder.edges for word in sorted(edges)
        ],
        "mark_length": mark_length,
        "next_mark": next_mark,
        "first_item": sizes_to_offsets(
            [len(item_indices) for item_indices in mark_items]
        ).tolist(),
        "mark_items": [
            item_index for item_indices in mark_items for item_index in item_indices
        ],
        "item_ids": items["item_id"].to_pylist(),
    }
    return pa.Table.from_pylist([arrays], AUTOMATON_SCHEMA)


def match_texts(automata: pa.Table, texts: pa.Array, full_window_size: int) -> pa.Array:
    """Return a `MATCHES_TYPE` struct per text across all automata. Spans and items may overlap.

    A match of at least `full_window_size` words counts at its full length; a shorter one counts
    at the length of its window.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    results = [[word_count, 0, [], []] for word_count in np.diff(words.bounds).tolist()]
    for index in range(len(automata)):
        for text_index, longest_match, spans, item_ids in _Matcher(
            automata[index:]
        ).read(words, full_window_size):
            results[text_index][1] = max(results[text_index][1], longest_match)
            results[text_index][2] += spans
            results[text_index][3] += item_ids
    return pa.array(map(tuple, results), MATCHES_TYPE)


class _Matcher:
    """Matches texts against an automaton produced by `build_automaton`."""

    def __init__(self, automaton: pa.Table) -> None:
        self._arrays = {
            name: automaton[name][0].values for name in AUTOMATON_SCHEMA.names
        }
        self._numbers = {
            name: memoryview(array.to_numpy())
            for name, array in self._arrays.items()
            if pa.types.is_integer(array.type)
        }

    def read(
        self, words: TokenizedTexts, full_window_size: int
    ) -> Iterator[tuple[int, int, list, list[str]]]:
        """Yield (text index, longest match length, spans, item ids) for each matching text."""
        codes = words.coded_by(self._arrays["vocabulary"])
        hits_by_text = defaultdict(list)
        for start, end in self._promising_runs(codes, words.bounds):
            text_index = int(words.bounds.searchsorted(start, "right")) - 1
            for hit in self._walk(codes[start:end].tolist(), start):
                hits_by_text[text_index].append(hit)

        for text_index, hits in hits_by_text.items():
            text_offset = words.bounds[text_index]
            spans = [
                (
                    start - text_offset,
                    end - text_offset,
                    words.starts[start],
                    words.ends[end - 1],
                )
                for start, end in self._spans(hits)
            ]
            longest_match = max(
                (
                    match_length
                    if match_length >= full_window_size
                    else self._numbers["mark_length"][mark]
                )
                for _, match_length, mark in hits
            )
            yield text_index, longest_match, spans, self._items(hits)

    def _promising_runs(
        self, codes: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the (start, end) word ranges that could contain a window.

        A match cannot span a bigram that occurs in no item. The automaton restarts at such
        breaks, so ranges that are too short for a window can be skipped.
        """
        in_vocabulary = codes >= 0
        bigram_starts = np.flatnonzero(in_vocabulary[:-1] & in_vocabulary[1:])
        bigram_indices = find_sorted(
            np.asarray(self._numbers["word_pairs"]),
            codes[bigram_starts] << 32 | codes[bigram_starts + 1],
        )
        is_break = np.ones(len(codes) + 1, np.bool_)
        is_break[bigram_starts[bigram_indices >= 0] + 1] = False
        is_break[text_offsets] = True
        breaks = np.flatnonzero(is_break)

        starts = np.flatnonzero(in_vocabulary)
        run_ids = np.cumsum(is_break)[starts] - 1
        min_lengths = np.asarray(self._numbers["shortest_window"])[codes[starts]]
        run_ids = np.unique(run_ids[breaks[run_ids + 1] - starts >= min_lengths])
        return zip(breaks[run_ids].tolist(), breaks[run_ids + 1].tolist())

    def _walk(
        self, codes: Sequence[int], offset: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, longest match length, longest mark) for each word at which a window ends."""
        length, link, first_edge, edge_word, edge_target = (
            self._numbers[name]
            for name in ("length", "link", "first_edge", "edge_word", "edge_target")
        )
        first_mark, mark_length, next_mark = (
            self._numbers[name] for name in ("first_mark", "mark_length", "next_mark")
        )
        state = match_length = 0
        for end, word in enumerate(codes, offset + 1):
            # State 0 has an edge for every vocabulary word, so this loop always terminates.
            while True:
                edges_end = first_edge[state + 1]
                edge = bisect_left(edge_word, word, first_edge[state], edges_end)
                if edge < edges_end and edge_word[edge] == word:
                    break
                state = link[state]
                match_length = length[state]
            state = edge_target[edge]
            match_length = match_length + 1
            mark = first_mark[state]
            while mark != _NONE and mark_length[mark] > match_length:
                mark = next_mark[mark]
            if mark != _NONE:
                yield end, match_length, mark

    def _spans(self, hits: Sequence[tuple[int, int, int]]) -> list[tuple[int, int]]:
        spans: list[tuple[int, int]] = []
        for end, _, mark in hits:
            start = end - self._numbers["mark_length"][mark]
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
        return spans

    def _items(self, hits: Sequence[tuple[int, int, int]]) -> list[str]:
        first_item = self._numbers["first_item"]
        seen_marks = {_NONE}
        item_indices = set()
        for _, _, mark in hits:
            while mark not in seen_marks:
                seen_marks.add(mark)
                item_indices.update(
                    self._numbers["mark_items"][first_item[mark] : first_item[mark + 1]]
                )
                mark = self._numbers["next_mark"][mark]
        item_ids = self._arrays["item_ids"].take(pa.array(item_indices, pa.int64()))
        return item_ids.drop_null().to_pylist()
