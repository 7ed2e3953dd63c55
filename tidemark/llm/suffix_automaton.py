"""Build suffix automata, which accept exactly the substrings of a text, and parse with them.

See Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.batches import lengths_to_offsets

LANE_BYTES = 512

# Pads the unused end of a lane. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"


def build_automaton(text: bytes) -> np.ndarray:
    """Return the transitions as three rows: state, byte and next state. The initial state is 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3).T.copy()


class Lanes:
    """Texts split into fixed-size chunks (lanes), so one vectorized lookup advances them all."""

    def __init__(self, texts: list[bytes], lane_bytes: int = LANE_BYTES):
        padded = [text + _PADDING * (-len(text) % lane_bytes) for text in texts]
        self._steps = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, lane_bytes).T.copy()
        )
        self._first_lanes = lengths_to_offsets(
            [len(text) // lane_bytes for text in padded]
        )
        self._continues = ~np.isin(
            np.arange(self._first_lanes[-1] + 1), self._first_lanes
        )

    def count_phrases(self, transitions: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each text.

        A phrase is extended while the automaton accepts it, and the first rejected byte starts the
        next phrase. A byte missing from the automaton's text is a phrase by itself.

        Parses that start at different offsets synchronize quickly, so speculatively parsing the
        tail of each lane nearly always predicts the start state of the next. The few mispredicted
        lanes are reparsed sequentially.
        """
        table, byte_columns, boundary_row = _build_parsing_table(transitions)

        def parse_lanes(
            row_offsets: np.ndarray, steps: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            phrase_counts = np.zeros_like(row_offsets)
            for step in steps:
                entries = table.take(row_offsets + byte_columns.take(step))
                phrase_counts += entries & 1
                row_offsets = entries >> 1
            return phrase_counts, row_offsets

        initial_rows = np.full(self._steps.shape[1], boundary_row, np.int32)
        is_continuation = self._continues
        _, predicted_end_rows = parse_lanes(
            initial_rows, self._steps[len(self._steps) * 3 // 4 :]
        )
        start_rows = np.where(
            is_continuation[:-1], np.roll(predicted_end_rows, 1), initial_rows
        )
        phrase_counts, end_rows = parse_lanes(start_rows, self._steps)
        entries = memoryview(table)
        for lane in (
            np.flatnonzero(is_continuation[1:] & (end_rows != predicted_end_rows)) + 1
        ):
            while is_continuation[lane] and start_rows[lane] != end_rows[lane - 1]:
                row, count = int(end_rows[lane - 1]), 0
                for column in byte_columns[self._steps[:, lane]].tolist():
                    row, starts_phrase = divmod(entries[row + column], 2)
                    count += starts_phrase
                start_rows[lane], end_rows[lane], phrase_counts[lane] = (
                    end_rows[lane - 1],
                    row,
                    count,
                )
                lane += 1
        return np.diff(lengths_to_offsets(phrase_counts)[self._first_lanes])


def _build_parsing_table(transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a flat transition table, its byte-to-column map and the phrase boundary row offset.

    The table has one row per state. Each entry is the next state's row offset shifted left by one
    bit, with the low bit set if the byte starts a phrase.
    """
    states, symbols, targets = transitions
    alphabet = np.flatnonzero(np.bincount(symbols, minlength=256))
    byte_columns = np.ones(256, np.int32)
    width = len(alphabet) + 2
    byte_columns[ord(_PADDING)], byte_columns[alphabet] = 0, np.arange(2, width)
    boundary_state = int(targets.max(initial=0)) + 1
    restart_row = np.full(width, 2 * boundary_state * width + 1, np.int32)
    restart_row[byte_columns[symbols[states == 0]]] = (
        2 * targets[states == 0] * width + 1
    )
    restart_row[0] -= 1
    table = np.tile(restart_row, boundary_state + 1)
    table[states * width + byte_columns[symbols]] = 2 * targets * width
    return table, byte_columns, boundary_state * width
