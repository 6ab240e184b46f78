"""Cutting texts into the pieces that a byte-level BPE tokenizer encodes one by one.

The tokenizer's split pattern is compiled into a deterministic transducer with
twelve states, whose transitions say where a piece begins. All texts of a
block lie in one buffer, which is cut into equal chunks anywhere. Every
chunk's map from start state to end state is found side by side; a parallel
prefix scan composes the maps and so gives the state in which each chunk
really starts. A very long text costs no more than many short ones.

The pattern: ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bizlens.llm.words import ByteHasher, blocks, text_bytes

# symbols: letters that can end a contraction are told apart; REST continues a character
LETTER, SINGLE, BEFORE_E, L, E, NUMBER, OTHER, APOSTROPHE, SPACE, BLANK, STOP, REST = range(12)
# states: what the last bytes were; RUN_* are two or more blanks, by whether the last is a space
(START, LETTERS, NUMBERS, OTHERS, ONE_SPACE, RUN_SPACE, ONE_BLANK, RUN_BLANK, QUOTE, QUOTE_RV, QUOTE_L,
 CONTRACTED) = range(12)
#: Outputs: a piece begins at this byte, at the byte before, or at both.
HERE, BEFORE = 1, 2

_BEGINS = {LETTER: LETTERS, SINGLE: LETTERS, BEFORE_E: LETTERS, L: LETTERS, E: LETTERS, NUMBER: NUMBERS,
           OTHER: OTHERS, APOSTROPHE: QUOTE, SPACE: ONE_SPACE, BLANK: ONE_BLANK, STOP: START}


def _step(state: int, symbol: int) -> tuple[int, int]:
    """(next state, output) of the split pattern's transducer."""
    begins = _BEGINS.get(symbol)
    attached = OTHERS if symbol == APOSTROPHE else begins
    if symbol == REST:
        return state, 0
    if symbol == STOP:
        if state in (QUOTE_RV, QUOTE_L):
            return START, HERE | BEFORE
        return START, HERE
    if state in (LETTERS, NUMBERS) and begins == state:
        return state, 0
    if state in (OTHERS, QUOTE) and symbol in (OTHER, APOSTROPHE):
        return OTHERS, 0
    if state in (ONE_SPACE, RUN_SPACE, ONE_BLANK, RUN_BLANK):
        if symbol in (SPACE, BLANK):
            return (RUN_SPACE if symbol == SPACE else RUN_BLANK), 0
        return {ONE_SPACE: (attached, 0), RUN_SPACE: (attached, BEFORE),
                ONE_BLANK: (begins, HERE), RUN_BLANK: (begins, HERE | BEFORE)}[state]
    if state == QUOTE and symbol in (SINGLE, BEFORE_E, L):
        return {SINGLE: CONTRACTED, BEFORE_E: QUOTE_RV, L: QUOTE_L}[symbol], 0
    if state in (QUOTE_RV, QUOTE_L):
        if symbol == (E if state == QUOTE_RV else L):
            return CONTRACTED, 0
        after, output = _step(LETTERS, symbol)  # no contraction: the letter began a piece of its own
        return after, output | BEFORE
    return begins, HERE


_TABLE = np.array([[_step(state, symbol) for symbol in range(12)] for state in range(12)], dtype=np.uint8)
_NEXT, _OUTPUT = _TABLE[:, :, 0].ravel() * np.uint8(12), _TABLE[:, :, 1].ravel()


def _symbol(character: str) -> int:
    if character in " '":
        return SPACE if character == " " else APOSTROPHE
    if character in "\t\n\v\f\r":
        return BLANK
    for letters, symbol in (("stmd", SINGLE), ("rv", BEFORE_E), ("l", L), ("e", E)):
        if character in letters:
            return symbol
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(character)[0], OTHER)


#: Code points below this are classed here; texts with others are left to the tokenizer's own library.
PLAIN = 0x280
_OF_POINT = np.array([_symbol(chr(c)) for c in range(PLAIN)], dtype=np.uint8)
_OF_BYTE = np.concatenate([_OF_POINT[:128], np.full(64, REST), np.full(64, OTHER)]).astype(np.uint8)
_OF_BYTE[255] = STOP  # not a byte of UTF-8; stands between texts


@dataclass
class Pieces:
    """Pieces of consecutive texts: text ``i`` owns pieces ``bounds[i]`` to ``bounds[i + 1]``.

    ``plain`` is False for texts that must be left to the library; their pieces don't count.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    plain: np.ndarray


def piece_starts(symbols: np.ndarray, chunk: int = 1024) -> np.ndarray:
    """Where pieces begin in a buffer of symbols that starts a text."""
    n = len(symbols)
    count = -(-n // chunk)
    steps = np.full(count * chunk, REST, dtype=np.uint8)
    steps[:n] = symbols
    steps = np.ascontiguousarray(steps.reshape(count, chunk).T)
    # each chunk's map from start state to end state; states are kept times twelve, as row offsets
    maps = np.repeat(np.arange(0, 144, 12, dtype=np.uint8)[:, None], count, axis=1)
    for k, step in enumerate(steps):
        maps = _NEXT[maps + step]
        # once every start state has led to the same state, one row stands for all
        if k % 32 == 31 and len(maps) > 1 and (maps == maps[0]).all():
            maps = maps[:1]
    maps = np.broadcast_to(maps, (12, count)).copy()
    # prefix scan: afterwards a chunk's map leads from the buffer's start to the chunk's end
    reach = 1
    while reach < count:
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], (maps[:, :-reach] // 12).astype(np.intp), axis=0)
        reach *= 2
    state = np.concatenate(([np.uint8(START * 12)], maps[START, :-1]))
    outputs = np.empty_like(steps)
    for k, step in enumerate(steps):
        at = state + step
        outputs[k] = _OUTPUT[at]
        state = _NEXT[at]
    outputs = outputs.T.ravel()[:n]
    begins = outputs & HERE != 0
    begins[:-1] |= outputs[1:] & BEFORE != 0
    return begins


def pieces_of(column: pa.Array | pa.ChunkedArray, special: tuple[str, ...] = ()) -> Iterator[Pieces]:
    """The pieces of all texts, a block of texts at a time. Texts with a ``special`` string aren't plain."""
    data, bounds = text_bytes(column)
    for first, last in blocks(bounds):
        own = bounds[first:last + 1] - bounds[first]
        n = last - first
        # a stop after each text
        block = np.full(own[-1] + n, 255, dtype=np.uint8)
        text = np.ones(len(block), dtype=bool)
        edges = own + np.arange(n + 1)
        text[edges[1:] - 1] = False
        block[text] = data[bounds[first]:bounds[last]]
        symbols = _OF_BYTE[block]
        lead = np.flatnonzero((block >= 0xC2) & (block < 0xCA))
        point = (block[lead].astype(np.int64) & 31) << 6 | block[lead + 1] & 63
        symbols[lead] = _OF_POINT[point]
        odd = np.concatenate([np.flatnonzero((block >= 0xCA) & (block < 255)), lead[(point == 0x85) | (point == 0xA0)]])
        raw = block.tobytes()
        for word in special:
            at = raw.find(word.encode())
            while at >= 0:
                odd = np.append(odd, at)
                at = raw.find(word.encode(), at + 1)
        plain = np.ones(n, dtype=bool)
        plain[np.searchsorted(edges, odd, side="right") - 1] = False
        begins = np.flatnonzero(piece_starts(symbols))
        ends = np.append(begins[1:], len(block))
        real = symbols[begins] != STOP
        begins, ends = begins[real], ends[real]
        yield Pieces(first, block, begins, ends, np.searchsorted(begins, edges), ByteHasher(block).ranges(begins, ends), plain)
