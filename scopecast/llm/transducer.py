"""A byte-pair tokenizer compiled to a finite-state transducer.

A byte-pair vocabulary splits a run of letters, a digit or a run of signs in one way only,
and two neighbouring tokens of that split depend on nothing but each other.  So reading a
run byte by byte needs a finite memory: the places where a token that is still open may
have begun, each with the token before it and the number of tokens up to it.  These
memories are the states of a deterministic transducer.  A transition gives out the number
of tokens that no later byte can take back, and the last byte of a run gives out the rest.
States and transitions are compiled when a text first needs them.

Texts are cut into chunks that all advance together, one byte per step.  Most chunks
begin where a run begins.  A run longer than a chunk is cut inside, and what such a
chunk does depends on the state before it: its map from states to states and counts is
worked out for all states that can occur there.  A prefix scan composes the maps of all
chunks in a logarithmic number of steps.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

CHUNK = 128
LONG_RUN = 8192
BLOCK = 128
PIECE = 1_000_000
# A worker that has compiled more states starts afresh, which bounds its memory.
MOST_STATES = 300_000
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
END = 256  # added to the last byte of a run
NEVER = 1 << 60
UNKNOWN, SPACE, LETTER, DIGIT, SIGN = 0, 1, 2, 3, 4
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class MergeRules:
    """Which tokens may stand side by side, and the tree of all tokens."""

    def __init__(self, spec: dict):
        vocabulary, ending = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.rank: dict[tuple[int, int], int] = {}
        self.left_edge: dict[int, list[tuple[int, int]]] = {}
        self.right_edge: dict[int, list[tuple[int, int]]] = {}
        spelled: dict[int, tuple[int, ...]] = {}
        for byte, letter in enumerate(byte_letters()):
            for symbol, name in ((byte, letter), (byte + END, letter + ending)):
                token = vocabulary[name]
                spelled[token] = (symbol,)
                self.left_edge[token] = self.right_edge[token] = [(token, NEVER)]
        self.child: dict[int, int] = {}
        self.token_at = [-1]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in spec["model"]["merges"]]
        self.rank.update(((a, b), k) for k, (a, b, _) in enumerate(merges))
        for token in spelled:
            self._add(token, spelled[token])
        for k, (a, b, token) in enumerate(merges):
            # The edge of a token while it grows, each with the merge that ends it.
            self.left_edge[token] = [*self.left_edge[a][:-1], (a, k), (token, NEVER)]
            self.right_edge[token] = [*self.right_edge[b][:-1], (b, k), (token, NEVER)]
            spelled[token] = spelled[a] + spelled[b]
            if not self._merges(a, b, but=k):
                self._add(token, spelled[token])
        self.parents = {key >> 9 for key in self.child}
        self.sizes = np.zeros(max(spelled) + 1, "i4")
        self.sizes[list(spelled)] = [len(s) for s in spelled.values()]
        self.known: dict[int, bool] = {}

    def _add(self, token: int, symbols: tuple[int, ...]) -> None:
        node = 0
        for s in symbols:
            node = self.child.setdefault(node << 9 | s, len(self.token_at))
            if node == len(self.token_at):
                self.token_at.append(-1)
        self.token_at[node] = token

    def _merges(self, a: int, b: int, but: int = -1) -> bool:
        """Whether a merge across the border comes before both tokens are complete."""
        for x, end_x in self.right_edge[a]:
            for y, end_y in self.left_edge[b]:
                k = self.rank.get((x, y), NEVER)
                if k < end_x and k <= end_y and k not in (but, NEVER):
                    return True
        return False

    def neighbours(self, a: int, b: int) -> bool:
        if a < 0:
            return True
        key = a << 32 | b
        if key not in self.known:
            self.known[key] = not self._merges(a, b)
        return self.known[key]


class Transitions:
    """Compiled transitions, found by hashed state and symbol for many chunks at once."""

    def __init__(self, bits: int = 14):
        self.bits, self.held = bits, 0
        self.keys, self.values = np.full(1 << bits, -1, "i8"), np.zeros(1 << bits, "i8")

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Place new keys; each pass gives every free slot to one of the keys that want it."""
        if 4 * (self.held + len(keys)) > len(self.keys):
            old = self.keys >= 0
            keys, values = np.concatenate([self.keys[old], keys]), np.concatenate([self.values[old], values])
            self.__init__(max(self.bits, (4 * len(keys)).bit_length()))
        self.held += len(keys)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Values of the keys, -1 where there is none."""
        slots = self._slots(keys)
        seen = self.keys[slots]
        other = np.flatnonzero((seen != keys) & (seen >= 0))
        while len(other):
            slots[other] = (slots[other] + 1) & (len(self.keys) - 1)
            seen[other] = self.keys[slots[other]]
            other = other[(seen[other] != keys[other]) & (seen[other] >= 0)]
        return np.where(seen == keys, self.values[slots], -1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view("u8") * SPREAD >> np.uint64(64 - self.bits)).view("i8")


class TokenTransducer:
    """Counts and encodes whole texts as ``tokenizers`` would for the same file."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if steps != ["NFC", "Replace", "Lowercase"] or split.get("pattern") != {"Regex": SPLIT}:
            raise ValueError(f"{path} is not a lower-case byte-pair vocabulary with word ends")
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(self.specials, key=len, reverse=True)
        self.special = re.compile("(" + ("|".join(map(re.escape, names)) or r"(?!)") + ")")
        self.rules = MergeRules(spec)
        self.kinds = np.zeros(0x110000, "u1")
        self._forget()

    def _forget(self) -> None:
        start = self._memory([(0, -1, 0)])
        self.states, self.numbers = [start], {start: 0}
        self.moves = Transitions()

    @staticmethod
    def _memory(entries: list[tuple[int, int, int]]) -> bytes:
        return array("q", [node << 40 | before + 1 << 8 | count for node, before, count in entries]).tobytes()

    def _compile(self, state: int, symbol: int) -> int:
        """Next state, the token that ends with the symbol, and the number of tokens given out."""
        rules, still_open, ended = self.rules, [], None
        for entry in array("q", self.states[state]):
            before, count = (entry >> 8 & 0xFFFFFFFF) - 1, entry & 0xFF
            node = rules.child.get(entry >> 40 << 9 | symbol)
            if node is None:
                continue
            token = rules.token_at[node]
            if ended is None and token >= 0 and rules.neighbours(before, token):
                ended = (0, token, count + 1)
            if node in rules.parents:
                still_open.append((node, before, count))
        if symbol >= END:
            return ended[1] << 8 | ended[2]
        still_open.append(ended)
        sure = min(count for _, _, count in still_open)
        memory = self._memory([(node, before, count - sure) for node, before, count in still_open])
        number = self.numbers.setdefault(memory, len(self.states))
        if number == len(self.states):
            self.states.append(memory)
        return number << 40 | ended[1] << 8 | sure

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """One step of many chunks, as ``_compile`` gives it."""
        keys = states << 9 | symbols
        moves = self.moves.find(keys)
        if moves.min() < 0:
            new = np.unique(keys[moves < 0])
            self.moves.add(new, np.array([self._compile(key >> 9, key & 511) for key in new.tolist()]))
            moves = self.moves.find(keys)
        return moves

    def _run(self, stream: np.ndarray, first: np.ndarray, sizes: np.ndarray, states: np.ndarray,
             ended: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Last state and count of chunks that begin in the given states.

        After every block, chunks that have come to the same place and state go on as one.
        ``ended`` takes the token that ends at each place.
        """
        out, counts = np.zeros(len(first), "i8"), np.zeros(len(first), "i8")
        owner = np.arange(len(first))  # where each chunk's results are worked out
        while len(first):
            order = np.argsort(-sizes, kind="stable")
            first, sizes, states = first[order], sizes[order], states[order].copy()
            given = np.zeros(len(first), "i8")
            for step in range(min(BLOCK, int(sizes[0]))):
                n = len(sizes) if sizes[-1] > step else int(np.searchsorted(-sizes, -step))
                at = first[:n] + step
                moves = self._advance(states[:n], stream[at])
                states[:n] = moves >> 40
                given[:n] += moves & 0xFF
                if ended is not None:
                    ended[at] = moves >> 8 & 0xFFFFFFFF
            place = np.empty(len(order), "i8")
            place[order] = np.arange(len(order))
            live = owner >= 0
            at = place[owner[live]]
            counts[live] += given[at]
            out[live] = states[at]
            further = int(np.searchsorted(-sizes, -BLOCK))
            same = np.full(len(order), -1, "i8")
            if further:
                _, one, same[:further] = np.unique(first[:further] << 32 | states[:further], return_index=True,
                                                   return_inverse=True)
                first, sizes, states = first[one] + BLOCK, sizes[one] - BLOCK, states[one]
            else:
                first = first[:0]
            owner[live] = same[at]
        return out, counts

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all runs, the last of each marked, and where each text's begin and the last's end."""
        joined = "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        for code in np.unique(codes[self.kinds[codes] == UNKNOWN]).tolist():
            pieces = self.library.pre_tokenizer.pre_tokenize_str(chr(code) * 2 + "x")
            self.kinds[code] = {1: LETTER if pieces[0][1][0] == 0 else SPACE, 2: SIGN, 3: DIGIT}[len(pieces)]
        kinds = self.kinds[codes]
        before = np.concatenate([[SPACE], kinds[:-1]])
        begins = (kinds != before) | (kinds == DIGIT)
        # An apostrophe that begins a run takes the ending after it, as in "don't".
        marks = np.flatnonzero((codes == ord("'")) & begins)
        follow = np.concatenate([codes, [0, 0]])
        one, two = follow[marks + 1], follow[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(one * 0x10000 + two, [ord(a) * 0x10000 + ord(b) for a, b in ("re", "ve", "ll")])
        begins[marks[short | long] + 1] = False
        begins[marks[short] + 2] = True
        begins[marks[long & ~short] + 3] = True
        raw = np.frombuffer(joined.encode(), "u1")
        heads = np.flatnonzero((raw & 0xC0) != 0x80)
        ends = np.flatnonzero((kinds != SPACE)[:-1] & begins[1:])
        stream = raw.astype("i8")
        stream[heads[ends + 1] - 1] += END
        held = np.repeat(kinds != SPACE, np.diff(np.append(heads, len(raw))))
        borders = np.cumsum([0] + [len(t) + 1 for t in texts])
        kept = np.concatenate([[0], np.cumsum(held)])
        return stream[held], kept[np.append(heads, len(raw))[borders]]

    def _chunks(self, stream: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where chunks begin, and whether that is inside a run."""
        runs = np.concatenate([[0], np.flatnonzero(stream >= END) + 1])
        sizes = np.diff(runs)
        runs = runs[:-1]
        part = runs // CHUNK
        starts = runs[np.concatenate([[True], part[1:] != part[:-1]])]
        inner = [np.arange(a + size, a + n, size) for a, n in zip(runs[sizes > LONG_RUN], sizes[sizes > LONG_RUN])
                 for size in [max(LONG_RUN, int(n) // 64)]]
        inside = np.concatenate(inner) if inner else np.zeros(0, "i8")
        starts = np.unique(np.concatenate([starts, inside, borders[borders < len(stream)]]))
        return starts, np.isin(starts, inside)

    def _follow(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Symbols, where each text's begin, its number of tokens, and the token that ends at each symbol."""
        # The library lowers every character on its own, so a sigma has no final form.
        stream, borders = self._symbols([unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts])
        if not len(stream):
            return stream, borders, np.zeros(len(texts), "i8"), stream
        starts, inside = self._chunks(stream, borders)
        sizes = np.diff(np.append(starts, len(stream)))
        ended = np.zeros(len(stream), "i4")
        out, given = self._run(stream, starts, sizes, np.zeros(len(starts), "i8"), ended)
        maps, totals, entries = [out], [given], [0]
        inner = np.flatnonzero(inside)
        while len(inner):
            new = np.setdiff1d(np.concatenate([m[inner - 1] for m in maps]), entries)
            if not len(new):
                break
            ends, sums = self._run(stream, np.tile(starts[inner], len(new)), np.tile(sizes[inner], len(new)),
                                   np.repeat(new, len(inner)))
            for state, m, n in zip(new.tolist(), ends.reshape(len(new), -1), sums.reshape(len(new), -1)):
                entries.append(state)
                maps.append(out.copy())
                totals.append(given.copy())
                maps[-1][inner], totals[-1][inner] = m, n
        known = np.array(entries)
        order = np.argsort(known)
        leads = order[np.searchsorted(known, np.array(maps).T, sorter=order).clip(0, len(known) - 1)]
        leads, total = scanned(leads, np.array(totals).T)
        if len(inner):  # tokens inside long runs, now that the states before them are known
            self._run(stream, starts[inner], sizes[inner], known[leads[inner - 1]], ended)
        before = np.concatenate([[0], total])[np.searchsorted(starts, borders)]
        return stream, borders, np.diff(before), ended

    def _parts(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Texts cut at special strings: the parts, each text's first part, and the ids between parts."""
        if len(self.states) > MOST_STATES:
            self._forget()
        cut = [self.special.split(t or "") for t in texts]
        firsts = np.cumsum([0] + [len(c) // 2 + 1 for c in cut])
        between = [self.specials.get(s, -1) for c in cut for s in [*c[1::2], None]]
        return [p for c in cut for p in c[::2]], firsts, np.array(between, "i8")

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text."""
        parts, firsts, between = self._parts(texts)
        total = np.concatenate([[0], np.cumsum(self._follow(parts)[2] + (between >= 0))])
        return np.diff(total[firsts])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        parts, firsts, between = self._parts(texts)
        stream, borders, counts, ended = self._follow(parts)
        held = np.zeros(len(stream), bool)
        last = np.flatnonzero(stream >= END)
        while len(last):  # from the end of each run back to its beginning
            held[last] = True
            last = last - self.rules.sizes[ended[last]]
            last = last[last >= 0]
            last = last[stream[last] < END]
        total = np.concatenate([[0], np.cumsum(counts)])
        marks = np.flatnonzero(between >= 0)
        ids = np.insert(ended[held], total[marks + 1], between[marks])
        total[1:] += np.cumsum(between >= 0)
        return np.split(ids, total[firsts[1:-1]])


def scanned(leads: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compose the maps of all chunks up to each one: state and total after it, from the first state on.

    ``leads[chunk, state]`` is the state after a chunk and ``counts`` what it gives out.
    """
    reach = 1
    while reach < len(leads):
        middle = leads[:-reach]
        counts = np.concatenate([counts[:reach], counts[:-reach] + np.take_along_axis(counts[reach:], middle, 1)])
        leads = np.concatenate([leads[:reach], np.take_along_axis(leads[reach:], middle, 1)])
        reach *= 2
    return leads[:, 0], counts[:, 0]


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Cut a very long text before spaces, where no token can span the cut."""
    start = 0
    while len(text) - start > size:
        cut = text.rfind(" ", start + 1, start + size)
        cut = cut if cut > 0 else text.find(" ", start + size)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


_compiled: dict[str, TokenTransducer] = {}


def transducer(path: str) -> TokenTransducer:
    """The transducer of a vocabulary, compiled once per worker."""
    if path not in _compiled:
        _compiled[path] = TokenTransducer(path)
    return _compiled[path]
