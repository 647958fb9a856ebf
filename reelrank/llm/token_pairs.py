"""Cuts texts by two tokenizers at once and aligns their tokens.

Both tokenizers are of the kind that never lets a token start in one word and
end after the next space: the first splits texts at such places before it
merges bytes, the second has no piece with a space behind other characters.
So a text falls into units (a space and what follows it up to the next
word's space), each unit has the same tokens wherever it stands, and every
distinct unit needs to be encoded and aligned only once in a Python process.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

REMEMBERED_UNITS = 300_000
UNITS_AT_ONCE = 20_000

# Characters with the Unicode property White_Space, without and with the space itself.
OTHER_BLANKS = "\t-\r\x85\xa0" + "".join(map(chr, (
    0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
BLANKS = " " + OTHER_BLANKS
UNIT = re.compile(f" [{BLANKS}]*(?:[^{BLANKS}]+(?:[{OTHER_BLANKS}][{BLANKS}]*[^{BLANKS}]+)*(?:[{BLANKS}]++\\Z)?|\\Z)")
SPACE_MARK = chr(0x2581)  # stands for a space in the second tokenizer's pieces


class Unit(NamedTuple):
    first: int      # tokens of the first tokenizer
    second: int
    groups: int
    names: bytes    # ids by group, each group closed by a semicolon
    links: bytes    # linked pairs as 64-bit codes: the first id in the upper half, the second in the lower


class Aligned(NamedTuple):
    """What two tokenizers make of a text; all zero where either doesn't give the text back."""

    first: int
    second: int
    groups: int
    names: bytes
    links: np.ndarray


NOTHING = Aligned(0, 0, 0, b"", np.empty(0, np.int64))


def byte_level_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible Latin-1 ones for themselves,
    the rest, in order, for characters from U+0100."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(SPACE_MARK, " ").encode()


class Aligner:
    """Encodes texts with a byte-level tokenizer (first) and a piece model (second) and links their tokens."""

    def __init__(self, definition: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks are the unit of parallel work
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        alphabet = byte_level_alphabet()
        vocabulary = self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.first_bytes[number] = (bytes(map(alphabet.__getitem__, token)) if set(token) <= alphabet.keys()
                                        else token.encode())
        pieces = [self.second.id_to_piece(number) for number in range(self.second.get_piece_size())]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in pieces):
            raise ValueError("pieces of the second tokenizer reach over a space into the next word")
        self.second_bytes = [_piece_bytes(piece) for piece in pieces]
        self.first_sizes = np.array([len(token) for token in self.first_bytes])
        self.second_sizes = np.array([len(token) for token in self.second_bytes])
        # Ids as text, followed by what separates them inside a group and at its end.
        self.names = [b"%d%c" % (number, mark) for number in range(len(self.first_bytes)) for mark in b",|"]
        self.names += [b"%d%c" % (number, mark) for number in range(len(self.second_bytes)) for mark in b",;"]
        self.name_sizes = np.array([len(name) for name in self.names])
        self.known: dict[str, Unit | None] = {}

    def _learn(self, units: list[str]) -> None:
        firsts = [found.ids for found in self.first.encode_batch_fast(units, add_special_tokens=False)]
        seconds = self.second.encode([unit[1:] for unit in units], num_threads=1)  # puts a space before each itself
        whole = []
        for unit, first, second in zip(units, firsts, seconds):
            raw = unit.encode()
            if (raw == b"".join(map(self.first_bytes.__getitem__, first))
                    == b"".join(map(self.second_bytes.__getitem__, second))):
                whole.append((unit, len(raw), first, second))
            else:
                self.known[unit] = None
        if not whole:
            return
        units, sizes, firsts, seconds = zip(*whole)
        a = np.array([number for part in firsts for number in part])
        b = np.array([number for part in seconds for number in part])
        ends_a, ends_b, unit_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b]), np.cumsum(sizes)
        both = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        twice = both[1:] == both[:-1]
        ends, common = both[np.append(~twice, True)], both[1:][twice]
        # Between two neighbouring ends lies one stretch that exactly one token of each kind covers.
        links = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        tokens = np.concatenate([2 * a + (common[group_a] == ends_a),
                                 2 * (len(self.first_bytes) + b) + (common[group_b] == ends_b)])[order]
        names = b"".join(map(self.names.__getitem__, tokens.tolist()))
        counts_a, counts_b = np.array([len(part) for part in firsts]), np.array([len(part) for part in seconds])
        name_ends = np.cumsum(self.name_sizes[tokens])[np.cumsum(counts_a + counts_b) - 1]
        link_ends, group_ends = np.searchsorted(ends, unit_ends, "right"), np.searchsorted(common, unit_ends, "right")
        links, at_name, at_link, at_group = links.astype("<i8").tobytes(), 0, 0, 0
        for unit, first, second, name_end, link_end, group_end in zip(
                units, counts_a.tolist(), counts_b.tolist(), name_ends.tolist(), link_ends.tolist(), group_ends.tolist()):
            self.known[unit] = Unit(first, second, group_end - at_group, names[at_name:name_end],
                                    links[8 * at_link:8 * link_end])
            at_name, at_link, at_group = name_end, link_end, group_end

    def align(self, texts: list[str]) -> list[Aligned]:
        """Tokens, groups and links of every text, a space before it included."""
        units = [UNIT.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_UNITS:
            self.known.clear()
        new = list(set().union(*units).difference(self.known))
        for start in range(0, len(new), UNITS_AT_ONCE):
            self._learn(new[start:start + UNITS_AT_ONCE])
        aligned = []
        for part in units:
            found = list(map(self.known.__getitem__, part))
            if not found or None in found:
                aligned.append(NOTHING)
                continue
            first, second, groups, names, links = zip(*found)
            aligned.append(Aligned(sum(first), sum(second), sum(groups), b"".join(names)[:-1],
                                   np.frombuffer(b"".join(links), "<i8")))
        return aligned


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)
