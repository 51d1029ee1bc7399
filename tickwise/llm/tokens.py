"""Token ids of texts from a public vocabulary file, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
import struct
from codecs import charmap_decode
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, LETTER, SIGN, BLANK = range(4)
#: What each byte of a text is. Digits count as signs. An apostrophe can belong to letters (``'s``) or to signs, so it is neither.
KINDS = np.full(256, OTHER, np.uint8)
KINDS[33:127] = SIGN
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[ord("'")] = OTHER
KINDS[[9, 10, 13, 32]] = BLANK


def byte_kinds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each byte of UTF-8 texts is, and where (from the second byte on) letters and signs meet.

    Known letters are those of ASCII, Latin-1 and Cyrillic.
    """
    kinds = KINDS[data]
    double = (data == 0xD0) | (data == 0xD1)
    double[:-1] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # without the signs for times and divided by
    kinds[double] = LETTER
    kinds[1:][double[:-1]] = LETTER
    return kinds, (kinds[:-1] + kinds[1:] == LETTER + SIGN) & (kinds[:-1] != OTHER) & (kinds[1:] != OTHER)


def spaced_runs(data: np.ndarray, begins: np.ndarray, fine: bool) -> tuple[pa.Array, np.ndarray]:
    """Cut UTF-8 texts before each space that a visible character follows; nothing is left out.

    ``data`` holds the bytes of all texts and ``begins`` where each begins. Returns the pieces and each text's first one.
    With ``fine``, texts are also cut where letters and signs meet and around white space, as byte-level BPE does itself.
    """
    kinds, meet = byte_kinds(data)
    blank, visible = kinds == BLANK, (data > 32) & (kinds != BLANK)
    # White space beyond ASCII, along with some signs that share its first bytes, counts as neither.
    for lead, second in ((0xC2, 0x85), (0xC2, 0xA0), (0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80)):
        at = np.flatnonzero((data[:-1] == lead) & (data[1:] == second))
        for i in range(2 if lead == 0xC2 else 3):
            visible[at + i] = False
    ahead = np.zeros(len(data), bool)  # a visible character of the same text follows
    ahead[:-1] = visible[1:]
    ahead[begins[begins > 0] - 1] = False
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = (blank if fine else data == 32) & ahead
    if fine:
        cut[1:-1] |= meet | visible[:-1] & blank[1:] | blank[:-1] & (data[:-1] != 32) & visible[1:]
    cut[begins] = True
    edges = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
    return pieces, np.searchsorted(edges, begins)


def letter_runs(data: np.ndarray, begins: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut UTF-8 texts into runs of letters and what lies between them, without white space.

    Takes and returns the same as ``spaced_runs``. Next to unknown characters a text is cut at white space only.
    """
    kinds, meet = byte_kinds(data)
    cut = np.zeros(len(data) + 1, bool)
    cut[begins] = True
    cut[1:-1] |= (kinds[:-1] == BLANK) | meet
    kept = kinds != BLANK
    at = np.flatnonzero(cut[:-1] & kept)
    edges = np.zeros(len(at) + 1, np.int64)
    if len(at):
        np.cumsum(np.add.reduceat(kept, at, dtype=np.int64), out=edges[1:])
    pieces = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(edges), pa.py_buffer(data[kept]))
    return pieces, np.searchsorted(at, begins)


class WordEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit bytes.

    The supported vocabularies (byte-level BPE and word-end BPE) never merge across a space
    that is followed by a visible character. Texts are therefore cut at those spaces, and the
    ids of each distinct piece are remembered: real text repeats its words, so most pieces
    cost one dictionary lookup. Most distinct pieces occur only once, though: when the memory would
    exceed ``max_words`` pieces, it keeps only those that came again. This changes speed only.

    Neither merges letters with signs (byte-level BPE: if it splits words by its plain pattern). There the pieces are runs of
    letters and of signs, which repeat more often. Word-end BPE also drops white space and case, and runs of letters skip
    the tokenizer's normalising and splitting.

    A control string of the vocabulary inside a text, such as ``<|endoftext|>``, gives its control id, as in a plain call of
    the tokenizer. With ``control_as_text`` it gives ordinary ids, so that no text can end a document early.
    """

    #: Letters that a word-end vocabulary keeps together and changes in nothing but case.
    LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿЀ-ѿ]+")

    def __init__(self, path: str, control_as_text: bool = False, max_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = control_as_text
        control = [] if control_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.control = re.compile("|".join(map(re.escape, control)) or r"(?!)")
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        self.repeated: set[str] = set()  # those of the known pieces that came again
        #: Ids that hold a space. Where words keep theirs, such an id tells where the next word begins.
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if "\u0120" in token]] = True
        self.keeps_spaces = bool(self.spaced[self.tokenizer.encode(" a", add_special_tokens=False).ids[0]])
        split = self.tokenizer.pre_tokenizer
        #: Whether words are told apart by the plain pattern of byte-level BPE, where letters and signs never share an id.
        self.splits_signs = isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
        if not self.keeps_spaces:
            spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
            spelling = {b: chr(b) for b in range(256)}
            for c in filter(self.LETTERS.match, map(chr, range(0xC0, 0x480))):
                spelling.update(zip(c.encode(), spell(c)[0][0], strict=True))
            self.spelling = "".join(spelling.values())  # how the vocabulary writes each byte of a letter
            self.merges = Tokenizer.from_file(path)
            self.merges.normalizer = self.merges.pre_tokenizer = None
            self.ending = np.zeros(len(self.spaced), bool)
            self.ending[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _ids(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in found]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of pieces that follow a space, in one call for all of them if their ids can be told apart."""
        spaced = [f" {w}" for w in words]
        if not words:
            return []
        # A run of words at a time: the tokenizer needs far more memory for a text than the text itself.
        joined = b"".join(self._ids(["".join(spaced[i:i + 1000])])[0] for i in range(0, len(spaced), 1000))
        begins = np.flatnonzero(self.spaced[np.frombuffer(joined, "<u4")])
        edges = [*(4 * begins).tolist(), len(joined)]
        return [joined[a:b] for a, b in pairwise(edges)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text counts as empty."""
        whole = [i for i, t in enumerate(texts) if t and self.control.search(t)]
        found = self._by_pieces([None if i in whole else t for i, t in enumerate(texts)] if whole else texts)
        for i in whole:
            found[i] = self._ids([texts[i]])[0]
        return found

    def _found(self, distinct: list[str]) -> list[bytes]:
        """Ids of distinct pieces, learning the new ones. Makes room for them if the memory would grow too large."""
        found = list(map(self.known.get, distinct))
        new = {p for p, ids in zip(distinct, found) if ids is None}
        self.repeated.update(compress(distinct, found))
        if len(self.known) + len(new) > self.max_words:
            self.known = {w: self.known[w] for w in self.repeated}
            self.repeated = set()
        learnt = self._new_words(new) if self.keeps_spaces else self._new_runs(new)
        # Long pieces, such as lines of a script without spaces, hardly come again and would fill the memory.
        self.known.update((p, ids) for p, ids in learnt.items() if len(p) <= 100)
        return [learnt[p] if ids is None else ids for p, ids in zip(distinct, found)]

    def _run_ids(self, runs: list[str]) -> list[bytes]:
        """Ids of runs of letters, for a word-end vocabulary."""
        spelled = charmap_decode("\n".join(runs).lower().encode(), "strict", self.spelling)[0].split("\n") if runs else []
        groups = [spelled[i:i + 1000] for i in range(0, len(spelled), 1000)]
        found = self.merges.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(list(chain.from_iterable(e.ids for e in found)), "<u4")
        joined, ends = ids.tobytes(), 4 * np.flatnonzero(self.ending[ids]) + 4
        return [joined[a:b] for a, b in pairwise([0, *ends.tolist()])]

    def _new_runs(self, new: set[str]) -> dict[str, bytes]:
        """Ids of new pieces for a word-end vocabulary."""
        runs = [p for p in new if self.LETTERS.fullmatch(p)]
        rest = list(new.difference(runs))
        return dict(zip(runs, self._run_ids(runs), strict=True)) | dict(zip(rest, self._ids(rest)))

    def _new_words(self, new: set[str]) -> dict[str, bytes]:
        """Ids of new pieces for a byte-level vocabulary, named as in ``_names``."""
        close = [w for w in new if w and " " not in w and not w[0].isspace()]
        rest = list(new.difference(close))
        plain = [w[1:] if w[:1] == " " else f" {w}" for w in rest]
        return dict(zip(close, self._word_ids(close), strict=True)) | dict(zip(rest, self._ids(plain)))

    @staticmethod
    def _names(pieces: pa.Array) -> pa.Array:
        """Pieces by the word that follows their space; those that don't begin with one space get one more, to tell them apart."""
        spaced = pc.and_not(pc.starts_with(pieces, " "), pc.starts_with(pieces, "  "))
        return pc.if_else(spaced, pc.utf8_slice_codeunits(pieces, 1), pc.utf8_replace_slice(pieces, 0, 0, " "))

    def _by_pieces(self, texts: list[str | None]) -> list[bytes]:
        column = pa.array([t or "" for t in texts], pa.large_string())
        begins = np.frombuffer(column.buffers()[1], np.int64, len(texts) + 1)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8, begins[-1])
        pieces, first = spaced_runs(data, begins, self.splits_signs) if self.keeps_spaces else letter_runs(data, begins)
        pieces = pieces.dictionary_encode()
        distinct = self._names(pieces.dictionary) if self.keeps_spaces else pieces.dictionary
        found = self._found(distinct.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, found)], dtype=np.int64)
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(found))])
        ids = ids.take(pieces.indices)
        edges = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[first].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        return [bytes(joined[a:b]) for a, b in pairwise(edges)]


_encoders: dict[tuple[str, bool], WordEncoder] = {}


def encoder(path: str, control_as_text: bool = False) -> WordEncoder:
    """This process's encoder for a vocabulary file; kept between tasks."""
    key = path, control_as_text
    if key not in _encoders:
        _encoders[key] = WordEncoder(*key)
    return _encoders[key]
