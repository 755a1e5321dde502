"""SentencePiece encoding and decoding: the best unigram segmentation over a trie of scored pieces.

Text is cut into the pieces with the highest total log score (Viterbi). Characters that no
piece covers become byte pieces. Pieces hold plain spaces in place of the whitespace marker,
so a literal marker character in a text is encoded as bytes and decoding is exact.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "▁"
UNKNOWN_PENALTY = 10.0  # below the worst piece, as SentencePiece scores characters it does not know
SLICE = 1 << 19  # bytes of text encoded at a time


class PieceModel:
    """Pieces, their scores and a double-array trie over their UTF-8 bytes."""

    def __init__(self, pieces: list[bytes | None], scores: list[float], byte_ids: list[int]):
        """``pieces`` by id, None for control and byte pieces; ``byte_ids`` has the piece of each byte."""
        self.byte_ids = np.array(byte_ids, np.int32)
        self.scores = np.array(scores, np.float64)
        usable = [s for p, s in zip(pieces, scores) if p]
        self.unknown = min(usable, default=0.0) - UNKNOWN_PENALTY
        raw = [p or b"" for p in pieces]
        for byte, i in enumerate(byte_ids):
            raw[i] = bytes([byte])
        self.raw = pa.array(raw, pa.binary())
        known = [(p, i) for i, p in enumerate(pieces) if p]
        self.inside = np.zeros((256, 256), bool)  # pairs of neighbouring bytes that some piece spans
        for piece, _ in known:
            self.inside[list(piece[:-1]), list(piece[1:])] = True
        self._build(known)

    def _build(self, entries: list[tuple[bytes, int]]) -> None:
        """Double array: the child of state s by byte c is base[s] + c if check[] there is s."""
        children: list[dict[int, int]] = [{}]
        value = [-1]
        for piece, i in entries:
            at = 0
            for c in piece:
                if c not in children[at]:
                    children[at][c] = len(children)
                    children.append({})
                    value.append(-1)
                at = children[at][c]
            value[at] = i
        size = 4 * len(children) + 1024
        base, check, leaf = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken = np.zeros(size, bool)
        taken[0] = True
        slot, free = {0: 0}, 1
        for node, below in enumerate(children):  # parents come before their children
            if not below:
                continue
            codes = np.fromiter(below, np.int64)
            while taken[free]:
                free += 1
            lowest, look, start = int(codes.min()), free, None
            while start is None:  # the first place where all children fall on free slots
                places = np.flatnonzero(~taken[look : look + 64]) + look - lowest
                places = places[places > 0]
                open_ = places[~taken[places[:, None] + codes].any(axis=1)]
                start, look = (int(open_[0]) if len(open_) else None), look + 64
            base[slot[node]] = start
            taken[start + codes] = True
            check[start + codes] = slot[node]
            for c, child in below.items():
                slot[child] = start + c
                leaf[start + c] = value[child]
            if look - free > 512:  # what is left here is too scattered to search again
                free += 64
        self.base, self.check, self.leaf = base, check, leaf

    def _matches(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every piece found in ``data``; ``ends`` has the end of each byte's word."""
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        at, state, found = starts, np.zeros(len(starts), np.int32), []
        first, depth = starts, 0
        while len(at):
            nxt = self.base[state] + data[at]
            ok = self.check[nxt] == state
            first, at, state, depth = first[ok], at[ok] + 1, nxt[ok], depth + 1
            piece = self.leaf[state]
            hit = piece >= 0
            found.append((first[hit], at[hit], piece[hit]))
            go = at < ends[first]
            first, at, state = first[go], at[go], state[go]
        start, end, piece = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        # A character without a piece of its own may be spelled in bytes.
        width = np.diff(np.append(starts, len(data)))
        single = np.zeros(len(data) + 1, bool)
        single[start[end - start == width[np.searchsorted(starts, start)]]] = True
        bare = ~single[starts]
        return (
            np.concatenate([start, starts[bare]]),
            np.concatenate([end, (starts + width)[bare]]),
            np.concatenate([piece, np.full(bare.sum(), -1, piece.dtype)]),
        )

    def segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of every word: all piece ids in one array, and the number of ids per word."""
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        lengths = np.diff(offsets)
        start, end, piece = self._matches(data, np.repeat(offsets[1:], lengths))
        word_start = np.repeat(offsets[:-1], lengths)
        reach = end - word_start[start]  # words advance side by side, one byte a step
        narrow = reach.astype(np.uint16) if reach.max(initial=0) < 1 << 16 else reach
        order = np.argsort(narrow, kind="stable")  # shorter pieces stay before longer ones
        start, end, piece, reach = start[order], end[order], piece[order], reach[order]
        score = np.where(piece >= 0, self.scores[piece], self.unknown)
        best = np.full(len(data) + 1, -np.inf)
        total = np.zeros(len(data) + 1)
        back = np.zeros(len(data) + 1, np.int64)
        edges = np.append(np.flatnonzero(np.diff(reach, prepend=-1)), len(reach))
        for lo, hi in zip(edges[:-1], edges[1:]):
            s, e = start[lo:hi], end[lo:hi]
            value = np.where(s == word_start[s], 0.0, total[s]) + score[lo:hi]
            np.maximum.at(best, e, value)
            won = value == best[e]  # of equal scores the longest piece is written last
            back[e[won]] = np.flatnonzero(won) + lo
            total[e] = best[e]
        return self._trace(data, offsets, start, piece, end, back)

    def _trace(self, data, offsets, start, piece, end, back) -> tuple[np.ndarray, np.ndarray]:
        """Walk all words back from their ends and lay out their ids in order."""
        word, at, steps = np.arange(len(offsets) - 1), offsets[1:], []
        live = at > offsets[:-1]
        word, at = word[live], at[live]
        while len(word):
            edge = back[at]
            steps.append((word, edge))
            at = start[edge]
            live = at > offsets[word]
            word, at = word[live], at[live]
        if not steps:
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        word, edge = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(start[edge], kind="stable")  # text order
        word, edge = word[order], edge[order]
        ids, width = piece[edge], np.where(piece[edge] >= 0, 1, end[edge] - start[edge])
        if (ids < 0).any():
            first = np.cumsum(width) - width
            within = np.arange(width.sum()) - np.repeat(first, width)
            spelled = self.byte_ids[data[np.repeat(start[edge], width) + within]]
            ids = np.where(np.repeat(ids, width) >= 0, np.repeat(ids, width), spelled)
        return ids.astype(np.int32), np.bincount(word, weights=width, minlength=len(offsets) - 1).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of piece ids per text; null stays null, an empty text has no pieces.

        Text is cut wherever no piece spans two neighbouring characters, such as before a
        space. Such cuts change no segmentation, and each different word is segmented once.
        """
        filled = pc.fill_null(texts, "").cast(pa.large_string())
        blank, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        led = pc.if_else(pc.equal(filled, ""), filled, pc.binary_join_element_wise(blank, filled, space))
        bounds = np.frombuffer(led.buffers()[1], np.int64)[led.offset : led.offset + len(led) + 1]
        data = np.frombuffer(led.buffers()[2] or b"", np.uint8)[: bounds[-1]]
        cut = (data & 0xC0) != 0x80
        cut[1:] &= ~self.inside[data[:-1], data[1:]]
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        )
        coded = words.dictionary_encode()
        ids, counts = self.segment(coded.dictionary)
        which = coded.indices.to_numpy()
        width = counts[which]
        ends = np.append(0, np.cumsum(width))
        shift = (np.cumsum(counts) - counts)[which] - ends[:-1]
        tokens = ids[np.repeat(shift, width) + np.arange(ends[-1])]
        lists = pa.ListArray.from_arrays(
            pa.array(ends[np.searchsorted(starts, bounds)].astype(np.int32)), pa.array(tokens)
        )
        return pc.if_else(texts.is_valid(), lists, pa.scalar(None, lists.type)) if texts.null_count else lists

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of piece ids: pieces joined, without the leading space that encoding adds."""
        flat = self.raw.take(ids.values).cast(pa.large_binary())
        bounds = np.frombuffer(flat.buffers()[1], np.int64)[: len(flat) + 1][ids.offsets.to_numpy()]
        data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
        filled = np.diff(bounds) > 0
        text = np.delete(data[: bounds[-1]], bounds[:-1][filled])
        bounds = (bounds - np.append(0, np.cumsum(filled))).astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(text)])
        texts = texts.cast(pa.string())
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string())) if ids.null_count else texts


@lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceModel:
    """The pieces of a SentencePiece model file, read on the driver.

    A file whose scores are merge ranks (whole numbers from 0 down) holds no log probabilities; they
    then follow Zipf's law by rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    if len(byte_ids) < 256:
        raise ValueError(f"{path} has no byte pieces, so it cannot encode every text")
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
    pieces = [None if i in special else model.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
    scores = [0.0 if i in special else model.get_score(i) for i in ids]
    if all(score == int(score) for score in scores):
        whole = sum(1 / (rank + 1) for rank in ids)
        scores = [-log((1 - score) * whole) for score in scores]
    return PieceModel(pieces, scores, [byte_ids[b] for b in range(256)])


def _slices(batch: pa.Array) -> Iterator[pa.Array]:
    """Parts of a batch of texts with about SLICE bytes each; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False).astype(np.int64).cumsum()
    cuts = np.flatnonzero(np.diff(sizes // SLICE, prepend=0))
    for lo, hi in zip(np.append(0, cuts), np.append(cuts, len(batch))):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def _encode_long(text: str, model: PieceModel) -> pa.Array:
    """Encode one text in stretches of about SLICE characters that end before the space of a new word."""
    ends = bytes(b for b in range(97, 123) if not model.inside[b, 32]).decode()  # no piece goes on from these to a space
    stops = re.compile(f"(?<=[{ends}]) (?=[a-zA-Z])") if ends else re.compile(r"(?!)")
    start, ids = 0, []
    while found := stops.search(text, start + SLICE):
        # The space itself is the one that encoding adds to the next stretch.
        ids.append(model.encode(pa.array([text[start : found.start()]])).flatten())
        start = found.end()
    ids = pa.concat_arrays([*ids, model.encode(pa.array([text[start:]])).flatten()])
    return pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)


def _encoded(batch: pa.Array, model: PieceModel) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(texts, piece ids) of a batch in parts."""
    for part in _slices(batch):
        long = len(part) == 1 and (pc.binary_length(part)[0].as_py() or 0) > 2 * SLICE
        yield part, _encode_long(part[0].as_py(), model) if long else model.encode(part)


def encode_pieces(text: Column, model: PieceModel) -> Column:
    """Piece ids (array<int>) of a text column."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([ids for _, ids in _encoded(batch, model)] or [pa.array([], pa.list_(pa.int32()))])

    return encoded(text)


def encode_and_restore(text: Column, model: PieceModel) -> Column:
    """``pieces`` of a text column, and ``restored``: whether they decode to exactly the text, a null to null."""
    kind = pa.struct([("pieces", pa.list_(pa.int32())), ("restored", pa.bool_())])

    def checked(texts: pa.Array, ids: pa.Array) -> pa.Array:
        back = model.decode(ids)
        same = pc.or_kleene(pc.fill_null(pc.equal(back, texts), False), pc.and_(pc.is_null(back), pc.is_null(texts)))
        return pa.StructArray.from_arrays([ids, same], fields=list(kind))

    @F.arrow_udf("struct<pieces:array<int>,restored:boolean>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([checked(*part) for part in _encoded(batch, model)] or [pa.array([], kind)])

    return encoded(text)


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """The text of a column of piece ids."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield model.decode(batch)

    return decoded(ids)
