"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

Texts are cut where no piece can cross: before spaces, around line ends, and between characters that no piece
holds side by side, which keeps segments short in scripts without spaces too. Distinct segments
advance together, one character at a time. At each position the hashes of all substrings that
end there are looked up among the sorted piece keys, and the best piece's length is kept as the way back.

The models read here are of the BPE kind, for which the highest sum of scores is not what the SentencePiece
library returns. So an edge is open only if merging by score would leave its two pieces apart: among those,
exactly one path is open, and it is the library's. Since that depends on neighbours alone, long words are
searched in overlapping blocks, which are joined at a piece that both blocks have. Where blocks have none in
common, as in long runs of one letter, the word is merged as a whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import map_texts, slices

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
BLOCK = 32  # characters of a longer word that are searched at once
TOGETHER = 1 << 14  # words that are searched at once
SEEN_BYTES = 8 << 20  # what a task remembers of earlier texts
SPACE = "▁"


def merge_by_score(text: str, ranks: dict[str, int]) -> tuple[list[str], int]:
    """Merge neighbours, best rank first and then leftmost; also the length of the last merge's left part."""
    parts: list[str | None] = list(text)
    after, before = [*range(1, len(parts)), -1], [-1, *range(len(parts) - 1)]
    queue: list[tuple[int, int, int, str]] = []

    def offer(a: int, b: int) -> None:
        if a >= 0 and b >= 0 and (rank := ranks.get(parts[a] + parts[b])) is not None:
            heapq.heappush(queue, (rank, a, b, parts[a] + parts[b]))

    for i in range(len(parts) - 1):
        offer(i, i + 1)
    left = 0
    while queue:
        _, a, b, whole = heapq.heappop(queue)
        if parts[a] is None or parts[b] is None or after[a] != b or parts[a] + parts[b] != whole:
            continue
        left = len(parts[a])
        parts[a], parts[b], after[a] = whole, None, after[b]
        if after[a] >= 0:
            before[after[a]] = a
        offer(before[a], a)
        offer(a, after[a])
    return [p for p in parts if p is not None], left


class SeenSegments:
    """Segments of earlier texts and their pieces, so that a task searches a word once and not in every slice."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.segments = pa.array([], pa.large_string())
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def places(self, segments: pa.Array, encode: Callable) -> np.ndarray:
        """Where each of some distinct segments stands in starts and lengths; new ones are encoded and added."""
        if self.segments.nbytes + self.ids.nbytes > SEEN_BYTES:
            self.forget()
        places = pc.fill_null(pc.index_in(segments, value_set=self.segments), -1).to_numpy().astype(np.int64)
        new = places < 0
        fresh = segments.filter(pa.array(new))
        ids, starts, lengths = encode(pc.replace_substring(fresh, " ", SPACE).to_pylist())
        places[new] = len(self.segments) + np.arange(len(fresh))
        self.segments = pa.concat_arrays([self.segments, fresh])
        self.starts, self.lengths = np.append(self.starts, starts + len(self.ids)), np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, ids)
        return places


class PieceModel:
    """The pieces of a BPE model with byte fallback, ready to be sent to tasks."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = np.full(256, model.unk_id(), np.int32)
        plain = {}
        for i in range(size):
            if model.is_byte(i):
                self.bytes[int(model.id_to_piece(i)[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain[model.id_to_piece(i)] = i
        by_score = sorted({model.get_score(i) for i in plain.values()}, reverse=True)
        rank_of = {score: rank for rank, score in enumerate(by_score)}
        self.ids = plain
        self.ranks = {p: rank_of[model.get_score(i)] for p, i in plain.items()}
        self.decoded = [model.id_to_piece(i).replace(SPACE, " ").encode() if not (model.is_control(i) or model.is_unknown(i)) else b""
                        for i in range(size)]
        for value, i in enumerate(self.bytes):
            self.decoded[i] = bytes([value]) if i != model.unk_id() else b""

        self.lengths = np.ones(size + 1, np.int64)  # in characters; the last is for those without a piece
        self.lengths[list(plain.values())] = [len(p) for p in plain]
        neighbours = {p[i:i + 2].replace(SPACE, " ") for p in plain for i in range(len(p) - 1)}
        self.maybe_neighbours = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe_neighbours[self._neighbour_place(np.array([[ord(c) for c in p] for p in neighbours], np.uint32).T)] = True

        # Pieces of one word; runs of spaces tie in score and are merged one by one instead.
        words = {p: i for p, i in plain.items() if SPACE not in p[1:]}
        self.longest = max(map(len, words))
        self.rank = np.full(size + 1, -1, np.int64)
        self.first, self.last = np.full(size + 1, -1, np.int32), np.full(size + 1, -1, np.int32)
        keys, pairs = {}, {}
        for piece, i in words.items():
            parts, left = merge_by_score(piece, self.ranks)
            if len(parts) == 1:
                keys[piece] = i
                if len(piece) > 1:
                    self.rank[i], self.first[i], self.last[i] = self.ranks[piece], plain[piece[:left]], plain[piece[left:]]
            for cut in range(1, len(piece)):
                if piece[:cut] in words and piece[cut:] in words:
                    pairs[words[piece[:cut]] << 32 | words[piece[cut:]]] = self.ranks[piece]
        hashes = np.array([self._hash(p) for p in keys], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.key_ids = hashes[order], np.array(list(keys.values()), np.int32)[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.keys >> _U(64 - _FILTER_BITS)] = True
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in sorted(pairs)], np.int64)
        self.maybe_pair = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe_pair[self._pair_place(self.pairs)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * int(_BASE) + ord(c) + 1) % (1 << 64)
        return value

    @staticmethod
    def _pair_place(key: np.ndarray) -> np.ndarray:
        return (key.view(np.uint64) * _BASE) >> _U(64 - _FILTER_BITS)

    @staticmethod
    def _neighbour_place(codes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return ((codes[0].astype(np.uint64) << _U(32) | codes[1]) * _BASE) >> _U(64 - _FILTER_BITS)

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the pieces a and b apart.

        The merges that made them are undone, latest first. At no time may the symbols that then touched have
        had a better merge than the one that next changed either of them.
        """
        apart = np.ones(len(a), bool)
        at = np.flatnonzero((a >= 0) & (b >= 0))
        a, b, limit = a[at], b[at], np.full(len(at), np.iinfo(np.int64).max)
        while len(at):
            key = a.astype(np.int64) << 32 | b
            row = np.flatnonzero(self.maybe_pair[self._pair_place(key)])
            found = np.minimum(np.searchsorted(self.pairs, key[row]), len(self.pairs) - 1)
            joined = np.zeros(len(at), bool)
            joined[row] = (self.pairs[found] == key[row]) & (self.pair_ranks[found] < limit[row])
            apart[at[joined]] = False
            left_later = self.rank[a] > self.rank[b]
            latest = np.maximum(self.rank[a], self.rank[b])
            go = ~joined & (latest >= 0)
            at, left_later = at[go], left_later[go]
            limit = latest[go] + ~left_later  # of equal merges the left one comes first
            a, b = np.where(left_later, self.last[a[go]], a[go]), np.where(left_later, b[go], self.first[b[go]])
        return apart

    def _search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of words in some order, where each word's begin, and how many it has. -1 stands for a character without a piece."""
        sizes = np.array([len(word) for word in words], np.int64)
        order = np.argsort(-sizes, kind="stable")
        parts, counts = [np.zeros(0, np.int32)], np.zeros(len(words), np.int64)
        for at in range(0, len(words), TOGETHER):
            some = order[at:at + TOGETHER]
            ids, counts[some] = self._advance([words[i] for i in some], sizes[some])
            parts.append(ids)
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(parts), starts, counts

    def _advance(self, words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words, longest word first, end to end, and how many each has."""
        length = int(sizes[0])
        codes = np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)
        sums = np.zeros((length + 1, len(words)), np.uint64)
        for i in range(length):
            sums[i + 1] = sums[i] * _BASE + codes[:, i] + _U(1)
        powers = np.multiply.accumulate(np.full((self.longest, 1), _BASE, np.uint64))
        piece = np.full((length + 1, len(words)), -1, np.int32)
        step = np.ones((length + 1, len(words)), np.int16)
        for end in range(1, length + 1):
            going = np.searchsorted(-sizes, -end, "right")
            most = min(end, self.longest)
            keys = sums[end, :going] - sums[end - most:end, :going][::-1] * powers[:most]
            n, row = np.nonzero(self.maybe[keys >> _U(64 - _FILTER_BITS)])
            key, n = keys[n, row], n + 1
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[found] == key
            n, row, ids = n[hit], row[hit], self.key_ids[found[hit]]
            open_edge = self._apart(piece[end - n, row], ids)
            piece[end, row[open_edge]], step[end, row[open_edge]] = ids[open_edge], n[open_edge]
        back, row, end = np.full((length, len(words)), -2, np.int32), np.arange(len(words)), sizes
        while len(row):
            back[end - 1, row] = piece[end, row]
            end = end - step[end, row]
            row, end = row[end > 0], end[end > 0]
        used = back.T != -2
        return back.T[used], used.sum(axis=1)

    def _long_words(self, words: list[str]) -> list[np.ndarray]:
        """Pieces of each word, from blocks that overlap by half."""
        half = BLOCK // 2
        begins = [range(0, max(len(word) - half, 1), half) for word in words]
        ids, starts, counts = self._search([word[b:b + BLOCK] for word, own in zip(words, begins, strict=True) for b in own])
        found = [ids[start:start + count] for start, count in zip(starts, counts, strict=True)]
        ends = np.cumsum([len(own) for own in begins])
        joined = [self._join_blocks(found[end - len(own):end], half) for end, own in zip(ends, begins, strict=True)]
        return [self._merged(word) if ids is None else ids for word, ids in zip(words, joined, strict=True)]

    def _merged(self, word: str) -> np.ndarray:
        return np.array([self.ids.get(p, -1) for p in merge_by_score(word, self.ranks)[0]], np.int32)

    def _join_blocks(self, blocks: list[np.ndarray], half: int) -> np.ndarray | None:
        """Pieces of a word from those of its blocks, or None if two neighbouring blocks have no piece in common."""
        parts, start = [], 0
        places = np.cumsum(self.lengths[blocks[0]]) - self.lengths[blocks[0]]
        for ids, following in zip(blocks, blocks[1:], strict=False):
            next_places = np.cumsum(self.lengths[following]) - self.lengths[following]
            at = np.minimum(np.searchsorted(next_places, places - half), len(following) - 1)
            common = np.flatnonzero((next_places[at] == places - half) & (following[at] == ids))
            if not len(common):
                return None
            parts.append(ids[start:common[0]])
            start, places = at[common[0]], next_places
        return np.concatenate([*parts, blocks[-1][start:]])

    def _encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all segments in some order, where each segment's begin, and how many it has."""
        parts, size = [np.zeros(0, np.int32)], 0
        starts, lengths = np.zeros(len(segments), np.int64), np.zeros(len(segments), np.int64)

        def put(i: int, ids: np.ndarray) -> None:
            nonlocal size
            parts.append(ids)
            starts[i], lengths[i] = size, len(ids)
            size += len(ids)

        short, long = [], []
        for i, segment in enumerate(segments):
            if SPACE in segment[1:]:
                merged, _ = merge_by_score(segment, self.ranks)
                put(i, self._with_bytes(np.array([self.ids.get(p, -1) for p in merged]), "".join(p for p in merged if p not in self.ids)))
            elif len(segment) > BLOCK:
                long.append(i)
            else:
                short.append(i)
        for i, ids in zip(long, self._long_words([segments[i] for i in long]) if long else [], strict=True):
            put(i, self._with_bytes(ids, self._unknown(ids, segments[i])) if (ids < 0).any() else ids)
        ids, begins, counts = self._search([segments[i] for i in short])
        parts.append(ids)
        starts[short], lengths[short] = size + begins, counts
        size += len(ids)
        order = np.argsort(begins, kind="stable")
        for k in np.unique(np.repeat(order, counts[order])[ids < 0]):
            own = ids[begins[k]:begins[k] + counts[k]]
            put(short[k], self._with_bytes(own, self._unknown(own, segments[short[k]])))
        return np.concatenate(parts), starts, lengths

    def _unknown(self, ids: np.ndarray, segment: str) -> str:
        """The characters of a segment that have no piece."""
        at, found = 0, []
        for i in ids:
            if i < 0:
                found.append(segment[at])
                at += 1
            else:
                at += len(self.decoded[i].decode())
        return "".join(found)

    def _with_bytes(self, ids: np.ndarray, unknown: str) -> np.ndarray:
        """Replace each -1 by the byte pieces of the next unknown character."""
        characters = iter(unknown)
        return np.array([x for i in ids for x in ([i] if i >= 0 else self.bytes[list(next(characters).encode())])], np.int32)

    def encode(self, texts: pa.Array, seen: SeenSegments | None = None) -> pa.ListArray:
        """Piece ids of every text, as the SentencePiece library gives them; null and empty texts have none.

        seen: what earlier calls have learnt, for texts that come in slices.
        """
        seen = seen or SeenSegments()
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
        none = pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(none, texts, pa.scalar(" ", pa.large_string())))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        body = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        space, line = np.zeros(len(body) + 1, bool), np.zeros(len(body) + 1, bool)
        space[:-1], line[:-1] = body == 0x20, body == 0x0A
        cut = line.copy()
        cut[0] |= space[0]
        cut[1:] |= (space[1:] & ~space[:-1]) | line[:-1]
        firsts = offsets[0] + np.flatnonzero((body[offsets[0]:offsets[-1]] & 0xC0) != 0x80)
        codes = np.frombuffer(body[offsets[0]:offsets[-1]].tobytes().decode().encode("utf-32-le"), np.uint32)
        cut[firsts[1:][~self.maybe_neighbours[self._neighbour_place((codes[:-1], codes[1:]))]]] = True
        cut[offsets] = True
        cut[:offsets[0]] = False
        cut[offsets[-1]:] = False
        edges = np.append(np.flatnonzero(cut), offsets[-1])
        segments = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), texts.buffers()[2])
        coded = segments.dictionary_encode()
        which = seen.places(coded.dictionary, self._encode_segments)[coded.indices.to_numpy()]
        lengths = seen.lengths[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        flat = seen.ids[np.repeat(seen.starts[which] - ends[:-1], lengths) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(ends[np.searchsorted(edges, offsets)].astype(np.int32), flat.astype(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that the pieces spell, without the space that encoding puts in front; broken bytes become U+FFFD."""
        table = pa.array(self.decoded, pa.binary())
        flat = table.take(ids.flatten())
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy())]).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, flat), b"")
        bodies = pc.if_else(pc.equal(pc.binary_length(joined), 0), joined, pc.binary_slice(joined, 1, (1 << 31) - 1))
        try:
            return bodies.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.as_py().decode(errors="replace") for b in bodies], pa.string())


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id and piece ids (`pieces`) of every whole text of docs (doc_id, text), with `n_pieces` and `exact`.

    exact tells whether decoding the pieces gives the text back; only texts that themselves hold the
    model's space mark (U+2581) differ. Null and empty texts have no pieces. Other columns are ignored;
    repeated rows stay repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenSegments()
        for batch, _, _ in slices(batches):
            texts = batch.column("text")
            pieces = model.encode(texts, seen)
            exact = pc.equal(model.decode(pieces), pc.fill_null(texts, ""))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pieces, pc.list_value_length(pieces), exact], ["doc_id", "pieces", "n_pieces", "exact"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, pieces array<int>, n_pieces int, exact boolean")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id and text of every row of encoded (doc_id, pieces); null and empty lists give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), model.decode(batch.column("pieces"))], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("pieces").cast("array<int>")).mapInArrow(run, "doc_id long, text string")
