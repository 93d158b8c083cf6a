"""Sampled SentencePiece segmentation and lossless decoding.

Training on several segmentations of a text makes a model robust. All ways
to cut a word into vocabulary pieces form a lattice. Forward filtering sums
up the weight of all paths to each place in the word; backward sampling then
draws one path from the end with its exact probability. Draws depend only on
the row's key and the place in the text, so a text is cut the same way in
every run and on any cluster.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.blocks import text_blocks

_BLANK_PIECE = "▁"
# No piece holds a line feed or tab, or a blank after another character, so
# no piece reaches from one of these parts into the next.
_PART = re.compile(rb" *[^ \n\t]+| +|[\n\t]")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 1 << 20


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _extend(mixed: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Number of a byte string from that of the string without its last byte."""
    mixed = (mixed ^ (byte.astype(np.uint64) + np.uint64(1))) * _MIX
    return mixed ^ (mixed >> np.uint64(32))


def _slot(mixed: np.ndarray) -> np.ndarray:
    return (mixed & np.uint64(_SLOTS - 1)).view(np.int64)


@dataclass
class PieceTable:
    """The vocabulary: bytes of every piece, and for each length the numbers, ids and log-weights of its pieces.

    ``slots`` tells by a number's last bits whether a piece may begin with
    that byte string (1), or be it (2 more). ``near`` has for each length and
    the first bits of a number the place of the first piece with these bits
    or higher ones; then how many bits are left out, and how many pieces
    share the first bits at most.
    """

    pieces: list[bytes]
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    slots: np.ndarray
    near: dict[int, tuple[np.ndarray, np.uint64, int]]

    @classmethod
    def load(cls, model_file: str | None = None, sharpness: float = 1.0) -> PieceTable:
        """Read a SentencePiece model with byte fallback.

        ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that
        the environment variable TOKENIZER_DIR names. A piece weighs one over
        its rank by score, to the power ``sharpness``; higher values favour
        the likeliest segmentation.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        size = model.get_piece_size()
        pieces, ids, spare = [b""] * size, {}, {}
        for i in range(size):
            if model.is_byte(i):
                pieces[i] = bytes([int(_BYTE.fullmatch(model.id_to_piece(i))[1], 16)])
                spare[pieces[i]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[i] = model.id_to_piece(i).replace(_BLANK_PIECE, " ").encode("utf-8")
                ids[pieces[i]] = i
        rank = {i: r for r, i in enumerate(sorted(ids.values(), key=model.get_score, reverse=True), 2)}
        weight = {i: -sharpness * float(np.log(r)) for i, r in rank.items()}
        # A byte stands for itself only where no piece of one character does.
        for byte, i in spare.items():
            if ids.setdefault(byte, i) == i:
                weight[i] = -sharpness * 2 * float(np.log(size))
        by_length, near, slots = {}, {}, np.zeros(_SLOTS, np.uint8)
        for length in sorted({len(p) for p in ids}):
            own = [(p, i) for p, i in ids.items() if len(p) == length]
            codes = np.frombuffer(b"".join(p for p, _ in own), np.uint8).reshape(-1, length)
            mixed = np.zeros(len(own), np.uint64)
            for k in range(length):
                mixed = _extend(mixed, codes[:, k])
                slots[_slot(mixed)] |= 1
            order = np.argsort(mixed)
            own_ids = np.array([i for _, i in own], np.int32)[order]
            by_length[length] = (mixed[order], own_ids, np.array([weight[i] for i in own_ids]))
            slots[_slot(mixed)] |= 2
            bits = len(own).bit_length() + 1
            rest = np.uint64(64 - bits)
            sharing = np.bincount((mixed >> rest).view(np.int64), minlength=1 << bits)
            near[length] = ((np.cumsum(sharing) - sharing).astype(np.int32), rest, int(sharing.max()))
        return cls(pieces, by_length, slots, near)

    def _edges(self, codes: np.ndarray, left: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end, id and weight of every piece in ``codes``; ``left`` counts the bytes to each part's end.

        Pieces are ordered by the ``turn`` of their last byte, then by length.
        """
        found, at, mixed = [], np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        ending = np.zeros(len(codes), np.int32)
        for length in range(1, max(self.by_length) + 1):
            if not len(at):
                break
            mixed = _extend(mixed, codes[at + (length - 1)])
            slots = self.slots[_slot(mixed)]
            if length in self.by_length:
                known, ids, weights = self.by_length[length]
                maybe = np.flatnonzero(slots & 2)
                sought = mixed[maybe]
                first, rest, sharing = self.near[length]
                place = np.minimum(first[(sought >> rest).view(np.int64)], len(known) - 1)
                for _ in range(sharing - 1):
                    place = np.minimum(place + (known[place] < sought), len(known) - 1)
                hit = known[place] == sought
                start, place = at[maybe[hit]], place[hit]
                last = turn[start + (length - 1)]
                found.append((length, start, ids[place], weights[place], ending[last]))
                ending[last] += 1
            # Go on only where a longer piece may begin and has room.
            longer = np.flatnonzero((slots > 0) & (left > length))
            at, mixed, left = at[longer], mixed[longer], left[longer]
        before, n = np.cumsum(ending) - ending, int(ending.sum())
        ordered = np.empty(n, np.int64), np.empty(n, np.int64), np.empty(n, np.int32), np.empty(n)
        for length, start, ids, weights, shorter in found:
            place = before[turn[start + (length - 1)]] + shorter
            for into, values in zip(ordered, (start, start + length, ids, weights)):
                into[place] = values
        return ordered

    def sample(self, texts: list[bytes], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the UTF-8 texts, one after another, and each text's number of pieces."""
        number: dict[bytes, int] = {}
        parts = [_PART.findall(b" " + t) for t in texts]
        which = np.array([number.setdefault(p, len(number)) for own in parts for p in own], np.int64)
        sizes = np.fromiter(map(len, number), np.int64, len(number))
        codes = np.frombuffer(b"".join(number), np.uint8)
        begins = np.cumsum(sizes) - sizes
        own_begin = np.repeat(begins, sizes)
        depths = np.arange(1, len(codes) + 1) - own_begin
        turn = np.empty(len(codes), np.int64)
        turn[np.argsort(depths.astype(np.min_scalar_type(int(sizes.max(initial=0)))), kind="stable")] = np.arange(len(codes))

        # Forward filtering, for all parts at once: edges in order of how far into its part each ends.
        start, end, ids, weight = self._edges(codes, own_begin + np.repeat(sizes, sizes) - np.arange(len(codes)), turn)
        depth = depths[end - 1]
        first = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1]]))
        group = np.cumsum(np.concatenate([[False], end[1:] != end[:-1]]))
        into = np.zeros(len(codes) + 1, np.int64)
        into[end[first]] = np.arange(len(first))
        # A place between two parts ends the one and begins the other, where the sum starts at log 1 = 0.
        forward, share = np.zeros(len(codes) + 1), np.empty(len(start))
        bounds = np.append(np.searchsorted(depth, np.arange(1, int(depth[-1]) + 1)), len(depth)) if len(depth) else [0]
        for low, high in zip(bounds[:-1], bounds[1:]):
            groups = first[group[low] : group[high - 1] + 1] - low
            sizes_in = np.diff(np.append(groups, high - low))
            from_start = np.where(start[low:high] == own_begin[start[low:high]], 0.0, forward[start[low:high]])
            total = from_start + weight[low:high]
            top = np.maximum.reduceat(total, groups)
            total = np.exp(total - np.repeat(top, sizes_in))
            summed = np.add.reduceat(total, groups)
            forward[end[low + groups]] = top + np.log(summed)
            share[low:high] = total / np.repeat(summed, sizes_in)
        chance = np.cumsum(share)
        chance += group - np.repeat(np.append(0, chance[first[1:] - 1]), np.diff(np.append(first, len(start))))
        chance[np.append(first[1:], len(start)) - 1] = np.arange(1, len(first) + 1)

        # Backward sampling, for every part of every text: draw the last piece, then the one before it.
        lengths = sizes[which]
        place = np.cumsum(lengths) - lengths
        text_sizes = np.array([len(t) + 1 for t in texts], np.int64)
        text_begin = np.cumsum(text_sizes) - text_sizes
        of_text = np.repeat(np.arange(len(texts)), [len(own) for own in parts])
        # Equal parts are drawn together, which keeps the tables they need in the processor's cache.
        alike = np.argsort(which, kind="stable")
        of_text, place, which = of_text[alike], place[alike], which[alike]
        stop = begins[which]
        shift, seed, offset, at = place - stop, seeds[of_text], text_begin[of_text], stop + sizes[which]
        drawn = np.full(int(text_sizes.sum()), -1, np.int32)
        # Each place has few pieces to choose from: halve the steps among these.
        final = np.append(first[1:], len(start)) - 1
        steps = [1 << k for k in reversed(range(int((final - first).max(initial=0)).bit_length()))]
        while len(at):
            draw = _scramble(seed + (at + shift - offset).astype(np.uint64) * _MIX)
            draw = (draw >> np.uint64(12)).astype(np.float64) / (1 << 52)
            group = into[at]
            draw += group
            edge, last = first[group], final[group]
            for step in steps:
                further = np.minimum(edge + step, last)
                edge = np.where(chance[further - 1] <= draw, further, edge)
            at = start[edge]
            drawn[at + shift] = ids[edge]
            more = at > stop
            at, shift, seed, offset, stop = at[more], shift[more], seed[more], offset[more], stop[more]
        counts = np.add.reduceat(drawn >= 0, text_begin, dtype=np.int64) if len(texts) else np.zeros(0, np.int64)
        return drawn[drawn >= 0], counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of texts from their piece ids, and where each text ends in them."""
        whole = np.frombuffer(b"".join(self.pieces), np.uint8)
        size = np.fromiter(map(len, self.pieces), np.int64, len(self.pieces))
        lengths = size[ids]
        ends = np.cumsum(lengths)
        begins = np.cumsum(size) - size
        data = whole[np.arange(int(lengths.sum())) + np.repeat(begins[ids] - (ends - lengths), lengths)]
        # Every text that isn't null starts with a blank of its own.
        text_ends = np.append(0, ends)[np.cumsum(counts)]
        filled = counts > 0
        first = np.append(0, text_ends[:-1])[filled]
        return np.delete(data, first), text_ends - np.cumsum(filled)


def sample_pieces(docs: DataFrame, table: PieceTable, key: str = "doc_id", text: str = "text", output: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of one sampled segmentation of each whole text.

    Rows with equal key and text are cut alike. A null text gives null; the
    empty text gives one blank piece, as every text starts with a blank.
    ``output`` replaces a column of that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def sample(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, seeds in columns:
            values, counts, at = [], [], 0
            seeds = seeds.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for block in text_blocks(texts, 800_000):
                ids, n = shared.value.sample(block, seeds[at : at + len(block)])
                values.append(ids)
                counts.append(n)
                at += len(block)
            ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
            flat = pa.array(np.concatenate(values) if values else [], pa.int32())
            yield pa.ListArray.from_arrays(pa.array(ends), flat, mask=texts.is_null())

    cut = F.arrow_udf(sample, "array<int>").asNondeterministic()
    return docs.withColumn(output, cut(F.col(text).cast("binary"), F.xxhash64(F.col(key).cast("string"))))


def decode_pieces(ids: Column, table: PieceTable, spark) -> Column:
    """The text of a column of piece ids; null stays null."""
    shared = spark.sparkContext.broadcast(table)

    def texts(column: pa.Array) -> pa.Array:
        counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        data, ends = shared.value.decode(column.flatten().to_numpy(zero_copy_only=False), counts)
        known = np.packbits(column.is_valid().to_numpy(zero_copy_only=False), bitorder="little")
        offsets = np.append(0, ends).astype(np.int32)
        return pa.StringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(data), pa.py_buffer(known))

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            # A few texts at a time keep the arrays small.
            yield pa.concat_arrays([texts(column.slice(i, 200)) for i in range(0, max(len(column), 1), 200)])

    return F.arrow_udf(decode, "string").asNondeterministic()(ids)
