"""A trigram language model in a compact trie, for scoring whole corpora.

The trie has a level of words, with their exact counts, below each word a level
of the words that follow it, and below each such pair a level of the words that
follow the pair, with quantised smoothed probabilities.  Where a context's
successors begin is a monotone sequence of pointers in Elias-Fano form: low bits
packed, high bits as a bit vector in which the i-th set bit is found by
population counts.  A lookup is a successor search among one context's range.

All levels are cut into pieces of bounded size, built by one task each and
written to the shared folder.  The successors of a frequent context are shared out
among several pieces, by the number of the successor.  Workers map the files, read only
the pages that their texts need, and hold one piece in memory at a time.  Word and
successor counts cover the whole corpus.
"""

from __future__ import annotations

import math
import mmap
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import new_work_folder

END = "\n"  # closes every text and is the context of its first word; no word contains it
PIECE_TOKENS = 1_500_000  # corpus tokens per piece of a level; a context with a quarter of that is split
PART_BITS = 20  # of a piece's number, for each level; pieces grow where a corpus needs more of them
DISCOUNT = 0.75  # taken from the count of each successor and left to shorter contexts
STEP = 32  # quantisation steps per factor of ten, down to 10**-8
SHARES = 10 ** (np.arange(256) / -STEP)  # what each quantised share stands for
HELD = 400_000  # partial counts that a task holds before it passes them on
CHUNK = 6_000_000  # characters of text looked up at once
BYTES = 0x0101010101010101  # one in each byte of a 64-bit number
# Place of the n-th set bit (from 0) in each byte.
PLACES = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
                    axis=1, kind="stable")


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Non-negative ``values`` below 2**width in ``width`` bits each (at most 56)."""
    parts = [np.packbits((values[k:k + 2**16, None] >> np.arange(width) & 1).astype(np.uint8), bitorder="little")
             for k in range(0, len(values), 2**16)]
    return np.concatenate([*parts, np.zeros(8, np.uint8)])


def unpack(packed: np.ndarray, width: int, at: np.ndarray) -> np.ndarray:
    """The values at positions ``at``: eight bytes from any address, shifted and masked."""
    words = np.ndarray(len(packed) - 7, "<u8", packed, strides=(1,))
    bit = at.astype(np.int64) * width
    return (words[bit >> 3] >> (bit & 7).view(np.uint64) & np.uint64((1 << width) - 1)).view(np.int64)


def encode_pointers(values: np.ndarray) -> dict[str, np.ndarray]:
    """A monotone sequence in Elias-Fano form."""
    low = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    bits = np.zeros((len(values) + (int(values[-1]) >> low) + 64) // 64 * 64, np.uint8)
    bits[(values >> low) + np.arange(len(values))] = 1
    high = np.packbits(bits, bitorder="little").view("<u8")
    ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
    return {"low": pack(values & (1 << low) - 1, low) if low else np.zeros(8, np.uint8),
            "high": high, "before": ones - np.bitwise_count(high), "width": np.array([low])}


def pointers_at(piece: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """Values of the sequence at positions ``at``."""
    word = np.searchsorted(piece["before"], at, "right") - 1
    bits, nth = piece["high"][word], (at - piece["before"][word]).astype(np.uint64)
    # Each byte of ``ones`` counts the set bits up to its own end; the n-th lies after all
    # bytes that count n or fewer.
    ones = bits - (bits >> 1 & 0x55 * BYTES)
    ones = (ones & 0x33 * BYTES) + (ones >> 2 & 0x33 * BYTES)
    ones = (ones + (ones >> 4) & 0x0F * BYTES) * BYTES
    skip = np.bitwise_count((nth * BYTES | 0x80 * BYTES) - ones & 0x80 * BYTES).astype(np.uint64) * 8
    place = 64 * word + skip.view(np.int64) + PLACES[bits >> skip & 255, nth - ((ones << 8) >> skip & 255)]
    low = int(piece["width"][0])
    return (place - at) << low | (unpack(piece["low"], low, at) if low else 0)


def save(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write under a temporary name, then rename, so a repeated task does no harm."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    batch = pa.record_batch({k: pa.array([v.tobytes()], pa.large_binary()) for k, v in arrays.items()})
    batch = batch.replace_schema_metadata({k: v.dtype.str for k, v in arrays.items()})
    part = f"{path}/{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out, pa.ipc.new_file(out, batch.schema) as file:
        file.write_batch(batch)
    store.move(part, f"{path}/{name}")


@lru_cache(maxsize=1)
def _mapped(folder: str) -> dict[str, tuple[mmap.mmap, dict[str, np.ndarray]] | None]:
    """Pieces that this process has mapped, of one model at a time: workers outlive jobs."""
    return {}


@contextmanager
def opened(folder: str, name: str) -> Iterator[dict[str, np.ndarray] | None]:
    """A piece's arrays, or None if it is empty.  The file stays mapped, but its pages
    leave this process's memory afterwards, so that a model may be larger than that."""
    pieces = _mapped(folder)
    if name not in pieces:
        pieces[name] = _map(folder, name)
    if pieces[name] is None:
        yield None
        return
    pages, arrays = pieces[name]
    yield arrays
    pages.madvise(mmap.MADV_DONTNEED)


def _map(folder: str, name: str) -> tuple[mmap.mmap, dict[str, np.ndarray]] | None:
    """A file of a remote store is copied to a local one that vanishes with the mapping."""
    store, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return None
    if isinstance(store, fs.LocalFileSystem):
        file = open(path, "rb")
    else:
        file = tempfile.TemporaryFile()
        with store.open_input_stream(path) as raw:
            while chunk := raw.read(2**24):
                file.write(chunk)
        file.flush()
    with file:
        pages = mmap.mmap(file.fileno(), 0, mmap.MAP_SHARED, mmap.PROT_READ)
    batch = pa.ipc.open_file(pa.py_buffer(pages)).get_batch(0)
    # A column's last buffer holds its one value and lies in the file; taken as a scalar, it would be copied.
    return pages, {f.name: np.frombuffer(c.buffers()[-1], batch.schema.metadata[f.name.encode()].decode())
                   for f, c in zip(batch.schema, batch.columns)}


@dataclass
class Contexts:
    """Entries of a level: their piece, place in it, and (nearly) how often each occurs, 0 if never."""

    piece: np.ndarray
    node: np.ndarray
    count: np.ndarray

    def __getitem__(self, at: np.ndarray) -> Contexts:
        return Contexts(self.piece[at], self.node[at], self.count[at])


@dataclass
class Model:
    """Where the trie lies, the corpus's totals, and what split contexts' pieces
    need to know of each other.  Small beside the corpus."""

    folder: str
    pieces: int
    split: int  # occurrences from which a context's successors lie in several pieces
    bits: int  # of a piece's number, for each level
    tokens: int = 0
    words: int = 0
    # By level and piece: split contexts, and the share of each that the piece holds ...
    shares: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    # ... or, by the context's own piece, what each leaves to shorter contexts.
    rests: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (or -1) and count of each word, given by its hash."""
        number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        for piece, rows in _groups(hashes % self.pieces):
            with opened(self.folder, f"words-{piece}") as level:
                if level is None:
                    continue
                at = np.minimum(np.searchsorted(level["hashes"], hashes[rows]), len(level["hashes"]) - 1)
                same = level["hashes"][at] == hashes[rows]
                number[rows[same]] = at[same] * self.pieces + piece
                count[rows[same]] = unpack(level["counts"], int(level["width"][0]), at[same])
        return number, count

    def contexts(self, number: np.ndarray, count: np.ndarray) -> Contexts:
        """Words, as from ``find_words``, as contexts of one word."""
        return Contexts(number % self.pieces, number // self.pieces, count)

    def piece_of(self, level: int, context: Contexts, word: np.ndarray) -> np.ndarray:
        """The piece of ``level`` (the words in a context) in which ``word`` follows ``context``."""
        parts = np.minimum(context.count // self.split + 1, (1 << self.bits) - 1)
        return context.piece | np.where(parts > 1, 1 + word % parts, 0) << self.bits * level

    def find_successors(self, level: int, context: Contexts,
                        word: np.ndarray) -> tuple[np.ndarray, np.ndarray, Contexts]:
        """For known contexts: the discounted probability of ``word`` after each, the
        share that the context leaves to shorter ones, and both as a longer context."""
        seen, rest, place = np.zeros(len(word)), np.ones(len(word)), np.full(len(word), -1)
        pieces = self.piece_of(level, context, word)
        for piece, rows in _groups(pieces):
            with opened(self.folder, f"successors-{level}-{piece}") as entries:
                if entries is None:
                    continue
                node = context.node[rows]
                order = np.argsort(node)  # so that neighbours in the file are read together
                order = order[:np.searchsorted(node, len(entries["rest"]), sorter=order)]
                rows, node = rows[order], node[order]
                rest[rows] = SHARES[entries["rest"][node]]
                there, at = _successors(entries, node, word[rows])
                share = SHARES[entries["seen"][at]]
            if (level, piece) in self.shares:
                split, part = self.shares[level, piece]
                share *= part[np.searchsorted(split, node[there])]
            seen[rows[there]], place[rows[there]] = share, at
        often = np.flatnonzero(context.count >= self.split)
        for piece, rows in _groups(context.piece[often]):
            split, left = self.rests[level, piece]
            rest[often[rows]] = left[np.searchsorted(split, context.node[often[rows]])]
        count = np.where(place >= 0, np.rint(seen * context.count + DISCOUNT), 0).astype(np.int64)
        return seen, rest, Contexts(pieces, place, count)

    def score(self, texts: list[str | None]) -> pd.DataFrame:
        """Tokens, known tokens, and log10 probabilities of each text."""
        hashes, token, text = tokenize(texts)
        number, count = self.find_words(hashes)
        own = (count + 1) / (self.tokens + self.words + 1)
        pairs, which = np.unique(_pairs(token, len(hashes)), return_inverse=True)
        before, word = np.divmod(pairs, max(len(hashes), 1))
        seen, rest = np.zeros(len(pairs)), np.ones(len(pairs))
        # Unknown words get only what the word before leaves to others.
        known = count[before] > 0
        seen[known], rest[known], found = self.find_successors(
            1, self.contexts(number, count)[before[known]], number[word[known]])
        chance = (seen + rest * own[word])[which]
        # A text's first word has only the end before it; others may follow a known pair.
        place = np.full(len(pairs), -1)
        place[known] = np.arange(len(found.node))
        at = _inner(text)
        context = place[which[at - 1]]
        at, context = at[context >= 0], context[context >= 0]
        at, context = at[found.count[context] > 0], context[found.count[context] > 0]
        seen, rest, _ = self.find_successors(2, found[context], number[token[at]])
        chance[at] = seen + rest * chance[at]
        size = len(texts)
        return pd.DataFrame({
            "n_tokens": np.bincount(text, minlength=size),
            "n_known": np.bincount(text[count[token] > 0], minlength=size),
            "base_score": np.bincount(text, np.log10(own)[token], size),
            "score": np.bincount(text, np.log10(chance), size)})


def _successors(entries: dict[str, np.ndarray], node: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the words follow their context ``node``, and where: a binary search in
    the context's own range, for all at once."""
    low, stop = (pointers_at(entries, node + k) for k in (0, 1))
    there, width = np.flatnonzero(low < stop), int(entries["bits"][0])
    # Halve each range until one entry is left, the last that isn't above the word.
    open_ = np.flatnonzero(stop - low > 1)
    first, last, wanted = low[open_], stop[open_], word[open_]
    while len(open_):
        middle = first + last >> 1
        above = unpack(entries["words"], width, middle) > wanted
        first, last = np.where(above, first, middle), np.where(above, middle, last)
        low[open_] = first
        more = np.flatnonzero(last - first > 1)
        open_, first, last, wanted = open_[more], first[more], last[more], wanted[more]
    there = there[unpack(entries["words"], width, low[there]) == word[there]]
    return there, low[there]


def _groups(piece: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each piece and the rows that belong to it."""
    if len(piece) and piece.max() < 2**16:
        piece = piece.astype(np.uint16)  # sorted in linear time
    order = np.argsort(piece, kind="stable")
    starts = np.flatnonzero(np.diff(piece[order].astype(np.int64), prepend=-1))
    return zip(piece[order[starts]].tolist(), np.split(order, starts[1:]) if len(starts) else [])


def _hashes(words: pa.LargeStringArray) -> np.ndarray:
    """A 63-bit number for each word (none empty): the sum of its bytes, each mixed
    with its place in the word by SplitMix64."""
    _, offsets, data = words.buffers()
    starts = np.frombuffer(offsets, np.int64, len(words) + 1)
    letters = np.frombuffer(data, np.uint8, starts[-1]).astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(starts[:-1], np.diff(starts))
    mixed = (letters | place.astype(np.uint64) << 8) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (np.add.reduceat(mixed ^ mixed >> 31, starts[:-1]) >> 1).astype(np.int64)


def tokenize(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, the index of each token in them, and its text.

    Words are what ASCII white space separates, A-Z in lower case; an end follows.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(pa.array(texts, pa.large_string()), "")))
    words = split.flatten()
    some = pc.not_equal(words, "")
    coded = words.filter(some).dictionary_encode()
    sizes = np.bincount(pc.list_parent_indices(split).filter(some), minlength=len(texts)) + 1
    token = np.full(sizes.sum(), len(coded.dictionary))
    inner = np.ones(len(token), bool)
    inner[np.cumsum(sizes) - 1] = False
    token[inner] = coded.indices
    return (_hashes(pa.concat_arrays([coded.dictionary, pa.array([END], pa.large_string())])),
            token, np.repeat(np.arange(len(texts)), sizes))


def _pairs(token: np.ndarray, words: int) -> np.ndarray:
    """Each token and the one before it as one number.  The last token is an end,
    and so stands before the first."""
    return np.roll(token, 1) * words + token


def _inner(text: np.ndarray) -> np.ndarray:
    """Where the tokens are that aren't the first of their text."""
    return np.flatnonzero(np.diff(text, prepend=-1) == 0)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``counts`` over equal columns of ``keys``, in their order."""
    if not len(counts):
        return keys, counts
    sizes = [int(row.max()) + 1 for row in keys]
    if math.prod(sizes) < 2**63:  # as one number each, they sort several times faster
        joined = keys[0]
        for row, size in zip(keys[1:], sizes[1:]):
            joined = joined * size + row
        order = np.argsort(joined)
        starts = np.flatnonzero(np.diff(joined[order], prepend=-1))
    else:
        order = np.lexsort(keys[::-1])
        starts = np.flatnonzero((np.diff(keys[:, order], prepend=-1) != 0).any(axis=0))
    return keys[:, order[starts]], np.add.reduceat(counts[order], starts)


def _chunks(texts: pd.Series) -> list[list[str | None]]:
    """The texts in their order, in lists of bounded length (or of one longer text)."""
    chunks, size = [[]], 0
    for text in texts.tolist():
        size += len(text or "") + 1
        if size > CHUNK and chunks[-1]:
            chunks.append([])
            size = len(text or "") + 1
        chunks[-1].append(text)
    return chunks


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of words."""
    def out() -> pd.DataFrame:
        (word,), counts = _summed(np.concatenate([k for k, _ in held], axis=1), np.concatenate([n for _, n in held]))
        return pd.DataFrame({"word": word, "n": counts})

    held: list = []
    for batch in batches:
        for texts in _chunks(batch["text"]):
            hashes, token, _ = tokenize(texts)
            held.append((hashes[None], np.bincount(token, minlength=len(hashes))))
            if sum(len(n) for _, n in held) > HELD:
                yield out()
                held = []
    if held:
        yield out()


def _count_successors(batches: Iterator[pd.DataFrame], model: Model, level: int) -> Iterator[pd.DataFrame]:
    """Partial counts of the words after each context of ``level`` words, packed by piece."""
    def out() -> pd.DataFrame:
        keys, counts = _summed(np.concatenate([k for k, _ in held], axis=1), np.concatenate([n for _, n in held]))
        starts = np.flatnonzero(np.diff(keys[0], prepend=-1))
        parts = np.split(np.stack([keys[1], keys[2], counts]), starts[1:], axis=1)
        return pd.DataFrame({"piece": keys[0][starts], "counts": [_to_bytes(p) for p in parts]})

    held: list = []
    for texts in (part for b in batches for part in _chunks(b["text"])):
        hashes, token, text = tokenize(texts)
        number, count = model.find_words(hashes)
        pairs, which, times = np.unique(_pairs(token, len(hashes)), return_inverse=True, return_counts=True)
        before, last = np.divmod(pairs, len(hashes))
        context, word = model.contexts(number, count)[before], number[last]
        if level == 2:
            at = _inner(text)
            context = model.find_successors(1, context, word)[2][which[at - 1]]
            word, times = number[token[at]], np.ones(len(at), np.int64)
        if len(times):
            held.append((np.stack([model.piece_of(level, context, word), context.node, word]), times))
        if sum(len(n) for _, n in held) > HELD:
            yield out()
            held = []
    if held:
        yield out()


def _to_bytes(rows: np.ndarray) -> bytes:
    """Three rows of numbers, the first ascending, with bytes of equal weight side by
    side.  Most are zero; a mask of 24 bits says which of these planes aren't, and are kept."""
    rows = np.stack([np.diff(rows[0], prepend=0), *rows[1:]]).astype("<i8")
    planes = rows.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1).reshape(24, -1)
    kept = planes.any(axis=1)
    kept[16] = True  # the lowest byte of the counts, so that the length is known
    return np.packbits(kept).tobytes() + planes[kept].tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    data = np.frombuffer(data, np.uint8)
    kept = np.unpackbits(data[:3]).astype(bool)
    planes = np.zeros((24, (len(data) - 3) // kept.sum()), np.uint8)
    planes[kept] = data[3:].reshape(kept.sum(), -1)
    rows = np.ascontiguousarray(planes.reshape(3, 8, -1).transpose(0, 2, 1)).view("<i8")[..., 0]
    rows[0] = np.cumsum(rows[0])
    return rows


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count the words and successors of all of ``docs`` and write the trie below
    the shared folder.  A null text counts as an empty one, which is one end."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    piece_tokens = max(PIECE_TOKENS, size // (6 << PART_BITS - 1))
    model = Model(new_work_folder(spark, "language-model"), 1 << (size // (6 * piece_tokens)).bit_length(),
                  max(piece_tokens // 4, 1), PART_BITS)

    def words_piece(rows: pd.DataFrame) -> pd.DataFrame:
        (hashes,), counts = _summed(rows["word"].to_numpy()[None], rows["n"].to_numpy())
        width = int(counts.max()).bit_length()
        save(model.folder, f"words-{hashes[0] % model.pieces}", {
            "hashes": hashes, "counts": pack(counts, width), "width": np.array([width])})
        return pd.DataFrame({"tokens": [counts.sum()], "words": [len(counts)]})

    partial = texts.mapInPandas(_count_words, "word long, n long")
    totals = partial.groupBy((F.col("word") % model.pieces).alias("piece")).applyInPandas(
        words_piece, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first()
    model.tokens, model.words = totals[0] or 0, totals[1] or 0

    _add_level(texts, model, 1)
    _add_level(texts, model, 2)
    return model


def _add_level(texts: DataFrame, model: Model, level: int) -> None:
    """Write the successors of all contexts of ``level`` words."""
    def successors_piece(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        piece, parts = int(key[0]), np.concatenate([_from_bytes(b) for b in rows["counts"]], axis=1)
        (node, word), counts = _summed(parts[:2], parts[2])
        del parts
        kinds, total = np.bincount(node), np.bincount(node, counts)
        width = max(1, int(word.max()).bit_length())
        save(model.folder, f"successors-{level}-{piece}", {
            "words": pack(word, width), "bits": np.array([width]),
            "seen": _quantised((counts - DISCOUNT) / total[node]),
            "rest": _quantised(DISCOUNT * kinds / np.maximum(total, 1)),
            **encode_pointers(np.concatenate([[0], np.cumsum(kinds)]))})
        split = np.flatnonzero(kinds if piece >> model.bits * level else [])
        return pd.DataFrame({"piece": np.full(len(split), piece), "node": split,
                             "total": total[split], "kinds": kinds[split]})

    counts = texts.mapInPandas(lambda b: _count_successors(b, model, level), "piece long, counts binary")
    split = counts.groupBy("piece").applyInPandas(
        successors_piece, "piece long, node long, total double, kinds long").toPandas().sort_values("node")
    split["of"] = split["piece"] & (1 << model.bits * level) - 1
    whole = split.groupby(["of", "node"])[["total", "kinds"]].transform("sum")
    split["share"], split["rest"] = split["total"] / whole["total"], DISCOUNT * whole["kinds"] / whole["total"]
    for piece, rows in split.groupby("piece"):
        model.shares[level, piece] = rows["node"].to_numpy(), rows["share"].to_numpy()
    for piece, rows in split.drop_duplicates(["of", "node"]).groupby("of"):
        model.rests[level, piece] = rows["node"].to_numpy(), rows["rest"].to_numpy()


def _quantised(share: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-STEP * np.log10(np.maximum(share, 1e-9))), 0, 255).astype(np.uint8)


def score(docs: DataFrame, model: Model, text: str = "text", to: str = "lm") -> DataFrame:
    """``docs`` with a struct ``to``: ``n_tokens`` (words and the end), ``n_known`` of
    them, and the log10 probability of the whole text by word frequencies alone
    (``base_score``) and by the model (``score``).  A null text is an empty one."""
    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([model.score(part) for part in _chunks(texts)], ignore_index=True)

    return docs.withColumn(to, scored(F.col(text)))
