"""BPE encoding and decoding with a segment tree over adjacent pair ranks.

A word starts as one token for each byte. The leaves of its segment tree hold
the merge ranks of neighbouring token pairs, and every inner node the smallest
(rank, position) below it, so the root is the leftmost pair of lowest rank.
Merging it changes three leaves, each updated along its path to the root, until
no pair can merge. The trees of all new words of a batch advance together as
columns of one array.

Text preparation (Unicode form, lower case, the split into words, special
tokens) follows the tokenizer file. Each distinct piece of text between white
space and punctuation is encoded once and remembered.
"""

from __future__ import annotations

import functools
import json
import os
import string
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NONE = np.iinfo(np.int64).max

#: Texts are encoded in runs of about this many bytes. Nearly every piece of a worker's first
#: texts is new, and takes some hundred bytes until it is encoded.
BLOCK_BYTES = 1 << 20
#: Leaves of the segment trees that advance together.
TREE_LEAVES = 1 << 18


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(0x100 + hidden.index(b)) for b in range(256)]


class PairMerger:
    """Merges the tokens of words by the ranks of a BPE merge table."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str) -> None:
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.final = np.array([vocabulary[c + suffix] for c in letters], np.int64)
        self.size = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.merged = merged
        # Pairs listed twice keep their last rank, as in a mapping from pair to rank.
        latest = dict(zip(pairs.tolist(), range(len(pairs)), strict=True))
        self.pairs = np.array(sorted(latest), np.int64)
        self.ranks = np.array([latest[p] for p in self.pairs.tolist()], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """rank * width + position for each pair, or NONE for pairs that don't merge."""
        pair = left * self.size + right
        i = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[i] == pair, self.ranks[i] * width + at, NONE)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word. Words are grouped by length to share array shapes."""
        out: list[list[int]] = [[]] * len(words)
        widths = np.array([1 << max(0, len(w) - 1).bit_length() for w in words], np.int64)
        for width in np.unique(widths):
            chosen = np.flatnonzero(widths == width)
            step = max(1, TREE_LEAVES // int(width))
            for at in range(0, len(chosen), step):
                part = chosen[at:at + step]
                for i, ids in zip(part, self._merge_equal([words[i] for i in part], int(width)),
                                  strict=True):
                    out[i] = ids
        return out

    def _merge_equal(self, words: list[bytes], width: int) -> list[list[int]]:
        count = np.array([len(w) for w in words], np.int64)
        rows = np.arange(len(words))
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
        raw = raw.reshape(len(words), width)
        token = self.inner[raw]
        token[rows, count - 1] = self.final[raw[rows, count - 1]]
        places = np.arange(width)
        token[places >= count[:, None]] = -1
        after = np.tile(places + 1, (len(words), 1))
        before = np.tile(places - 1, (len(words), 1))
        # tree[:, 1] is the root, tree[:, width + i] the leaf of the pair that starts at i.
        tree = np.full((len(words), 2 * width), NONE)
        valid = places[:-1] < count[:, None] - 1
        tree[:, width:2 * width - 1] = np.where(
            valid, self._rank(token[:, :-1], token[:, 1:], places[:-1], width), NONE)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(
                tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        live = np.flatnonzero(tree[:, 1] != NONE) if width > 1 else rows[:0]
        while live.size:
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            following = after[live, gone]
            previous = before[live, at]
            token[live, at] = self.merged[rank]
            token[live, gone] = -1
            after[live, at] = following
            has_next = following < count[live]
            before[live[has_next], following[has_next]] = at[has_next]
            self._update(tree, live, gone, np.full(len(live), NONE), width)
            right = token[live, np.minimum(following, width - 1)]
            value = np.where(has_next, self._rank(token[live, at], right, at, width), NONE)
            self._update(tree, live, at, value, width)
            has = previous >= 0
            some, left = live[has], previous[has]
            self._update(tree, some, left,
                         self._rank(token[some, left], token[some, at[has]], left, width), width)
            live = live[tree[live, 1] != NONE]
        kept = token >= 0
        ids, end = token[kept].tolist(), np.cumsum(kept.sum(axis=1)).tolist()
        return [ids[a:b] for a, b in zip([0, *end], end, strict=False)]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value: np.ndarray,
                width: int) -> None:
        node = at + width
        tree[rows, node] = value
        while width > 1:
            node = node // 2
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            width //= 2


class WordBpe:
    """Encodes and decodes texts by a tokenizer file with word-end BPE."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        # Only prepares texts, so it needs no second copy of the vocabulary.
        self.prepare = Tokenizer.from_str(json.dumps(
            spec | {"added_tokens": [], "post_processor": None,
                    "model": model | {"vocab": {}, "merges": []}}))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in {**model["vocab"], **self.special}.items()}
        self.names = np.array([names.get(i) for i in range(max(names) + 1)], object)
        self.byte = {ord(c): b for b, c in enumerate(byte_letters())}
        self.merger = PairMerger(model["vocab"], [m if isinstance(m, list) else m.split(" ")
                                                  for m in model["merges"]],
                                 model["end_of_word_suffix"] or "")

    def _split(self, piece: str) -> list[str]:
        """The words of a piece of text, each byte as its letter; special tokens stay whole."""
        for name in self.special:
            if name in piece:
                before, _, rest = piece.partition(name)
                return [*self._split(before), name, *self._split(rest)]
        ready = self.prepare.normalizer.normalize_str(piece)
        return [w for w, _ in self.prepare.pre_tokenizer.pre_tokenize_str(ready)]

    def _split_all(self, pieces: list[str]) -> list[list[str]]:
        """:meth:`_split` for many pieces, which are prepared as one text where they allow it."""
        # Lower-case ASCII letters are one word as they stand.
        split = {p: [p] for p in pieces if p.isascii() and p.isalpha() and p.islower()}
        rest = [p for p in pieces if p not in split]
        joint = [p for p in rest if ("<|" not in p or not any(s in p for s in self.special))
                 and (p.isascii() or p.split() == [p])]
        ready = self.prepare.normalizer.normalize_str(" ".join(joint))
        ends = list(accumulate(len(p) + 1 for p in ready.split(" ")))
        if joint and len(ends) == len(joint):
            found: list[list[str]] = [[] for _ in joint]
            i = 0
            for word, (at, _) in self.prepare.pre_tokenizer.pre_tokenize_str(ready):
                while at >= ends[i]:
                    i += 1
                found[i].append(word)
            split |= zip(joint, found, strict=True)
        return [split[p] if p in split else self._split(p) for p in pieces]

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The ids of each distinct word."""
        words = [w for w in dict.fromkeys(words) if w not in self.special]
        merged = self.merger.merge([w.translate(self.byte).encode("latin-1") for w in words])
        return dict(zip(words, merged, strict=True)) | {n: [i] for n, i in self.special.items()}

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each of some pieces of text that hold no ASCII white space."""
        split = self._split_all(pieces)
        ids = self.encode_words(w for s in split for w in s)
        return [[i for w in s for i in ids[w]] for s in split]

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings joined by spaces, as a file without a decoder asks for."""
        return " ".join(self.names[ids].tolist())

    def encode(self, text: str) -> list[int]:
        pieces = [p.decode() for p in text.encode().split()]
        return [i for ids in self.encode_pieces(pieces) for i in ids]


_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[list(string.ascii_letters.encode())] = True
_MARK[list(string.punctuation.encode())] = True


def pieces_of(text: bytes) -> list[bytes]:
    """Cut a text at white space and between an ASCII letter and a punctuation mark after it.

    Words end at both places, and fewer distinct pieces are left to encode. ASCII
    letters become lower case first, unless the text has combining marks
    (lead bytes CC and CD), which can join a small letter but not its capital.
    Texts that may hold special tokens are cut at white space only.
    """
    if b"<|" in text:
        return text.split()
    if b"\xcc" not in text and b"\xcd" not in text:
        text = text.lower()
    raw = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(_LETTER[raw[:-1]] & _MARK[raw[1:]]) + 1
    return np.insert(raw, ends, ord(" ")).tobytes().split()


class Pieces:
    """The token ids that pieces of text encode to, as the bytes of 32-bit integers.

    Remembers about ``most`` pieces between blocks of texts. When half as many were
    used since the last time, those not used since then are forgotten, so memory
    stays bounded and common words aren't learned again.
    """

    def __init__(self, codec: WordBpe, most: int = 300_000) -> None:
        self.codec, self.most = codec, most
        self.ids: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def learn(self, pieces: set[bytes]) -> None:
        if len(self.ids) > self.most // 2:
            self.ids, self.older = {}, self.ids
        new = pieces - self.ids.keys()
        for piece in new & self.older.keys():
            self.ids[piece] = self.older.pop(piece)
        new = list(new - self.ids.keys())
        split = self.codec._split_all([p.decode() for p in new])
        # A word made of plain letters may be known as a piece of its own.
        words_of_pieces = {w for s in split for w in s}
        own = {w: w.encode() for w in words_of_pieces if w.isascii()}
        coded = {w: self.ids[p] for w, p in own.items() if p in self.ids}
        for word, ids in self.codec.encode_words(words_of_pieces - coded.keys()).items():
            coded[word] = array("i", ids).tobytes()
        for piece, words in zip(new, split, strict=True):
            self.ids[piece] = (coded[words[0]] if len(words) == 1
                               else b"".join([coded[w] for w in words]))

    def encode(self, pieces: list[bytes]) -> np.ndarray:
        """The ids of a text that was cut into ``pieces``."""
        return np.frombuffer(b"".join(map(self.ids.__getitem__, pieces)), np.int32)


def runs_of_texts(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``text`` adds up to about ``max_bytes``."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(size // max_bytes)) + 1
    for a, b in pairwise([0, *cuts.tolist(), len(size)]):
        yield batch.slice(a, b - a)


@functools.lru_cache(maxsize=1)
def codec_of(path: str) -> WordBpe:
    """The codec of a tokenizer file, read once by each worker process."""
    return WordBpe(path)


def encode_block(known: Pieces, block: pa.RecordBatch) -> pa.RecordBatch:
    """The ``doc_id``, ``ids`` and ``decoded`` text of some documents."""
    split = [pieces_of(t or b"") for t in block["text"].to_pylist()]
    known.learn(set().union(*split))
    ids = [known.encode(s) for s in split]
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.int32), *ids])
    return pa.RecordBatch.from_arrays(
        [block["doc_id"], pa.ListArray.from_arrays(ends, flat),
         pa.array([known.codec.decode(i) for i in ids], pa.string())],
        ["doc_id", "ids", "decoded"])


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id``, the token ids of every whole text, and the text decoded from them.

    ``tokenizer`` is the path of a tokenizer file on the submitting machine; it
    is shipped to the executors. NULL and empty texts have no tokens.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Pieces(codec_of(SparkFiles.get(name)))
        for batch in batches:
            for block in runs_of_texts(batch, BLOCK_BYTES):
                yield encode_block(known, block)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def bpe_round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text and decode it again, with digests to compare both by.

    Returns one row for each row of ``docs``: the number of tokens, the SHA-256
    of the decimal ids joined by spaces and that of the decoded text, then the
    ``ids`` and the ``decoded`` text themselves.
    """
    return encode_documents(docs, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "ids", "decoded")
