"""Encode texts with a SentencePiece BPE vocabulary by suffix-array matching, and decode them.

Texts are cut where no piece can reach across: before spaces and around
characters outside the vocabulary.  The distinct parts of a batch are joined
into one text with a suffix array over it.  Binary search finds every place of
every piece at once.  The places are edges of a lattice, laid out by position,
and are then relaxed from left to right.

BPE has one encoding for each beginning of a part, hence one last piece there.
A piece is that last piece if merging it with the last piece before it would
change neither, so the relaxation gives the same ids as merging step by step.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_NEVER = np.iinfo(np.int64).max
_CACHE = 1 << 21


def _slot(key: np.ndarray) -> np.ndarray:
    return (key * 0x9E3779B1 >> 7) & (_CACHE - 1)


class Vocabulary:
    """Pieces and merge order of a model; small enough to travel with a task."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], byte_ids: Sequence[int], special: Sequence[int]):
        self.bytes = [p.encode("utf-8") for p in pieces]
        for value, i in enumerate(byte_ids):
            self.bytes[i] = bytes([value])
        for i in special:
            self.bytes[i] = b""
        hidden = {*byte_ids, *special}
        self.byte_ids = np.array(byte_ids)
        self.ids = {p: i for i, p in enumerate(pieces) if i not in hidden}
        self.longest = max(map(len, self.ids))
        self.alphabet = {c: k + 1 for k, c in enumerate(sorted({c for p in self.ids for c in p if c in self.ids}))}
        known = "".join(re.escape(c) for c in self.alphabet if c != SPACE)
        self.parts = re.compile(f"{SPACE}+[{known}]*|[{known}]+|.", re.DOTALL)
        self.size = np.array([len(p) for p in pieces])
        order = {s: k for k, s in enumerate(sorted(set(scores), reverse=True))}
        self.rank = np.array([order[s] for s in scores])
        self._find_edges(pieces)

    @cached_property
    def _code(self) -> np.ndarray:
        """Number of each character in the alphabet, 0 outside."""
        code = np.zeros(0x110000, dtype=">u2")
        code[[ord(c) for c in self.alphabet]] = list(self.alphabet.values())
        return code

    @cached_property
    def _recent(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of pieces asked about lately, and the answers."""
        return np.full(_CACHE, -1, dtype=np.int64), np.zeros(_CACHE, dtype=bool)

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        return cls([model.id_to_piece(i) for i in every], [model.get_score(i) for i in every], [i for i in every if model.is_byte(i)],
                   [i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)])

    def _merge(self, piece: str) -> tuple[list[int], tuple[int, int] | None]:
        """BPE of one piece by definition: best merge first, leftmost of equals; also the last merge."""
        symbols, last = list(piece), None
        while len(symbols) > 1:
            found = [(self.rank[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if a + b in self.ids]
            if not found:
                break
            k = min(found)[1]
            last = self.ids[symbols[k]], self.ids[symbols[k + 1]]
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
        return [self.ids[s] for s in symbols], last

    def _find_edges(self, pieces: Sequence[str]) -> None:
        """For each piece that merging can make: the symbols that stood at its two ends while it was made."""
        usable, left, right = [], {}, {}
        for piece, i in sorted(self.ids.items(), key=lambda x: len(x[0])):
            if all(c in self.alphabet for c in piece):
                made, last = self._merge(piece)
                if made == [i]:
                    usable.append(i)
                    left[i], right[i] = ([i, *side[part]] if last else [i] for side, part in ((left, last and last[0]), (right, last and last[1])))
        self.usable = np.array(usable)
        depth = max(map(len, [*left.values(), *right.values()]))
        self.left, self.right = (np.array([[*side.get(i, []), *[-1] * (depth - len(side.get(i, [])))] for i in range(len(pieces))]) for side in (left, right))
        self.left, self.right = self.left.astype(np.int32), self.right.astype(np.int32)
        merges = sorted((self.ids[p[:k]] * len(pieces) + self.ids[p[k:]], self.rank[i]) for p, i in self.ids.items()
                        for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids)
        self.merge_keys, self.merge_ranks = np.array(merges).reshape(-1, 2).T
        texts = [np.array([self.alphabet[c] for c in pieces[i]], dtype=">u2").tobytes() for i in usable]
        self.low = np.array(texts, dtype=f"S{2 * self.longest}")
        self.high = np.array([t.ljust(2 * self.longest, b"\xff") for t in texts], dtype=f"S{2 * self.longest}")

    def _stays_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge joins an end of ``a`` with the start of ``b`` while both are made."""
        apart = np.ones(len(a), dtype=bool)
        for i in range(self.right.shape[1]):
            x = self.right[a, i]
            for j in range(self.left.shape[1]):
                y = self.left[b, j]
                some = np.flatnonzero(apart & (x >= 0) & (y >= 0))
                if not len(some):
                    break
                key = x[some].astype(np.int64) * len(self.size) + y[some]
                at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
                hit = self.merge_keys[at] == key
                some, rank = some[hit], self.merge_ranks[at[hit]]
                before_a = self.rank[self.right[a[some], i - 1]] if i else _NEVER
                before_b = self.rank[self.left[b[some], j - 1]] if j else _NEVER
                apart[some[(rank < before_a) & (rank <= before_b)]] = False
        return apart

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_stays_apart``, with the answers for recent pairs kept in a table of fixed size."""
        keys, answers = self._recent
        key = a * len(self.size) + b
        slot = _slot(key)
        out = answers[slot]
        unknown = np.flatnonzero(keys[slot] != key)
        if len(unknown):
            new, at = np.unique(key[unknown], return_inverse=True)
            answer = self._stays_apart(*np.divmod(new, len(self.size)))
            out[unknown] = answer[at]
            place = _slot(new)
            keys[place] = new
            answers[place] = answer
        return out

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct parts made of known characters: where each begins (and the end), and all ids."""
        size = np.array([len(p) for p in parts])
        begin = np.concatenate(([0], np.cumsum(size + 1)))
        text = self._code[np.frombuffer(("\n".join([*parts, ""])).encode("utf-32-le"), dtype=np.uint32)]
        padded = np.concatenate([text, np.zeros(self.longest, dtype=">u2")]).astype(">u2")
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[: len(text)]
        suffixes = np.ascontiguousarray(suffixes).view(f"S{2 * self.longest}")[:, 0]
        order = np.argsort(suffixes)
        ranked = suffixes[order]
        first, last = np.searchsorted(ranked, self.low, "left"), np.searchsorted(ranked, self.high, "right")
        n = last - first
        place = order[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        piece = np.repeat(self.usable, n)
        edge = np.full((self.longest + 1, len(text) + 1), -1, dtype=np.int32)
        edge[self.size[piece], place + self.size[piece]] = piece  # by length and by where the piece ends
        best = np.full(len(text) + 1, -1, dtype=np.int64)
        for end in range(1, int(size.max(initial=0)) + 1):
            open_ = begin[:-1][size >= end] + end
            for length in range(min(end, self.longest), 0, -1):
                tried = edge[length, open_]
                some = np.flatnonzero(tried >= 0)
                if not len(some):
                    continue
                here, token = open_[some], tried[some].astype(np.int64)
                good = np.ones(len(some), dtype=bool) if end == length else self.fits(best[here - length], token)
                best[here[good]] = token[good]
                open_ = np.delete(open_, some[good])
                if not len(open_):
                    break
        at, live, steps = begin[:-1] + size, np.arange(len(parts)), []
        count = np.zeros(len(parts), dtype=np.int64)
        while len(live):
            token = best[at[live]]
            steps.append((live, token))
            count[live] += 1
            at[live] -= self.size[token]
            live = live[at[live] > begin[live]]
        starts = np.concatenate(([0], np.cumsum(count)))
        ids = np.zeros(starts[-1], dtype=np.int32)
        for back, (who, token) in enumerate(steps, 1):
            ids[starts[who + 1] - back] = token
        return starts, ids

    def encode(self, texts: Sequence[str], block: int = 1 << 19) -> list[np.ndarray]:
        """Ids of each text."""
        seen: dict[str, int] = {}
        used = [np.array([seen.setdefault(p, len(seen)) for p in self.parts.findall(SPACE + t.replace(" ", SPACE))] if t else [], dtype=np.int64)
                for t in texts]
        parts = list(seen)
        known = [k for k, p in enumerate(parts) if p[0] in self.alphabet]
        known.sort(key=lambda k: len(parts[k]))
        count, found = np.zeros(len(parts), dtype=np.int64), []
        at = size = 0
        for end, k in enumerate(known, 1):
            size += len(parts[k]) + 1
            if size >= block or end == len(known):
                starts, ids = self._encode_parts([parts[j] for j in known[at:end]])
                count[known[at:end]] = np.diff(starts)
                found.append(ids)
                at, size = end, 0
        other = [k for k, p in enumerate(parts) if p[0] not in self.alphabet]
        for k in other:
            found.append(self.byte_ids[list(parts[k].encode("utf-8"))])
            count[k] = len(found[-1])
        order = np.array(known + other, dtype=np.int64)
        start = np.zeros(len(parts), dtype=np.int64)
        start[order] = np.cumsum(count[order]) - count[order]
        ids = np.concatenate([np.zeros(0, dtype=np.int32), *found]).astype(np.int32)
        out = []
        for u in used:
            n = count[u]
            out.append(ids[np.repeat(start[u] - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text[:1] == " " else text


def encode_documents(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     verify: bool = False) -> DataFrame:
    """The id and the piece ids (``pieces``) of each row, equal to those of the SentencePiece library.

    ``model_file`` is a BPE model with byte fallback and no other normalisation
    than the space in front; by default ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names.  Null texts have null pieces, empty ones none.
    With ``verify``, ``decodes`` tells whether the pieces decode to the text.
    """
    vocabulary = Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at:at + 2000]
                pieces = vocabulary.encode([t or "" for t in part["text"]])
                out = pd.DataFrame({"id": part["id"].to_numpy(),
                                    "pieces": [None if t is None else p for t, p in zip(part["text"], pieces, strict=True)]})
                if verify:
                    out["decodes"] = [t is None or vocabulary.decode(p) == t for t, p in zip(part["text"], pieces, strict=True)]
                yield out

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, pieces array<int>" + ", decodes boolean" * verify
    return texts.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, model_file: str | None = None, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """The id and the text of each row of piece ids.

    It is the encoded text, but that the character U+2581 comes back as a space.
    """
    vocabulary = Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "text": [None if p is None else vocabulary.decode(p) for p in batch["pieces"]]})

    given = encoded.select(F.col(id_col).cast("long").alias("id"), F.col(pieces_col).alias("pieces"))
    return given.mapInPandas(run, "id long, text string").withColumnRenamed("id", id_col)
