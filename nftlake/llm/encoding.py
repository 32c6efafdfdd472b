"""Token ids of whole texts, with a memory of the words already encoded.

A byte-level BPE tokenizer never merges across the border between a
non-space character and the space after it, nor between a letter or digit and
the mark after it, so a text is encoded as the sequence of the pieces between
those borders. A piece is encoded once per worker and then looked up; texts
with runs of white space or special tokens go to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np

_RUN = re.compile(r"\s\s|\0").search
# Pieces that the tokenizer does not divide before merging: letters, digits or marks alone, after one space at most.
_UNDIVIDED = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+|[!-/:-@\[-`{-~]+)").fullmatch
# Pieces remembered per worker: those of late use, and as many from before.
_MEMORY = 300_000
_WORD = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``tokenizers`` does without adding special tokens."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # The merges alone, for pieces whose borders are known: finding them takes the tokenizer most of its time.
        self.merge, level = self.tokenizer.model.tokenize, ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(32, 0x250)}
        # Strings of special tokens get their own ids wherever they stand, so their texts are encoded whole.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.newline = self.ids("\n")
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encodes new pieces: undivided ones by the merges alone, most others in one call, as lines of one text."""
        plain = []
        for w in words:
            if _UNDIVIDED(w):
                ids = [t.id for t in self.merge(w.translate(self.spelling))]
                self.known[w] = pack(f"<{len(ids)}I", *ids)
            elif w[-1].isspace() or w[0].isspace() and w[0] != " ":
                # White space at its end, or other than one space before it, would join the line end.
                self.known[w] = self.ids(w)
            else:
                plain.append(w)
        if not plain:
            return
        joined = np.frombuffer(self.ids("\n".join(plain)), "<u4")
        ends = np.flatnonzero(joined == np.frombuffer(self.newline, "<u4")[0])
        if len(ends) != len(plain) - 1:
            self.known.update((w, self.ids(w)) for w in plain)
            return
        raw, start = joined.tobytes(), 0
        for w, end in zip(plain, [*(ends * 4).tolist(), len(raw)], strict=True):
            self.known[w] = raw[start:end]
            start = end + 4

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of different pieces. The memory keeps those in use and forgets what was not met for long."""
        if len(self.known) > _MEMORY:
            self.known, self.before = {}, self.known
        new = []
        for w in words:
            if w not in self.known:
                if (ids := self.before.get(w)) is None:
                    new.append(w)
                else:
                    self.known[w] = ids
        self._learn(new)
        return [self.known[w] for w in words]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; NULL counts as empty."""
        import pyarrow as pa

        whole = {i: self.ids(t) for i, t in enumerate(texts) if t and (_RUN(t) or any(s in t for s in self.special))}
        parts = [b"" if not t or i in whole else t.encode() for i, t in enumerate(texts)]
        raw = b"".join(parts)
        if not raw:
            return [whole.get(i, b"") for i in range(len(texts))]
        # A piece begins with each text, space and line end, after a line end, and with a mark after a letter or digit.
        begins = np.cumsum([0, *map(len, parts)])
        at = np.frombuffer(raw, "u1")
        first = (at == 32) | (at == 10)
        first[1:] |= (at[:-1] == 10) | _MARK[at[1:]] & _WORD[at[:-1]]
        first[begins[begins < len(raw)]] = True
        first = np.append(np.flatnonzero(first), len(raw))
        pieces = pa.LargeStringArray.from_buffers(
            len(first) - 1, pa.py_buffer(first.astype("i8")), pa.py_buffer(raw)).dictionary_encode()
        ids = pa.array(self._look_up(pieces.dictionary.to_pylist()), pa.large_binary()).take(pieces.indices)
        _, ends, joined = ids.buffers()
        ends = np.frombuffer(ends, "i8")[ids.offset:][np.searchsorted(first, begins)].tolist()
        joined = memoryview(joined)
        return [whole[i] if i in whole else bytes(joined[a:b]) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True))]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(tokenizer_file)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_slices(batch, column: str = "text", characters: int = 4_000_000):
    """Cuts an Arrow batch into slices of about ``characters`` of text, one row at least."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, base + characters, "right")))
        yield batch.slice(start, end - start)
        start = end
