"""Token ids of whole texts, encoding each distinct word once.

A byte-level BPE vocabulary never merges across the boundary between a
non-space character and a space. A text can therefore be cut there, each
distinct word encoded once, and the ids put together again: the result equals
the encoding of the whole text, at a fraction of the work. Cutting, finding the
distinct words and putting ids together run on Arrow arrays.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "byte_bpe_50k.json"
# The id that ends each document.
END_ID = 0
# Bytes of pieces kept per Python worker; the store is emptied when it is full, so
# memory does not grow with the corpus. Longer pieces, such as whole texts, are not kept.
KEPT_BYTES = 150_000_000
KEPT_LENGTH = 64
# What a kept piece takes besides its characters and ids.
ENTRY_BYTES = 170
# Bytes of text encoded at a time.
SLICE_BYTES = 8_000_000

# The characters with the Unicode property White_Space, as the vocabulary's own
# split pattern takes white space.
SPACE = r"\t-\r \x85\xa0  -     　"
LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ʯ"
# A run of common letters before an ASCII character that is no letter; any other
# word; white space before white space; single white space. A space belongs to
# the word after it.
CHUNKS = re.compile(
    rf" ?[{LETTER}]++(?=[\x00-@\[-`{{-\x7f]|$)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]"
)

# A space and common letters: one word to the vocabulary's split pattern as well.
PLAIN = re.compile(rf" [{LETTER}]+")
# The vocabulary writes each byte as a character: printable Latin-1 as it is, the rest from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
SHOWN = {byte: 0x100 + n for n, byte in enumerate(b for b in range(0x100) if b not in PRINTABLE)}
SHOWN_SPACE = chr(SHOWN[0x20])


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file's bytes (1.5 MB), which travel with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def strings(texts: pa.Array) -> list[str]:
    """The values of ``texts``, in a tenth of the time that ``to_pylist`` takes."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class TextEncoder:
    """Encodes texts to token ids with the vocabulary given as a file's bytes."""

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        # White space around a special token's string is split in its own way.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenize = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}
        self.kept = 0

    def word(self, word: str) -> bytes:
        """The ids of a :data:`PLAIN` word."""
        shown = SHOWN_SPACE + word[1:] if word.isascii() else word.encode().decode("latin-1").translate(SHOWN)
        return array("I", [token.id for token in self.tokenize(shown)]).tobytes()

    def pieces(self, texts: list[str]) -> list[bytes]:
        """Of each text, the ids as little-endian unsigned 32-bit integers."""
        if self.kept > KEPT_BYTES:
            self.known, self.kept = {}, 0
        known = self.known
        unknown = [t for t in texts if t not in known]
        every = "\n".join(unknown)
        special = [s for s in self.special if s in every]
        # Letters after the first character leave nothing to cut.
        cut = [[t] if t[1:].isalpha() or special and any(s in t for s in special) else CHUNKS.findall(t) for t in unknown]
        new = [c for c in dict.fromkeys(chain.from_iterable(cut)) if c not in known]
        # The model alone takes half the time of the whole tokenizer, which would split these words no further.
        fresh = {c: self.word(c) for c in new if PLAIN.fullmatch(c)}
        new = [c for c in new if c not in fresh]
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        fresh.update([(c, array("I", e.ids).tobytes()) for c, e in zip(new, encoded)])
        known.update(fresh)
        joined = {t: b"".join([known[c] for c in chunks]) for t, chunks in zip(unknown, cut) if len(chunks) != 1}
        known.update(joined)
        found = [known[t] for t in texts]
        for t, ids in chain(fresh.items(), joined.items()):
            if len(t) <= KEPT_LENGTH:
                self.kept += ENTRY_BYTES + len(t) + len(ids)
            else:
                known.pop(t, None)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, each followed by :data:`END_ID`, and where each text ends.

        A null text is empty.
        """
        texts = pc.fill_null(texts, "")
        words = pc.split_pattern(texts, " ")
        starts = words.offsets.to_numpy().astype(np.int64)
        starts, count = starts[:-1] - starts[0], np.diff(starts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        firsts = pc.list_element(words, 0).dictionary_encode() if len(texts) else coded
        # A cut beside white space is none: such texts are encoded as one piece.
        trimmed = pc.utf8_trim_whitespace(distinct)
        open_word = pc.or_(pc.equal(trimmed, ""), pc.not_equal(trimmed, distinct)).to_numpy(zero_copy_only=False)
        index = coded.indices.to_numpy().astype(np.int64)
        whole = np.zeros(len(texts), bool)
        if open_word.any():
            whole[np.searchsorted(starts, np.flatnonzero(open_word[index]), "right") - 1] = True
        ids = self.pieces(
            strings(pc.binary_join_element_wise(pa.scalar(""), distinct, " "))
            + strings(firsts.dictionary)
            + strings(texts.filter(pa.array(whole)))
        )
        ids.append(array("I", [END_ID]).tobytes())
        index[starts] = len(distinct) + firsts.indices.to_numpy()
        # Each text's pieces and then the end; a text encoded whole is one piece.
        keep = np.repeat(~whole, count)
        index[starts[whole]] = len(distinct) + len(firsts.dictionary) + np.arange(whole.sum())
        keep[starts[whole]] = True
        ends = np.cumsum(np.where(whole, 1, count))
        index = np.insert(index[keep], ends, len(ids) - 1)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        table = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
            pa.array(np.frombuffer(b"".join(ids), "<u4")),
        )
        tokens = table.take(pa.array(index)).flatten().to_numpy()
        return tokens, np.cumsum(sizes[index])[ends + np.arange(len(texts))]


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> TextEncoder:
    """The encoder of this Python worker, shared by the tasks it runs."""
    return TextEncoder(vocabulary)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``size`` bytes of text; a longer text stands alone.

    After the last one, memory that Arrow keeps for later goes back to the system: Python
    workers live on when their task ends, next to those of the tasks that follow.
    """
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
    start = 0
    while start < len(total):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()
