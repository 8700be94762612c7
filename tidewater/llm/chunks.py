"""Texts as sequences of distinct chunks, so that a tokenizer sees each once.

Tokenizers that split at spaces give a text the tokens of its chunks, one after
the other.  Corpora repeat most words, so few chunks are left to encode."""

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SPACE_BYTE = 0x20
LETTER = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


def _after_visible(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely not white space."""
    last, second, third = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    # White space beyond ASCII: two bytes from C2, or three from E1 to E3
    # with 80, 81 or 9A in the middle.  Others of that form only lose a cut.
    wide = (last >= 0x80) & ((second == 0xC2) | (np.isin(third, (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x80, 0x81, 0x9A))))
    return (last > SPACE_BYTE) & ~wide


def distinct_chunks(texts: pa.Array, after_letters: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut each text before every space that follows a visible character, and
    if ``after_letters`` also between an ASCII letter and an ASCII character
    that is none.

    Returns the distinct chunks, the number of each chunk of all texts in
    order, and where each text's chunks begin (and the last ones end).  A null
    or empty text has none."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    cuts = np.flatnonzero(data[1:] == SPACE_BYTE) + 1
    cuts = [ends, cuts[_after_visible(data, cuts)]]
    if after_letters:
        cuts.append(np.flatnonzero(LETTER[data[:-1]] & ~LETTER[data[1:]] & (data[1:] < 0x80)) + 1)
    edges = np.sort(np.concatenate(cuts).astype(np.int32))
    edges = edges[np.diff(edges, prepend=-1) > 0]
    chunks = pa.Array.from_buffers(pa.string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    coded = chunks.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(edges, ends)


def take_lists(lists: pa.ListArray, codes: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Values of the chunks of all texts in order, and where each text's begin."""
    sizes = lists.value_lengths().to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes[codes], dtype=np.int64)])[bounds]
    return lists.take(pa.array(codes)).flatten(), ends


class ChunkEncoder:
    """Token ids of chunks by ``encode``, which takes a list of texts.

    Keeps the ids of about ``kept`` short chunks, so that a worker encodes a
    common word once and not once a batch."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], kept: int = 500_000):
        self.encode, self.kept, self.known = encode, kept, {}

    def __call__(self, chunks: pa.Array) -> pa.ListArray:
        texts = chunks.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, texts))
        new = [i for i, found in enumerate(ids) if found is None]
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            for i, found in zip(part, self.encode([texts[i] for i in part])):
                ids[i] = array("i", found).tobytes()
        if len(self.known) > self.kept:
            self.known.clear()
        self.known.update((texts[i], ids[i]) for i in new if len(texts[i]) < 32)
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))


def word_encoder(definition: str, as_word: Callable[[str], str]) -> ChunkEncoder:
    """Encoder by a tokenizer's definition, without special tokens.

    ``as_word`` turns the letters of a chunk that is one ASCII word, perhaps
    behind a space, into what the tokenizer's model gets to see of it.  The
    model alone encodes such words, which saves two thirds of the time."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokens = tokenizer.model.tokenize

    def encode(texts: list[str]) -> list[list[int]]:
        plain = [t.isascii() and t.removeprefix(" ").isalpha() for t in texts]
        rest = iter(tokenizer.encode_batch_fast([t for t, known in zip(texts, plain) if not known], add_special_tokens=False))
        return [[token.id for token in tokens(as_word(t))] if known else next(rest).ids for t, known in zip(texts, plain)]

    return ChunkEncoder(encode)
