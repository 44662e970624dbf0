"""Token ids of whole texts, by a tokenizer file of the tokenizers library (byte-level BPE)."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

END_ID = 0
# Characters of the texts that are best encoded together: more share more words, but take more memory.
TEXT_AT_ONCE = 16 << 20
# Words that are passed to the tokenizer as one text.
WORDS_AT_ONCE = 50_000

LETTER, DIGIT, SPACE, MARK, QUOTE, OTHER = range(6)
KINDS = np.array([SPACE if chr(b) in "\t\n\v\f\r " else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit()
                  else QUOTE if chr(b) == "'" else MARK if 32 < b < 127 else OTHER for b in range(128)] + [OTHER] * 128, np.uint8)


def byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of character that each byte belongs to; Latin letters beyond ASCII are letters, the rest is other."""
    kinds = KINDS[data]
    first, second = data[:-1], data[1:]
    latin = np.flatnonzero((first >= 0xC3) & (first <= 0xC8) & ~((first == 0xC3) & ((second == 0x97) | (second == 0xB7))))
    kinds[latin] = kinds[latin + 1] = LETTER
    return kinds


def cut_places(data: np.ndarray) -> np.ndarray:
    """Where UTF-8 text may be cut without changing its tokens.

    The tokenizer first splits a text into words with the blank before them,
    runs of marks and runs of white space, and never joins these again.
    """
    kinds = byte_kinds(data)
    before, here, after = kinds[:-2], kinds[1:-1], kinds[2:]
    solid_before, solid_after = [(k != SPACE) & (k != OTHER) for k in (before, after)]
    blank = data[1:-1] == 32
    cuts = (here == SPACE) & (solid_before | (blank & solid_after))
    cuts |= (before == LETTER) & ((here == MARK) | (here == QUOTE))
    cuts |= (before == MARK) & (here == LETTER)
    cuts[1:] |= ((here == SPACE) & ~blank & solid_before & solid_after)[:-1]  # after a single line break
    return np.flatnonzero(cuts) + 1


class TextEncoder:
    """Encodes texts as the tokenizer does, but each distinct word only once per call."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, where each piece's ids begin, and how many it has."""
        # Single words with a blank before them go together as one text, whose ids are cut at the blanks.
        is_word = np.fromiter((p[0] == " " and p.split() == [p[1:]] for p in pieces), bool, len(pieces))
        starts, counts, ids, total = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64), [], 0
        words = np.flatnonzero(is_word)
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at: at + WORDS_AT_ONCE]
            ids.append(np.array(self._plain(["".join([pieces[i] for i in part])])[0], "<u4"))
            inside = np.flatnonzero(self.opens_word[ids[-1]])
            starts[part], counts[part] = total + inside, np.diff(inside, append=len(ids[-1]))
            total += len(ids[-1])
        others = np.flatnonzero(~is_word)
        found = self._plain([pieces[i] for i in others])
        counts[others] = [len(f) for f in found]
        starts[others] = total + np.cumsum(counts[others]) - counts[others]
        return np.concatenate([*ids, np.fromiter(chain.from_iterable(found), "<u4")]), starts, counts

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with the end id, as little-endian unsigned 32-bit numbers."""
        special = {i: text for i, text in enumerate(texts) if any(token in text for token in self.added)}
        encoded = [b"" if i in special else text.encode() for i, text in enumerate(texts)]
        edges = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        out = self._encode_cut(data, edges) if len(data) else [np.empty(0, "<u4")] * len(texts)
        for i, ids in zip(special, self._plain(list(special.values()))):
            out[i] = np.array(ids, "<u4")
        return [np.append(ids, np.uint32(END_ID)) for ids in out]

    def _encode_cut(self, data: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
        """Ids of the texts between ``edges``, pieced together from those of their distinct pieces."""
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[cut_places(data)] = is_cut[edges] = True
        cuts = np.flatnonzero(is_cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]) \
            .dictionary_encode()
        ids, starts, counts = self._encode_pieces([p.decode() for p in pieces.dictionary.to_pylist()])
        codes = pieces.indices.to_numpy()
        lengths = counts[codes]
        ends = np.cumsum(lengths)
        # The position of every single id among those of the distinct pieces.
        places = np.repeat(starts[codes] - ends + lengths, lengths) + np.arange(ends[-1])
        return np.split(ids[places], np.append(0, ends)[np.searchsorted(cuts, edges[1:-1])])


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The Python worker's encoder for a tokenizer file; it holds the vocabulary and nothing of the texts."""
    return TextEncoder(path)
