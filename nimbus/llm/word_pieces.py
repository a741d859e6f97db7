"""Token ids of many texts at once, for tokenizers that drop blanks between words.

Such a tokenizer cuts words into pieces (runs of letters, single digits, marks) and looks at each
piece by itself. So every distinct piece is tokenized once per worker process, and texts are put
together from the ids of their pieces.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KNOWN_PIECES = 1_000_000

LETTERS, DIGITS = r"A-Za-z\xAA\xB5\xBA\xC0-\xD6\xD8-\xF6\xF8-\xFF", r"0-9\xB2\xB3\xB9\xBC-\xBE"
BLANKS = r"\x09-\x0D\x20"
#: A word with a character beyond these is given to the tokenizer as it is.
USUAL = rf"{BLANKS}\x21-\x7E\xA1-\xFF"
ENDINGS = "'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])"
#: A piece with a space before it opens a word.
PIECE = rf" [^{BLANKS}]*?[^{USUAL}][^{BLANKS}]*| ?(?:[{LETTERS}]+|{ENDINGS}|[{DIGITS}]|[^{BLANKS}{LETTERS}{DIGITS}]+)"


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of `values` that begin at `starts`, one after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


class PieceEncoder(dict):
    """Number of each piece known so far; its ids are ids[starts[n] : starts[n + 1]]."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        usual = [chr(c) for c in (*range(0x21, 0x7F), *range(0xA1, 0x100))]
        self.spelling = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in usual})
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "|".join(added) or r"\z\A"
        self.pieces, self.unusual = re.compile(PIECE), re.compile(f"[^{USUAL}]")
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.ids, self.starts = array("i"), array("q", [0])

    def __missing__(self, piece: str) -> int:
        word = piece.removeprefix(" ")
        if self.unusual.search(word):
            self.ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            spelled = word.lower().translate(self.spelling)
            self.ids.extend([token.id for token in self.tokenizer.model.tokenize(spelled)])
        self.starts.append(len(self.ids))
        self[piece] = len(self)
        return len(self) - 1

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        found = self.pieces.findall("".join([f" {word}" for word in words]))
        numbers = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        starts = np.array(self.starts)
        sizes = np.diff(starts)[numbers]
        opens = np.fromiter((piece[0] == " " for piece in found), bool, len(found))
        per_word = np.add.reduceat(sizes, np.flatnonzero(opens)) if len(found) else sizes
        return gather(np.array(self.ids), starts[numbers], sizes), per_word

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self) > KNOWN_PIECES:
            self._forget()
        whole = pc.match_substring_regex(texts, self.added)
        split = pc.ascii_split_whitespace(pc.if_else(whole, "", texts))
        ends = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        filled = pc.greater(pc.binary_length(words.dictionary), 0)
        sizes = np.zeros(len(words.dictionary), np.int64)
        ids, sizes[filled.to_numpy(zero_copy_only=False)] = self._encode_words(words.dictionary.filter(filled).to_pylist())
        which = words.indices.to_numpy()
        per_word = sizes[which]
        found = gather(ids, (np.cumsum(sizes) - sizes)[which], per_word)
        encoded = np.split(found, np.concatenate([[0], np.cumsum(per_word)])[ends[1:-1]])
        for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            encoded[k] = np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.int32)
        return encoded
