"""Published tokenizers inside tasks: texts to token ids, and the bytes that each id stands for."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

WORD_BATCH_SIZE = 4096

# Texts are cut before a space that follows a visible character, and before these if they follow an ASCII letter.
_BOUNDARY_CHARS = ".,\n"
_WORD_BOUNDARY_PATTERN = re.compile(rf"\S |[A-Za-z][{_BOUNDARY_CHARS}]")

# The last two bytes of each white space character beyond ASCII. None lies above the ideographic space.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

# The bytes that a byte-level vocabulary writes as themselves. The others take the code points from 256 on, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_EncodeFn = Callable[[list[str], bool], list[list[int]]]


@dataclass(frozen=True)
class TokenizerFile:
    """A byte-level BPE of the `tokenizers` library (`.json`), or a SentencePiece model (`.model`).

    The content travels with the job, so executors need not see the path.
    """

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        path = Path(path)
        if path.suffix not in _LOADERS:
            raise ValueError(f"{path.name} ends in none of {sorted(_LOADERS)}")
        return cls(path.suffix, path.read_bytes())


class Encoder:
    """Encodes without special tokens, whose strings inside a text are ordinary text.

    It `stops_at_words` if no token reaches across a place where texts are cut, as in the usual vocabularies.
    """

    def __init__(self, file: TokenizerFile) -> None:
        self._encode, spellings = _LOADERS[file.suffix](file.content)
        self._spellings = pa.array(spellings)
        self.stops_at_words = not _WORD_BOUNDARY_PATTERN.search(
            b"\t".join(spellings).decode(errors="ignore")
        )
        self.token_bytes = pc.binary_length(self._spellings).to_numpy()

    def encode(self, words: pa.Array, cut: bool) -> tuple[pa.ListArray, np.ndarray]:
        """The ids of spaced texts, or of the pieces `cut` from them, and whether they spell exactly those bytes."""
        id_lists = pa.list_(pa.from_numpy_dtype(get_token_id_dtype(self.token_bytes)))
        slices = (
            words.slice(at, WORD_BATCH_SIZE).cast(pa.string())
            for at in range(0, len(words), WORD_BATCH_SIZE)
        )
        ids = pa.chunked_array(
            [
                pa.array(self._encode(some.to_pylist(), cut), id_lists)
                for some in slices
            ],
            id_lists,
        )
        ids = ids.combine_chunks()
        spelled = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self._spellings.take(ids.values)), b""
        )
        return ids, pc.equal(spelled, words).to_numpy(zero_copy_only=False)


def encode_to_packed_ids(
    texts: pa.Array, encoders: Sequence[Encoder]
) -> list[pa.Array]:
    """Per encoder, the ids of a space followed by each text, as bytes.

    They are empty for a null or empty text, and for one that any encoder does not spell exactly. If all encoders stop
    at words, each distinct word is encoded only once, which gives the same ids several times faster.
    """
    cut = all(encoder.stops_at_words for encoder in encoders)
    words, first_words = _pretokenize(texts, cut)
    words = words.dictionary_encode()
    vocabularies, exact = zip(
        *(encoder.encode(words.dictionary, cut) for encoder in encoders)
    )
    faults = np.append(
        0,
        (~np.logical_and.reduce(exact))[words.indices.to_numpy()].cumsum(
            dtype=np.int32
        ),
    )

    def per_text(ids: pa.ListArray) -> pa.Array:
        values = ids.values.to_numpy()
        packed = _to_binary_array(
            ids.offsets.to_numpy()[first_words] * values.itemsize, values
        )
        return pc.if_else(np.diff(faults[first_words]) == 0, packed, b"")

    return [per_text(ids.take(words.indices)) for ids in vocabularies]


def get_token_id_dtype(token_bytes: np.ndarray) -> np.dtype:
    """The integers in which the ids of a vocabulary are packed."""
    return np.dtype(np.uint16 if len(token_bytes) <= 1 << 16 else np.uint32)


def _pretokenize(texts: pa.Array, cut: bool) -> tuple[pa.Array, np.ndarray]:
    """Put a space before each text, and `cut` it at the ends of words.

    Returns the pieces of all texts, and where each text's pieces begin.
    """
    spaced = [
        b" " + text if text else b"" for text in texts.cast(pa.binary()).to_pylist()
    ]
    data = np.frombuffer(b"".join(spaced), np.uint8)
    text_starts = np.cumsum([0, *map(len, spaced)])
    is_start = np.zeros(len(data) + 1, bool)
    if cut:
        is_start[2:-1] = (data[2:] == ord(" ")) & (data[1:-1] > ord(" "))
        wide = np.flatnonzero(is_start[2:-1] & (data[1:-1] >= 0x80))
        is_start[wide + 2] = ~np.isin(
            data[wide].astype(np.int32) << 8 | data[wide + 1], _UNICODE_SPACE_SUFFIXES
        )
        marks = np.flatnonzero(
            np.logical_or.reduce([data[1:] == ord(mark) for mark in _BOUNDARY_CHARS])
        )
        is_start[marks + 1] = np.char.isalpha(data[marks].view("S1"))
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    return _to_binary_array(starts, data), starts.searchsorted(text_starts)


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _load_byte_level_bpe(content: bytes) -> tuple[_EncodeFn, list[bytes]]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    hidden = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    as_bytes = dict(enumerate(hidden, 256))
    entries = (
        tokenizer.id_to_token(token) or ""
        for token in range(tokenizer.get_vocab_size())
    )

    def encode(texts: list[str], _: bool) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return encode, [
        entry.translate(as_bytes).encode("latin-1", "replace") for entry in entries
    ]


def _load_sentencepiece(content: bytes) -> tuple[_EncodeFn, list[bytes]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def spelling(token: int) -> bytes:
        piece = processor.id_to_piece(token)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token)
            else piece.replace("▁", " ").encode()
        )

    def encode(texts: list[str], cut: bool) -> list[list[int]]:
        """Keep the model from adding a space: a piece goes behind a letter, and a whole text gives up its own."""
        if cut:
            return [
                ids[len(letter) :]
                for ids in processor.encode(
                    [f"a{text}" for text in texts], num_threads=1
                )
            ]
        return processor.encode(
            [text[1:] if adds_space else text for text in texts], num_threads=1
        )

    letter = processor.encode("a")
    adds_space = spelling(letter[0]).startswith(b" ")
    return encode, list(map(spelling, range(processor.get_piece_size())))


_LOADERS = {".json": _load_byte_level_bpe, ".model": _load_sentencepiece}
