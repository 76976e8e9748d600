"""Encode text as token ids inside Spark tasks, using vocabulary files from public tokenizers."""

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from yieldframe.llm.batches import offsets, concat_ranges, release_memory, iter_strings

MAX_VOCABULARY_BYTES = 64 << 20
# Pre-tokenization regex that GPT-2-style byte-level BPE tokenizers apply before merging.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s+(?!\S)|\s+"
)

_PROBE_TEXT = "The quick  Fox's den,\nplain WORDS\tand 42 cafés. <b>done</b> Привет?!"
# Normalisation is context-independent for letters below this code point (Latin, Greek and Cyrillic).
_ALPHABETS_END = 0x530
_PUNCTUATION = ".,;:!?"
_LONG_WHITESPACE_PATTERN = re.compile(
    r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}(?=[\S\x1c-\x1f])"
)


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, file_name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file, so the file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary.")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoded(NamedTuple):
    """Flattened token ``ids`` for a batch of texts. ``bounds`` holds each start offset plus the final end offset."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[list[int]]) -> "Encoded":
        """Build an instance from one list of token ids per text."""
        ids, bounds = array("I"), array("q", [0])
        for sequence in sequences:
            ids.fromlist(sequence)
            bounds.append(len(ids))
        return cls(np.asarray(ids, np.uint32), np.asarray(bounds, np.int64))

    def joined(self, indices: np.ndarray, bounds: np.ndarray) -> "Encoded":
        """Concatenate token sequences: output ``i`` combines the sequences at ``indices[bounds[i]:bounds[i + 1]]``."""
        starts = self.bounds.take(indices)
        lengths = self.bounds.take(indices + 1) - starts
        return Encoded(
            self.ids.take(concat_ranges(starts, lengths)), offsets(lengths)[bounds]
        )


class _PretokenizedTexts(NamedTuple):
    """Texts stored as dictionary-encoded word ``codes``, with per-text offsets in ``bounds``.

    Each distinct word is split into an alphabetic prefix (``runs``) and a suffix (``rests``). If anything other than
    punctuation follows the leading letters, the prefix is empty and the suffix holds the whole word.
    """

    runs: pa.Array
    rests: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class Encoder:
    """Encodes text with a ``tokenizers`` vocabulary, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words, so each distinct word is
    encoded only once. This is several times faster and produces the same ids. If the two approaches disagree on a
    probe text, the encoder falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling, self._merge = (
            _spelling(self._tokenizer),
            self._tokenizer.model.tokenize,
        )
        self._by_word = (
            self._whole(_PROBE_TEXT)
            == next(self._word_by_word([pa.array([_PROBE_TEXT])])).ids.tolist()
        )

    def sentence_ends(self) -> np.ndarray:
        """Return a boolean mask of sentence-ending tokens, indexed by token id."""
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        sentence_end_pattern = re.compile(r"""[.!?]["')\]]*(</w>)?$""")
        return np.array(
            [bool(sentence_end_pattern.search(token or "")) for token in tokens]
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode a batch of texts. Null texts produce no tokens."""
        return next(self.encode_blocks([texts]))

    def encode_blocks(self, blocks: Sequence[pa.Array]) -> Iterator[Encoded]:
        """Encode each block of texts in order. In per-word mode, words shared across blocks are encoded only once."""
        if self._by_word:
            return self._word_by_word(blocks)
        return (Encoded.of(map(self._whole, iter_strings(texts))) for texts in blocks)

    def _word_by_word(self, blocks: Sequence[pa.Array]) -> Iterator[Encoded]:
        pretokenized = [self._split(texts) for texts in blocks]
        release_memory()
        prefixes, prefix_codes = _dictionary_encode(
            [block.runs for block in pretokenized]
        )
        suffixes, suffix_codes = _dictionary_encode(
            [block.rests for block in pretokenized]
        )
        release_memory()
        encoded_parts = Encoded.of(
            chain(
                map(self._merged, _iter_words_chunked(prefixes)),
                map(self._whole, _iter_words_chunked(suffixes)),
            )
        )
        for block, prefix_idx, suffix_idx in zip(
            pretokenized, prefix_codes, suffix_codes
        ):
            encoded_words = encoded_parts.joined(
                np.column_stack([prefix_idx, suffix_idx + len(prefixes)]).ravel(),
                2 * np.arange(len(prefix_idx) + 1),
            )
            yield encoded_words.joined(block.codes, block.bounds)

    def _split(self, texts: pa.Array) -> _PretokenizedTexts:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        dict_array = word_lists.flatten().dictionary_encode()
        words = dict_array.dictionary
        after_letters = pc.utf8_ltrim(words, "".join(map(chr, self._spelling)))
        is_simple_word = pc.equal(pc.ascii_rtrim(after_letters, _PUNCTUATION), "")
        prefixes = pc.if_else(is_simple_word, pc.ascii_rtrim(words, _PUNCTUATION), "")
        suffixes = pc.if_else(is_simple_word, after_letters, words)
        return _PretokenizedTexts(
            prefixes,
            suffixes,
            dict_array.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )

    def _merged(self, letters: str) -> list[int]:
        """Apply merges directly to an alphabetic string, skipping the tokenizer's more expensive pipeline steps."""
        return (
            [token.id for token in self._merge(letters.translate(self._spelling))]
            if letters
            else []
        )

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from each letter's code point to its normalised, pre-tokenized form."""
    translation_table = {}
    for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
        normalised = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer
            else letter
        )
        pretokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
            if tokenizer.pre_tokenizer
            else [(normalised, None)]
        )
        if len(pretokens) == 1:
            translation_table[ord(letter)] = pretokens[0][0]
    return translation_table


def _dictionary_encode(arrays: Sequence[pa.Array]) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared dictionary of distinct values and each array's indices into it."""
    dict_array = pa.chunked_array(arrays).dictionary_encode().combine_chunks()
    return dict_array.dictionary, np.split(
        dict_array.indices.to_numpy(), offsets(list(map(len, arrays)))[1:-1]
    )


def _iter_words_chunked(words: pa.Array, chunk_size: int = 4096) -> Iterator[str]:
    for start in range(0, len(words), chunk_size):
        yield from words.slice(start, chunk_size).to_numpy(zero_copy_only=False)


class OffsetEncoder:
    """Computes token character spans using a byte-level BPE vocabulary in ``tiktoken`` rank file format."""

    def __init__(
        self, rank_file_contents: str, pattern: str = BYTE_BPE_PATTERN
    ) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, rank_file_contents.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. A character split across tokens is included in each."""
        # The pre-tokenization regex overflows its stack on a very long whitespace run, unless the run ends the text.
        # It always splits before the run's last character, so chunking there does not change the tokens.
        split_points = (
            [match.end() - 1 for match in _LONG_WHITESPACE_PATTERN.finditer(text)]
            if len(text) > 100_000
            else []
        )
        chunks = (
            text[start:end] for start, end in pairwise([0, *split_points, len(text)])
        )
        ids = np.concatenate(
            [
                self._encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        )
        byte_offsets = offsets(self._token_bytes[ids])
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )
