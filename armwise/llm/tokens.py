"""Tokenize text into token IDs using a Hugging Face ``tokenizers`` JSON file.

In DataFrames, token IDs are packed into a binary column of little-endian unsigned integers, so
Spark moves one value instead of thousands. Decode it with
``numpy.frombuffer(ids, encoding.id_type)``.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from armwise.llm.ragged import from_binary
from armwise.llm.words import Words

ID_TYPE = np.dtype("<u4")

# Maximum number of words in each per-task LRU cache of token IDs.
CACHED_WORDS = 250_000

# Words made of these Latin letters followed by this punctuation take the fast path.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = '!"#$%&()*,-./:;?'
_SAMPLE_TEXT = "".join(
    f"Word{letter}s{punct} {letter}\t\n\v\f\r{punct * 3} "
    for letter in _LETTERS
    for punct in _PUNCTUATION
)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition and its end-of-document token ID.

    Attributes:
        definition: Contents of the tokenizer's JSON file, so executors do not need the file.
        end_id: Token ID appended to every document.
        by_word: Whether the tokenizer ignores case and whitespace and splits letters from
            punctuation. If so, each distinct word is encoded once per task, which is several
            times faster.
        id_type: NumPy dtype used to store token IDs.
    """

    definition: str
    end_id: int
    by_word: bool = False
    id_type: np.dtype = ID_TYPE

    @classmethod
    def load(cls, filename: str, end_id: int, folder: str | None = None) -> "Encoding":
        """Load a tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        ``by_word`` is enabled if the tokenizer has an end-of-word suffix and per-word encoding
        matches full-text encoding on a sample.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
        return cls(definition, end_id, _Encoder(definition).works_by_word())

    def compact(self) -> "Encoding":
        """Return this encoding with 16-bit IDs if all fit, halving storage and shuffle size."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return replace(self, id_type=np.dtype("<u2")) if max_id < 2**16 else self

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` column, flattened token IDs and row offsets for each batch."""
        encoder = _Encoder(self.definition)
        for batch in batches:
            ids, offsets = (encoder.by_word if self.by_word else encoder.by_text)(
                batch["text"]
            )
            terminated_ids = np.insert(
                ids.astype(self.id_type, copy=False), offsets[1:], self.end_id
            )
            yield batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))


class _Encoder:
    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        translation_table = {
            ord(letter): _to_tokenizer_symbol(letter, tokenizer) for letter in _LETTERS
        }
        tokenize = tokenizer.model.tokenize

        def encode_text(text: str) -> bytes:
            (encoded,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
            return np.array(encoded.ids, ID_TYPE).tobytes()

        # Letter-only stems skip normalization and pre-tokenization, two thirds of the cost.
        def encode_stem(stem: str) -> bytes:
            tokens = tokenize(stem.translate(translation_table))
            return b"".join([token.id.to_bytes(4, "little") for token in tokens])

        self._text_ids = encode_text
        self._stem_ids, self._rest_ids = map(
            lru_cache(CACHED_WORDS), [encode_stem, encode_text]
        )

    def works_by_word(self) -> bool:
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return False
        return self.by_word(pa.array([_SAMPLE_TEXT]))[0].tobytes() == self._text_ids(
            _SAMPLE_TEXT
        )

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = from_binary(_encode_distinct(texts, self._text_ids))
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, word_offsets, words = Words.of(texts)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        use_fast_path = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        stems = pc.if_else(
            use_fast_path, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), ""
        )
        stem_ids = _encode_distinct(stems, self._stem_ids)
        rest_ids = _encode_distinct(
            pc.if_else(use_fast_path, suffixes, words), self._rest_ids
        )
        word_ids = pc.binary_join_element_wise(stem_ids, rest_ids, b"")
        data, offsets = from_binary(word_ids.take(codes))
        return data.view(ID_TYPE), offsets[word_offsets] // ID_TYPE.itemsize


def _to_tokenizer_symbol(letter: str, tokenizer: Tokenizer) -> str:
    if tokenizer.normalizer:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer:
        letter = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )
    return letter


def _encode_distinct(texts: pa.Array, encode: Callable[[str], bytes]) -> pa.BinaryArray:
    dict_encoded = texts.dictionary_encode()
    distinct_texts = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    return pa.array(list(map(encode, distinct_texts)), pa.binary()).take(
        dict_encoded.indices
    )
