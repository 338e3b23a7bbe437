"""Encode and decode documents with a byte-level BPE tokenizer file.

Text is split by the file's own normaliser and pre-tokeniser, so Unicode classes exactly match
those used in training. The streaming transducers handle merging and decoding.
"""

import json
import re
from array import array
from collections.abc import Iterable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from candlemill.llm.tasks import share, with_computed_columns
from candlemill.llm.transducers import MergeTransducer, TextDecoder
from candlemill.llm.words import Words, group_offsets, concat_ranges

# Maximum entry count and key length of an encoding cache, limiting it to tens of megabytes.
_REMEMBERED, _REMEMBERED_CHARS = 2**19, 40
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Fast path: most words match this pattern and can skip the normaliser.
_PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]++)([.,;:!?]*+)")


class _Lexicon:
    """Lookup tables and a cached word encoder built from a tokenizer config."""

    def __init__(self, config: dict):
        model = config["model"]
        # The library only normalises and pre-tokenises, so it does not need the vocabulary.
        minimal_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(minimal_config))
        self._normalizer = preprocessor.normalizer
        self._pre_tokenizer = preprocessor.pre_tokenizer
        self.keeps_spaces = bool(self._pre_tokenizer.pre_tokenize_str(" "))
        self.has_decoder = config["decoder"] is not None
        self.suffix = model.get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._ids = vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._transducer = MergeTransducer(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self.spellings, self.meanings = self._token_tables()
        self._plain_spellings = self._probe_plain_spellings()
        self._known_words: dict[str, bytes] = {}
        self._known_pre_tokens: dict[str, bytes] = {}

    def packed_ids(self, words: Iterable[str]) -> list[bytes]:
        """Return each word's token ids, packed as 32-bit integers."""
        return [
            self._known_words.get(word) or self._encode_word(word) for word in words
        ]

    def _encode_word(self, word: str) -> bytes:
        if self._plain_spellings and (plain_match := _PLAIN_WORD.fullmatch(word)):
            letters, punctuation = plain_match.groups()
            packed = self._encode_pre_token(letters.translate(self._plain_spellings))
            if punctuation:
                packed += self._known_words.get(punctuation) or self._encode_word(
                    punctuation
                )
        else:
            packed = b"".join(map(self._encode_part, self._added_pattern.split(word)))
        return _cache_encoding(self._known_words, word, packed)

    def _encode_part(self, part: str) -> bytes:
        if part in self._added:
            return _pack_ids([self._added[part]])
        return b"".join(map(self._encode_pre_token, self._pre_tokens(part)))

    def _encode_pre_token(self, pre_token: str) -> bytes:
        if packed := self._known_pre_tokens.get(pre_token):
            return packed
        symbols = map(
            self._ids.get, chain(pre_token[:-1], [pre_token[-1] + self.suffix])
        )
        packed = _pack_ids(self._transducer.transduce(symbols))
        return _cache_encoding(self._known_pre_tokens, pre_token, packed)

    def _pre_tokens(self, text: str) -> list[str]:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return [symbols for symbols, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _probe_plain_spellings(self) -> list[str] | None:
        """Return the Latin-1 translation table for the fast path, or None if it does not apply.

        A plain word must produce one pre-token equal to its per-character translation.
        """
        char_map = ["".join(self._pre_tokens(chr(code))) for code in range(256)]
        probe_word = " " + "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))
        is_consistent = self._pre_tokens(probe_word) == [probe_word.translate(char_map)]
        return (
            char_map
            if is_consistent and all(token[0] in "<[" for token in self._added)
            else None
        )

    def _token_tables(self) -> tuple[list[bytes], list[bytes]]:
        """Build tables mapping each id to its raw token plus a space, and to its decoded bytes."""
        # Printable Latin-1 bytes map to themselves; the rest map to code points from U+0100.
        escaped_bytes = (
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        )
        unicode_to_byte = dict(enumerate(escaped_bytes, start=0x100))
        vocab = self._ids | self._added
        raw_tokens = [b""] * (max(vocab.values()) + 1)
        decoded_tokens = raw_tokens.copy()
        for token, token_id in vocab.items():
            raw_tokens[token_id] = f"{token} ".encode()
            if token in self._added:
                decoded_tokens[token_id] = token.encode()
            else:
                stem = token.removesuffix(self.suffix) or token
                decoded_tokens[token_id] = stem.translate(unicode_to_byte).encode(
                    "latin-1"
                ) + b" " * (stem != token)
        return raw_tokens, decoded_tokens


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    End-of-word suffixes are optional. The lookup tables are about 30 times the size of the file,
    so only the file content is serialised. Each process builds the tables lazily on first use.
    """

    def __init__(self, path: str | Path):
        self._content = Path(path).read_bytes()
        self._built: _Lexicon | None = None
        config = json.loads(self._content)
        model = config["model"]
        stages_json = json.dumps(config["pre_tokenizer"])
        is_byte_level = (
            "ByteLevel" in stages_json and '"add_prefix_space": true' not in stages_json
        )
        if (
            model["type"] != "BPE"
            or not is_byte_level
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    def __getstate__(self) -> dict:
        return vars(self) | {"_built": None}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids without adding special tokens. Nulls yield empty lists."""
        lexicon = self._lexicon()
        words = (
            Words.from_lists(_split_at_whitespace(texts))
            if lexicon.keeps_spaces
            else Words.of(texts)
        )
        packed = lexicon.packed_ids(words.vocabulary.to_numpy(zero_copy_only=False))
        encoded_lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        token_counts = encoded_lengths[words.codes]
        indices = concat_ranges(
            group_offsets(encoded_lengths)[words.codes], token_counts
        )
        ids = np.frombuffer(b"".join(packed), np.int32)[indices]
        return pa.ListArray.from_arrays(group_offsets(token_counts)[words.bounds], ids)

    def decoder(self, readable: bool = False) -> TextDecoder:
        """Create a decoder for a single stream of token ids.

        If the file defines no decoder, the output is the raw tokens separated by spaces. Set
        ``readable`` to get the decoded text instead, with a space for each end-of-word suffix.
        """
        lexicon = self._lexicon()
        if readable or lexicon.has_decoder:
            return TextDecoder(lexicon.meanings, spaced=bool(lexicon.suffix))
        return TextDecoder(lexicon.spellings, spaced=True)

    def decode(self, id_lists: pa.ListArray, readable: bool = False) -> list[str]:
        """Decode each list of token ids to text, skipping nulls and unknown ids."""
        texts = []
        vocab_size = len(self._lexicon().meanings)
        for id_list in id_lists:
            ids = (
                id_list.values.drop_null().to_numpy()
                if id_list.is_valid
                else np.empty(0, int)
            )
            valid_ids = ids[(ids >= 0) & (ids < vocab_size)]
            texts.append(self.decoder(readable).feed(valid_ids.tolist(), last=True))
        return texts

    def _lexicon(self) -> _Lexicon:
        self._built = self._built or _Lexicon(json.loads(self._content))
        return self._built


def with_tokens(
    documents: DataFrame, tokenizer: BpeTokenizer, decoded: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column encoding the full ``text`` of each document.

    If ``decoded`` is set, also decode the ids into a ``decoded`` column in the same pass. All rows
    are kept and encoded independently. Null and empty texts yield no tokens and decode to an empty
    string. Existing columns with the same names are overwritten.
    """

    def encode_batch(
        tokenizer: BpeTokenizer, batch: pa.StructArray
    ) -> dict[str, object]:
        ids = tokenizer.encode(batch.field("text"))
        return {"token_ids": ids, "decoded": tokenizer.decode(ids) if decoded else None}

    broadcast = share(documents, tokenizer)
    schema = "token_ids array<int>" + ", decoded string" * decoded
    return with_computed_columns(
        documents, lambda: partial(encode_batch, broadcast.value), schema
    )


def with_decoded_text(
    df: DataFrame, tokenizer: BpeTokenizer, readable: bool = False
) -> DataFrame:
    """Add a ``text`` column decoded from ``token_ids``. Null arrays yield an empty string."""

    def decode_batch(
        tokenizer: BpeTokenizer, batch: pa.StructArray
    ) -> dict[str, object]:
        return {"text": tokenizer.decode(batch.field("token_ids"), readable)}

    broadcast = share(df, tokenizer)
    empty_text_df = df.withColumn("text", lit(""))
    return with_computed_columns(
        empty_text_df,
        lambda: partial(decode_batch, broadcast.value),
        "text string",
        "token_ids",
    )


def _split_at_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space or line feed that is known not to follow other whitespace."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    content = bytes(data or b"")[bounds[0] : bounds[-1]]
    codes = np.frombuffer(b"  " + content + b" ", np.uint8)
    is_boundary = ((codes[2:] == 0x20) | (codes[2:] == 0x0A)) & (codes[1:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace has one of these as its second-to-last byte.
    is_boundary &= ~np.isin(codes[:-2], [0x80, 0x81, 0x9A, 0xC2], kind="sort")
    is_boundary[bounds - bounds[0]] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, bounds - bounds[0]), words
    )


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


def _cache_encoding(cache: dict[str, bytes], text: str, packed: bytes) -> bytes:
    if len(cache) >= _REMEMBERED:
        cache.clear()
    if len(text) <= _REMEMBERED_CHARS:
        cache[text] = packed
    return packed
