"""Byte-level BPE encoding and decoding with a vocabulary in the JSON format of the ``tokenizers`` library.

Each task splits its texts into words, applies the BPE merges once per distinct word with ``merge_tree``, and reuses
the result for every occurrence. No shuffle is needed, and only the vocabulary is broadcast.
"""

import json
import os
import unicodedata
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlight.llm.frames import chunked_arrow_udf, unused_name
from wardlight.llm.merge_tree import MergeTable
from wardlight.llm.words import counts_to_offsets, concat_ranges

_MAX_FILE_BYTES = 64 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The split pattern of the "ByteLevel" pre-tokenizer, and the printable bytes that its vocabularies map to themselves.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Outside these Latin, Cyrillic and punctuation blocks, Unicode versions disagree on case, class or composition.
_VERSION_DEPENDENT_CHARS = regex.compile(
    r"[^\x00-\u036f\u0400-\u04ff\u1e00-\u1eff\u2000-\u206f\u20ac]"
)


def _bytes_to_unicode() -> list[str]:
    """Return the vocabulary character for each byte. Non-printable bytes map to consecutive code points from U+0100."""
    non_printable = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    return [
        chr(byte if byte in _VISIBLE_BYTES else 0x100 + non_printable.index(byte))
        for byte in range(256)
    ]


def _get_stage_steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return [] if stage is None else stage.get(sequence_key, [stage])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", r"\\"))
    raise ValueError(f"unsupported normalizer: {step}")


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


class Vocabulary:
    """A parsed tokenizer definition: pre-tokenization rules, BPE merges and the id-to-token mapping."""

    def __init__(self, definition: dict):
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported_options += [
            token["normalized"] and definition["normalizer"] for token in added_tokens
        ]
        decoder = (definition["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")

        token_to_id = model["vocab"]
        alphabet = _bytes_to_unicode()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ]
        )
        self._inner_ids = np.array([token_to_id[char] for char in alphabet])
        self._final_ids = np.array(
            [
                token_to_id[char + (model.get("end_of_word_suffix") or "")]
                for char in alphabet
            ]
        )

        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._normalizers = list(
            map(
                _build_normalizer,
                _get_stage_steps(definition["normalizer"], "normalizers"),
            )
        )
        self._word = regex.compile(
            _get_pre_tokenizer_pattern(
                _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")
            )
        )
        self._rules = json.dumps(
            definition
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )

        id_to_bytes = {
            token_id: token.encode() for token, token_id in token_to_id.items()
        }
        if decoder:
            char_to_byte = str.maketrans(
                {char: byte for byte, char in enumerate(alphabet)}
            )
            id_to_bytes = {
                token_id: token.translate(char_to_byte).encode("latin-1")
                for token, token_id in token_to_id.items()
            }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._separator = b"" if decoder else b" "

    @classmethod
    def load(cls, name: str | Path, directory: str | Path | None = None) -> Self:
        """Load a file on the driver. A relative ``name`` is resolved against ``directory`` or ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        return cls(json.loads(path.read_bytes()))

    @cached_property
    def _library_rules(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._rules)

    def words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text that contains no special tokens.

        Falls back to the slower reference implementation in ``tokenizers`` when the Unicode version matters.
        """
        if _VERSION_DEPENDENT_CHARS.search(text):
            tokenizer = self._library_rules
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                text[start:end]
                for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, text_offsets, special_ids = [], [0], {}
        for text in texts.fill_null("").to_pylist():
            for i, part in enumerate(self._special.split(text)):
                if i % 2:
                    special_ids[len(words)] = self._special_ids[part]
                words += [part] if i % 2 else self.words(part)
            text_offsets.append(len(words))

        encoded = pa.array(words, pa.large_string()).dictionary_encode()
        ids, word_offsets = self._merge(encoded.dictionary)
        word_indices = encoded.indices.to_numpy()
        starts = word_offsets[word_indices]
        lengths = np.diff(word_offsets)[word_indices]
        starts[list(special_ids)], lengths[list(special_ids)] = (
            len(ids) + np.arange(len(special_ids)),
            1,
        )
        ids = np.append(ids, list(special_ids.values())).astype(np.int32)
        return pa.LargeListArray.from_arrays(
            counts_to_offsets(lengths)[text_offsets],
            ids[concat_ranges(starts, lengths)],
        )

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        symbols = self._inner_ids[word_bytes]
        symbols[offsets[1:] - 1] = self._final_ids[word_bytes[offsets[1:] - 1]]
        return self._merges.apply(symbols, offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = counts_to_offsets(tokens.is_valid().to_numpy(False))[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``. Special tokens are recognized but never added.

    Rows are encoded independently, so document ids, ties and duplicates have no effect. A null or empty text yields
    no tokens. An existing ``ids`` column is replaced, and all other columns pass through.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.withColumn(
        "ids",
        chunked_arrow_udf(
            docs.sparkSession,
            lambda texts: broadcast_vocab.value.encode(texts),
            _TOKEN_IDS_TYPE,
        )("text"),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    If the vocabulary has no decoder, tokens are joined with spaces. A null array decodes to an empty string, unknown
    and null ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = chunked_arrow_udf(
        encoded.sparkSession, lambda ids: broadcast_vocab.value.decode(ids), pa.string()
    )
    return encoded.withColumn("decoded", decode_udf(col("ids")))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single UDF, using one Python worker instead of two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    result_col = unused_name(docs, "both")
    result_type = pa.struct({"ids": _TOKEN_IDS_TYPE, "decoded": pa.string()})

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_vocab.value.decode(ids)], result_type.names
        )

    result_df = docs.withColumn(
        result_col,
        chunked_arrow_udf(docs.sparkSession, encode_and_decode, result_type)("text"),
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)
