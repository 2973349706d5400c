"""BPE tokenizers for token counting and sequence packing, selected by file format.

    .json       byte-level BPE from the `tokenizers` library, without a normaliser
    .tiktoken   byte-level BPE ranks, with GPT-2 pre-tokenization
    .model      SentencePiece BPE with byte fallback and no text normalisation

Other tokenizers are rejected, since encoding word by word might not match encoding the full text.
"""

import base64
import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tarnworks.llm.arrays import to_list_array

# SentencePiece's whitespace marker, and a private-use sentinel character that never merges.
SPACE, LONER = "▁", "\U000f0000"


class ByteLevel:
    """A byte-level BPE tokenizer. Special tokens are matched wherever they appear in a text."""

    opening = ""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = list(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )

    def joining(self) -> set[str]:
        """Return the punctuation and whitespace that may share a token with the preceding word."""
        return set("".join(self.special))

    def has(self, token: str) -> bool:
        """Return whether ``token`` is in the vocabulary."""
        return self._model.token_to_id(token) is not None

    def tokens(self, text: str) -> list[str]:
        """Apply the BPE merges to ``text`` and return the resulting tokens."""
        return [token.value for token in self._model.tokenize(text)]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
        return to_list_array(np.array(encoding.ids, "<u4"), offsets)


class SentencePiece:
    """A character-level BPE tokenizer. Prepend ``opening`` to every complete, non-empty text."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        # Text fragments are prefixed with the sentinel, which absorbs the dummy prefix space.
        prefix_tokens = self._model.encode(LONER, out_type=str)
        self._lead = len(prefix_tokens)
        self.opening = " " if prefix_tokens[0] == SPACE else ""

    def joining(self) -> set[str]:
        """Return the punctuation and whitespace that may share a token with the preceding word."""
        pattern = re.compile(r"(?a)(?<=\S)\s|(?<=[A-Za-z0-9])[^A-Za-z0-9]")
        return {
            c
            for token in self._plain()
            for c in pattern.findall(token.replace(SPACE, " "))
        }

    def has(self, token: str) -> bool:
        """Return whether ``token`` is in the vocabulary."""
        return not self._model.is_unknown(self._model.piece_to_id(token))

    def tokens(self, text: str) -> list[str]:
        """Apply the BPE merges to ``text`` and return the resulting tokens."""
        return self._model.encode(LONER + text, out_type=str)[self._lead :]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text, without adding the `opening` prefix."""
        encoded = self._model.encode([LONER + text for text in texts], num_threads=1)
        return pa.array([ids[self._lead :] for ids in encoded], pa.list_(pa.uint32()))

    def is_plain(self) -> bool:
        """Return whether text round-trips and each multi-character token is a merge of two."""
        probe_text = f" Ａ  ﬁ\t{LONER} "
        return self._model.decode(self._model.encode(probe_text)) == probe_text and all(
            any(
                self.has(token[:pos]) and self.has(token[pos:])
                for pos in range(1, len(token))
            )
            for token in self._plain()
            if len(token) > 1
        )

    def _plain(self) -> list[str]:
        reserved_checks = (
            self._model.is_byte,
            self._model.is_control,
            self._model.is_unknown,
        )
        ids = [
            i
            for i in range(len(self._model))
            if not any(check(i) for check in reserved_checks)
        ]
        return self._model.id_to_piece(ids)


Vocabulary = ByteLevel | SentencePiece


def read_definition(path: str) -> bytes:
    """Read the tokenizer at ``path`` as a serialised definition for `vocabulary_of`."""
    content = Path(path).read_bytes()
    match Path(path).suffix:
        case ".json" if _is_plain_byte_level(json.loads(content)):
            return content
        case ".tiktoken":
            return _definition_from_ranks(content)
        case ".model" if SentencePiece(content).is_plain():
            return content
    raise ValueError(
        f"{path} is neither a plain byte-level BPE nor a plain SentencePiece BPE"
    )


@lru_cache(maxsize=1)
def vocabulary_of(definition: bytes) -> Vocabulary:
    """Build the tokenizer for a definition. The result is cached per process."""
    is_json = definition.lstrip().startswith(b"{")
    return ByteLevel(definition) if is_json else SentencePiece(definition)


def _is_plain_byte_level(config: dict) -> bool:
    model = config.get("model") or {}
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    added_tokens = config.get("added_tokens", [])
    return (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )


def _definition_from_ranks(content: bytes) -> bytes:
    """Convert a tiktoken rank file to a `tokenizers` definition.

    Rank files don't list merges, so they are inferred: any two tokens that concatenate to a third
    form a merge, ordered by the rank of the merged token.
    """
    # Printable bytes map to themselves, and the rest map to code points from 256 up, in order.
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    substitutes = (char for char in alphabet if ord(char) >= 256)
    byte_chars = [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]
    ranks = {
        "".join(byte_chars[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    merges = [
        (token[:pos], token[pos:])
        for token in sorted(ranks, key=ranks.get)
        for pos in range(1, len(token))
        if token[:pos] in ranks and token[pos:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str().encode()
