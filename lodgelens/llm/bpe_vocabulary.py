"""A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lodgelens.llm.arrays import lengths_to_offsets
from lodgelens.llm.pair_index import MergeTable

# Byte-level vocabularies map these bytes to the same code point, and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
)

# Two word patterns are supported: the ByteLevel default, which keeps spaces, and this one.
_WORDS_WITHOUT_SPACES = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes guaranteed to follow a word boundary under both patterns.

    These are spaces next to a visible ASCII character, and periods or commas after a lowercase
    ASCII letter.
    """
    is_visible = np.pad((data > ord(" ")) & (data <= ord("~")), 1)
    follows_letter = np.pad((data >= ord("a")) & (data <= ord("z")), 1)[:-2]
    is_space_boundary = (data == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    return is_space_boundary | follows_letter & (
        (data == ord(".")) | (data == ord(","))
    )


class Vocabulary:
    """Converts text to initial BPE symbols and decodes token ids back to text.

    All input except plain Latin words goes through the file's own normaliser and pre-tokeniser,
    so the rules, including the Unicode version, match those used to train the vocabulary.
    Raises ``ValueError`` for configurations whose ids could differ from the ``tokenizers`` library.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        model = spec["model"]
        token_to_id = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
            np.int32,
        ).reshape(-1, 3)
        _check_merge_order(merges, max(token_to_id.values()) + 1)
        self.table = MergeTable(merges)

        word_suffix = model.get("end_of_word_suffix") or ""
        self._symbols = np.empty((2, 256), np.int32)
        for code in [*_PRINTABLE, *_UNICODE_TO_BYTE]:
            self._symbols[:, _UNICODE_TO_BYTE.get(code, code)] = (
                token_to_id[chr(code)],
                token_to_id[chr(code) + word_suffix],
            )

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._split_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split
        preprocessor = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor))
        self._normalizer = preprocessor.normalizer
        self._pre_tokenizer = preprocessor.pre_tokenizer
        self._is_uncased = self._words("A") == [b"a"]
        self._dropped = " " if self._words(" a") == [b"a"] else ""

        self._is_spaced = spec["decoder"] is None
        to_bytes = str.encode if self._is_spaced else _token_to_bytes
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._tokens = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 2)], pa.binary()
        )

    def symbols(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the initial symbols, word offsets (in symbols) and piece offsets (in words).

        An added token, such as an end-of-text marker, is treated as a single-symbol word.
        """
        words: list[bytes] = []
        added_token_ids: dict[int, int] = {}
        piece_offsets = [0]
        for piece in pieces:
            if _PLAIN_WORD.fullmatch(piece):
                word = piece.lower() if self._is_uncased else piece
                words.append(word.lstrip(self._dropped).encode())
            else:
                for part in self._split_added(piece):
                    if part in self._added:
                        added_token_ids[len(words)] = self._added[part]
                        words.append(b" ")
                    else:
                        words += self._words(part)
            piece_offsets.append(len(words))

        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        word_bytes = np.frombuffer(b"".join(words), np.uint8)
        symbols = self._symbols[0, word_bytes]
        symbols[word_offsets[1:] - 1] = self._symbols[
            1, word_bytes[word_offsets[1:] - 1]
        ]
        symbols[word_offsets[list(added_token_ids)]] = list(added_token_ids.values())
        return symbols, word_offsets, np.array(piece_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and out-of-vocabulary ids."""
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._tokens.take(np.minimum(flat_ids.view(np.uint32), unknown_id))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(
            token_lists, b" " if self._is_spaced else b""
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _words(self, text: str) -> list[bytes]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            _token_to_bytes(word)
            for word, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    *splitters, byte_level_step = _get_component_steps(
        spec["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    requirements = {
        "plain BPE": model.get("type") == "BPE"
        and not any(map(model.get, model_options)),
        "byte-level words without a prefix space": byte_level_step.get("type")
        == "ByteLevel"
        and not byte_level_step["add_prefix_space"],
        "a known word pattern": splitters
        == ([] if byte_level_step.get("use_regex", True) else [_WORDS_WITHOUT_SPACES]),
        "normalising within words": all(
            step["type"] in ("NFC", "Lowercase")
            or (step == _COLLAPSE_WHITESPACE and splitters)
            for step in _get_component_steps(spec["normalizer"], "normalizers")
        ),
        "added tokens that match literally, as one word": not any(
            find_safe_boundaries(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            or any(map(token.get, token_options))
            for token in spec["added_tokens"]
        ),
        "no decoder or a byte-level one": not spec["decoder"]
        or spec["decoder"]["type"] == "ByteLevel",
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {'; '.join(unmet)}")


def _check_merge_order(merges: np.ndarray, vocab_size: int) -> None:
    ranks = np.arange(len(merges))
    merge_rank_by_token = np.full(vocab_size, -1)
    np.maximum.at(merge_rank_by_token, merges[:, 2], ranks)
    has_unique_outputs = len(np.unique(merges[:, 2])) == len(merges)
    if (
        not has_unique_outputs
        or (merge_rank_by_token[merges[:, :2]] >= ranks[:, None]).any()
    ):
        raise ValueError(
            "each token must be made by one merge, before the merges that use it"
        )
