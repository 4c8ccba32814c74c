"""Load a byte-level BPE tokenizer file into the lookup tables used for token counting and encoding."""

from __future__ import annotations

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache, cached_property

from tokenizers import Regex, normalizers, pre_tokenizers

# The two supported pre-tokenization patterns, templated on letter, number and whitespace classes.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_KEEP_SPACES_PATTERN = (
    _CONTRACTIONS + "| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_DROP_SPACES_PATTERN = _CONTRACTIONS + "|[{L}]+|[{N}]|[^{S}{L}{N}]+"
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_NON_LATIN_PATTERN = re.compile("[^\x00-\u024f]")
_NON_BMP_PATTERN = re.compile("[^\x00-\uffff]")


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of ``file_name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens, merges and preprocessing. ``merges`` maps a pair to (rank, token)."""

    spellings: list[str]
    merges: dict[tuple[int, int], tuple[int, int]]
    byte_tokens: list[int]
    final_byte_tokens: list[int]
    specials: dict[str, int]
    word_end: str
    keeps_spaces: bool
    decodes_to_bytes: bool
    classes: dict[str, list[tuple[int, int]]]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` for unsupported configurations."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        keeps_spaces = _keeps_spaces(config)
        model = config["model"]
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        token_to_id = model["vocab"] | specials
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = {
            (token_to_id[a], token_to_id[b]): (rank, token_to_id[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        _validate_merge_order(merges)
        word_end = model.get("end_of_word_suffix") or ""
        return cls(
            spellings=[
                id_to_token.get(token_id, "")
                for token_id in range(max(id_to_token) + 1)
            ],
            merges=merges,
            byte_tokens=[token_to_id[char] for char in _byte_alphabet()],
            final_byte_tokens=[
                token_to_id[char + word_end] for char in _byte_alphabet()
            ],
            specials=specials,
            word_end=word_end,
            keeps_spaces=keeps_spaces,
            decodes_to_bytes=config["decoder"] is not None,
            classes={
                name: _code_point_ranges(pattern)
                for name, pattern in _CHAR_CLASSES.items()
            },
        )

    def token_bytes(self, token_id: int) -> bytes:
        """Decode a token to bytes, replacing the end-of-word suffix with a space."""
        token = self.spellings[token_id]
        if token in self.specials:
            return token.encode()
        stem = token.removesuffix(self.word_end)
        return bytes(map(_byte_alphabet().__getitem__, stem)) + b" " * (stem != token)

    def normalize(self, text: str) -> str:
        """Apply NFC normalization and lowercasing if the tokenizer uses them."""
        if self.keeps_spaces:
            return text
        # Python's Unicode tables and final-sigma handling differ from the tokenizer's.
        return (
            self._folder.normalize_str(text)
            if _NON_LATIN_PATTERN.search(text)
            else text.lower()
        )

    def piece_pattern(self, text: str) -> re.Pattern:
        """Return the regex that pre-tokenizes ``text`` into pieces. Tokens never span pieces."""
        bmp_pattern, full_pattern = self._piece_patterns
        return (
            bmp_pattern
            if text.isascii() or not _NON_BMP_PATTERN.search(text)
            else full_pattern
        )

    def compile(self, template: str, last: int = sys.maxunicode) -> re.Pattern:
        """Compile a regex template, expanding {L}, {N} and {S} for code points up to ``last``."""
        char_classes = {
            name: "".join(
                f"\\U{low:08x}-\\U{high:08x}" for low, high in ranges if low <= last
            )
            for name, ranges in self.classes.items()
        }
        return re.compile(template.format(**char_classes))

    def split_specials(self, text: str) -> list[str]:
        """Split into ordinary text at even indices and special tokens at odd indices."""
        return self._special_pattern.split(text) if self.specials else [text]

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self.specials, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    @cached_property
    def _piece_patterns(self) -> tuple[re.Pattern, re.Pattern]:
        """The BMP-only and full patterns. BMP classes compile to bitmaps, several times faster to match."""
        template = _KEEP_SPACES_PATTERN if self.keeps_spaces else _DROP_SPACES_PATTERN
        return self.compile(template, last=0xFFFF), self.compile(template)

    @cached_property
    def _folder(self) -> normalizers.Normalizer:
        return normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])


def _keeps_spaces(config: dict) -> bool:
    """Return True for plain byte-level BPE and False for its lowercased variant; raise otherwise."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_model_options))
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_token_options
        )
        and (config["decoder"] or byte_level).get("type")
        == byte_level.get("type")
        == "ByteLevel"
        and not byte_level["add_prefix_space"]
    ):
        if byte_level.get("use_regex", True):
            if not splits and not config["normalizer"]:
                return True
        elif (config["normalizer"] or {}).get("normalizers") == _LOWERCASE_NORMALIZERS:
            pattern = {"Regex": _DROP_SPACES_PATTERN.format(**_CHAR_CLASSES)}
            if splits == [
                dict(type="Split", pattern=pattern, behavior="Removed", invert=True)
            ]:
                return False
    raise ValueError(
        "only plain byte-level BPE and its lower-cased word variant are supported"
    )


def _validate_merge_order(merges: dict[tuple[int, int], tuple[int, int]]) -> None:
    rank_by_token = {token: rank for rank, token in merges.values()}
    out_of_order = (
        rank_by_token.get(part, -1) >= rank
        for pair, (rank, _) in merges.items()
        for part in pair
    )
    if len(rank_by_token) < len(merges) or any(out_of_order):
        raise ValueError(
            "every token must be made by one merge, before any merge that uses it"
        )


@cache
def _byte_alphabet() -> dict[str, int]:
    """Map byte-level characters to bytes, in byte order. Unprintable bytes and space use U+0100 up."""
    fallback_code_points = iter(range(0x100, 0x200))
    printable = [chr(byte).isprintable() and byte != 0x20 for byte in range(0x100)]
    return {
        chr(byte if printable[byte] else next(fallback_code_points)): byte
        for byte in range(0x100)
    }


@cache
def _code_point_ranges(pattern: str) -> list[tuple[int, int]]:
    """Return a character class's code point ranges in the Unicode version ``tokenizers`` uses."""
    splitter = pre_tokenizers.Split(Regex(f"{pattern}+"), "removed", invert=True)
    planes = [
        range(start, start + 0x10000) for start in range(0x10000, 0x40000, 0x10000)
    ]
    return [
        (ord(run[0]), ord(run[-1]))
        for code_points in [range(0xD800), range(0xE000, 0x10000), *planes]
        for run, _ in splitter.pre_tokenize_str("".join(map(chr, code_points)))
    ]
