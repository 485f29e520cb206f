"""Vectorised pre-tokenisation: split a block of texts into the words that BPE merges within.

Two configurations are supported. Cased leaves the text unchanged and attaches a space to the next
word. Uncased normalises to lower-case NFC, drops whitespace and splits numbers into single digits.
"""

import re
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from acctlens.llm.ragged import Ragged, lengths_to_offsets

_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
# Contraction suffixes that form a separate word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Pipeline steps of the two supported configurations, as listed in tokenizer files.
_BYTE_STEP = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_CASED_STEPS = [{**_BYTE_STEP, "use_regex": True}]
_UNCASED_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_STEP, "use_regex": False},
]


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class, using the Unicode version of ``tokenizers``."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for plane in np.split(np.arange(len(char_classes), dtype="<u4"), 17):
        characters = plane.tobytes().decode("utf-32-le", "ignore")
        for char_class, exclude_pattern in (
            (_LETTER, r"\P{L}+"),
            (_DIGIT, r"\P{N}+"),
            (_SPACE, r"\S+"),
        ):
            members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
                characters
            )
            char_classes[Ragged.code_points([members]).values] = char_class
    return char_classes


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalise texts to lower-case NFC.

    ``str.lower`` suffices below U+0300, where no characters compose and case mappings are the same
    in all Unicode versions.
    """
    normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    non_latin_pattern = re.compile(r"(?s)(?:.?[^\x00-\u02ff]+)+")

    def normalize(text: str) -> str:
        parts, last_end = [], 0
        for match in non_latin_pattern.finditer(text):
            parts += [
                text[last_end : match.start()].lower(),
                normalizer.normalize_str(match[0]),
            ]
            last_end = match.end()
        return "".join([*parts, text[last_end:].lower()])

    rows = Ragged.from_arrow(texts)
    latin_mask = rows.reduce(np.maximum, rows.values) < chr(0x300).encode()[0]
    pairs = zip(texts.to_pylist(), latin_mask.tolist())
    return pa.array(
        [text.lower() if is_latin else normalize(text) for text, is_latin in pairs],
        texts.type,
    )


@dataclass(frozen=True)
class Words:
    """Pre-tokenised words for a block of texts, each split into passages at special tokens.

    ``passages`` holds offsets into ``spellings``, and ``texts`` holds offsets into the passages.
    ``special_ids`` holds the id of the special token after each passage, or -1 at the end of a
    text.
    """

    spellings: Ragged
    passages: np.ndarray
    texts: np.ndarray
    special_ids: np.ndarray


@dataclass(frozen=True)
class Pretokenizer:
    folds: bool
    special_ids: dict[str, int]
    kinds: np.ndarray

    @classmethod
    def of(cls, config: dict) -> "Pretokenizer":
        steps = []
        for component, sequence_key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        ):
            if step := config[component]:
                steps += step.get(sequence_key, [step])
        added_tokens = config["added_tokens"]
        options = ("single_word", "lstrip", "rstrip")
        if steps not in (_CASED_STEPS, _UNCASED_STEPS):
            raise ValueError(f"unsupported way of cutting words: {steps}")
        if any(
            token[option]
            for token in added_tokens
            for option in (*options, "normalized")
        ):
            raise ValueError("added tokens must be matched exactly as they are spelt")
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        return cls(steps == _UNCASED_STEPS, special_ids, _build_char_class_table())

    def split(self, texts: pa.Array) -> Words:
        passages, text_offsets, special_ids = self._passages(texts)
        rows = Ragged.from_arrow(_normalize_texts(passages) if self.folds else passages)
        char_classes = self._kinds_of_bytes(rows.values)
        starts = self._word_starts(rows, char_classes)
        if self.folds:
            non_space = char_classes != _SPACE
            rows = rows.where(non_space)
            starts = starts[np.append(non_space, True)]
        word_offsets = np.flatnonzero(starts)
        passage_offsets = np.searchsorted(word_offsets, rows.offsets)
        return Words(
            Ragged(rows.values, word_offsets),
            passage_offsets,
            text_offsets,
            special_ids,
        )

    def _passages(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        special_pattern = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        if (
            not special_pattern
            or not pc.any(pc.match_substring_regex(texts, special_pattern)).as_py()
        ):
            return texts, np.arange(len(texts) + 1), np.full(len(texts), -1)
        passages, counts, ids = [], [], []
        for text in texts.to_pylist():
            parts = re.split(f"({special_pattern})", text)
            passages += parts[::2]
            counts.append(len(parts[::2]))
            ids += [*map(self.special_ids.get, parts[1::2]), -1]
        return pa.array(passages, texts.type), lengths_to_offsets(counts), np.array(ids)

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        char_classes = self.kinds[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = Ragged.code_points([data[non_ascii].tobytes().decode()]).values
        char_classes[non_ascii] = np.repeat(
            self.kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _word_starts(self, rows: Ragged, char_classes: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a word, plus a sentinel ending the last word."""
        data = rows.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[rows.offsets] = True
        starts = is_boundary.copy()
        starts[1:-1] |= char_classes[1:] != char_classes[:-1]

        def is_continuation_byte(positions: np.ndarray) -> np.ndarray:
            return data[positions] & 0xC0 == 0x80

        if self.folds:
            digits = np.flatnonzero(char_classes == _DIGIT)
            starts[digits[~is_continuation_byte(digits)]] = True
        else:
            # Split the last whitespace character before a word from its run, and attach it to the
            # word if it is an ASCII space.
            last_spaces = np.flatnonzero(
                (char_classes == _SPACE) & starts[1:] & ~is_boundary[1:]
            )
            starts[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
            while (is_mid_char := is_continuation_byte(last_spaces)).any():
                last_spaces -= is_mid_char
            starts[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            starts[matches + 1] = False
            starts[matches + 1 + len(suffix)] = True
        return starts
