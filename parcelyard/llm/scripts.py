"""Script detection by Unicode range, and segmentation of texts into single-script words."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence

import numpy as np

from parcelyard.llm.arrays import sizes_to_offsets

# Inclusive code point ranges of the Unicode blocks that contain each script's letters.
SCRIPT_RANGES = {
    "latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)],
    "gujarati": [(0xA80, 0xAFF)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "kannada": [(0xC80, 0xCFF)],
    "malayalam": [(0xD00, 0xD7F)],
    "sinhala": [(0xD80, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "lao": [(0xE80, 0xEFF)],
    "tibetan": [(0xF00, 0xFFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x137F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = ("none", "other", *SCRIPT_RANGES)
_NO_LETTER, _OTHER, _MARK = 0, 1, len(SCRIPTS)


def get_script_id(character: str) -> int:
    """Return the index of a letter's script in ``SCRIPTS``, or 0 for a non-letter."""
    if not character.isalpha():
        return _NO_LETTER
    for name, blocks in SCRIPT_RANGES.items():
        if any(first <= ord(character) <= last for first, last in blocks):
            return SCRIPTS.index(name)
    return _OTHER


class ScriptWords:
    """A batch of texts split into words: runs of same-script letters and their combining marks.

    ``letters`` holds the lowercase code point of each word character and 0 for other characters,
    with a 0 before and after every text. The words of text ``i`` are ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        decoded = [text.decode(errors="replace") for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        scripts, lowercase = _classify_code_points(code_points.astype(np.intp))
        self.letters = lowercase * (scripts != _NO_LETTER)
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        self.starts = boundaries[scripts[boundaries] != _NO_LETTER]
        self.ends = boundaries[scripts[boundaries - 1] != _NO_LETTER]
        self.scripts = scripts[self.starts]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in decoded]) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.text_numbers = np.repeat(np.arange(len(texts)), self.counts)


def _classify_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return script ids and lowercase code points. Marks inherit their base character's script."""
    script_table = np.zeros(sys.maxunicode + 1, np.uint8)
    lowercase_table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        character = chr(code_point)
        is_mark = unicodedata.category(character).startswith("M")
        script_table[code_point] = _MARK if is_mark else get_script_id(character)
        lowercase_table[code_point] = ord(character.lower()[0])
    scripts = script_table[code_points]
    if (scripts == _MARK).any():
        base_indices = np.where(scripts == _MARK, 0, np.arange(len(scripts)))
        scripts = scripts[np.maximum.accumulate(base_indices)]
    return scripts, lowercase_table[code_points]
