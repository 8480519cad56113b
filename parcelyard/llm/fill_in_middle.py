"""Fill-in-the-middle (FIM) transformation for training left-to-right models on infilling.

Each text is split at two random positions and its middle is moved to the end, with a sentinel
marker before each part. See Bavarian et al., "Efficient training of language models to fill in the
middle" (2022). The ``regex`` library captures every repetition of a group, so a single match of
``(unit)*`` yields all valid split points. Randomness is derived from a hash of the document id, so
task retries are deterministic. No shuffle is required.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from functools import reduce
from itertools import product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.batches import Columns, map_text_batches, to_string_array

# Atomic units that are never split. Repeating any one pattern covers a whole text without gaps.
UNIT_PATTERNS = {
    "code_point": r".",
    "grapheme": r"\X",
    "word": r"\S+\s*|\s+",
    "line": r"[^\n]+\n?|\n",
}
# Output order of the prefix (0), suffix (1) and middle (2) in each format.
FIM_FORMATS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
PLAIN_FORMAT = "plain"

# A match uses about 180 bytes per repetition, so long texts are matched in chunks of this size.
MATCH_CHARS = 1 << 18


@dataclass(frozen=True)
class FimSettings:
    """Settings for the FIM transformation. Vary ``seed``, e.g. per epoch, for new split points.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those use suffix-prefix-middle
    order. ``markers`` are the sentinels that precede the prefix, suffix and middle.
    """

    unit: str = "code_point"
    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(
                f"the unit is one of {', '.join(UNIT_PATTERNS)}, not {self.unit!r}"
            )
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must be from 0 to 100")
        substring_count = sum(
            left in right for left, right in product(self.markers, repeat=2)
        )
        suffixes = tuple(
            marker[i:] for marker in self.markers for i in range(1, len(marker))
        )
        has_overlap = any(marker.startswith(suffixes) for marker in self.markers)
        if len(self.markers) != 3 or substring_count != 3 or has_overlap:
            raise ValueError(
                "there must be three markers, and they must not be able to overlap"
            )


def apply_fim(documents: DataFrame, settings: FimSettings = FimSettings()) -> DataFrame:
    """Apply FIM and return each row's ``doc_id``, unit count ``n``, ``form`` and ``output`` text.

    ``prefix_chars`` and ``middle_chars`` are lengths in code points. They are null for ``plain``
    texts, which pass through unchanged. Texts that are null, empty or contain a marker are always
    plain, and null is returned as ``''``. The middle is empty if the two split points coincide.
    Splits can fall anywhere in a text of any length. Invalid UTF-8 bytes are preserved and count as
    one code point each.

    Rows with the same id get the same random draws, as do all rows with a null id. Empty input
    returns no rows. Other columns are ignored regardless of name.
    """
    markers = [marker.encode() for marker in settings.markers]
    unit = regex.compile(UNIT_PATTERNS[settings.unit], regex.DOTALL)
    units = regex.compile(f"({unit.pattern})*", regex.DOTALL)

    def transform_text(original: bytes, form: str, draws: list[int]) -> tuple:
        text = original.decode(errors="surrogateescape")
        boundaries = _unit_boundaries(text, unit, units)
        if form == PLAIN_FORMAT:
            return len(boundaries) - 1, None, None, original
        start, end = sorted(boundaries[draw % len(boundaries)] for draw in draws)
        parts = text[:start], text[end:], text[start:end]
        output = (
            markers[i] + parts[i].encode(errors="surrogateescape")
            for i in FIM_FORMATS[form]
        )
        return len(boundaries) - 1, start, end - start, b"".join(output)

    def transform_batch(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        results = map(
            transform_text, texts, batch["form"].to_pylist(), batch["lots"].to_pylist()
        )
        unit_counts, prefix_lengths, middle_lengths, outputs = map(list, zip(*results))
        return {
            "doc_id": batch["doc_id"],
            "n": unit_counts,
            "form": batch["form"],
            "prefix_chars": prefix_lengths,
            "middle_chars": middle_lengths,
            "output": to_string_array(outputs),
        }

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_text_batches(
        _with_random_draws(documents, settings), transform_batch, schema
    )


def restored(
    output: Column, form: Column, settings: FimSettings = FimSettings()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` returned by ``apply_fim``."""

    def extract_part(order: tuple[int, ...], part_idx: int) -> Column:
        tail = F.substring_index(output, settings.markers[part_idx], -1)
        next_parts = order[order.index(part_idx) + 1 :]
        return (
            F.substring_index(tail, settings.markers[next_parts[0]], 1)
            if next_parts
            else tail
        )

    text = F.when(form == PLAIN_FORMAT, output)
    for name, order in FIM_FORMATS.items():
        text = text.when(
            form == name,
            F.concat(
                extract_part(order, 0), extract_part(order, 2), extract_part(order, 1)
            ),
        )
    return text


def _with_random_draws(documents: DataFrame, settings: FimSettings) -> DataFrame:
    """Assign each document a ``form`` and two random draws (``lots``) for its split points."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{settings.seed}:"), F.col("doc_id").cast("string")), 256
    )
    first_draw, second_draw, fim_draw, format_draw = (
        F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    )
    text = F.coalesce("text", F.lit(""))
    has_marker = reduce(Column.__or__, map(text.contains, settings.markers))
    form = (
        F.when(
            (text == "") | has_marker | (fim_draw % 100 >= settings.percent),
            PLAIN_FORMAT,
        )
        .when(format_draw % 100 < settings.spm_percent, "spm")
        .otherwise("psm")
    )
    return documents.select(
        "doc_id",
        "text",
        form.alias("form"),
        F.array(first_draw, second_draw).alias("lots"),
    )


def _unit_boundaries(text: str, unit: regex.Pattern, units: regex.Pattern) -> array:
    """Return 0 followed by the end offset of each unit in the text."""
    boundaries = array("q", [0])
    while (start := boundaries[-1]) < len(text):
        boundaries.fromlist(units.fullmatch(text, start, start + MATCH_CHARS).ends(1))
        # Re-match the last unit, which the chunk boundary may have truncated.
        boundaries[-1] = unit.match(text, boundaries[-2]).end()
    return boundaries
