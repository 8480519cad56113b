"""Licence detection with MinHash LSH over sliding windows, using only native Spark expressions.

Texts are split into three-word shingles, ignoring case and punctuation. Templates are grouped by
size, and each group uses its own window width with 50% overlap. A window and a template that share
an LSH band form a candidate pair, which is then verified against the actual shingles.

Window signatures exclude shingles that appear in no template. These cannot contribute to a match
and would only lower the similarity, so dropping them costs no recall and makes ordinary prose
cheap to scan.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.llm.license_templates import TEMPLATES, LicenseTemplate
from parcelyard.operators.joins import lookup

SHINGLE_WORDS = 3
# Template shingles and band keys are broadcast, so the total template size is capped.
MAX_TEMPLATE_CHARACTERS = 16 << 20

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
# A passage still fits in one window if insertions grow it to this multiple of the template length.
_SPAN_LENGTH_FACTOR = 1.25


@dataclass(frozen=True)
class ScanSettings:
    """Match threshold and LSH parameters for a licence scan.

    A window matches a template if it contains at least the fraction ``containment`` of the
    template's shingles. LSH misses such a window with probability at most ``miss_chance``.
    """

    containment: float = 0.8
    miss_chance: float = 1e-4
    band_rows: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.containment <= 1
            and 0 < self.miss_chance < 1
            and self.band_rows >= 1
        ):
            raise ValueError(f"no scan can follow {self}")

    def least_similarity(self, template_shingles: int, window_shingles: int) -> float:
        """Return the minimum Jaccard similarity between a template and a full matching window."""
        min_shared = math.ceil(self.containment * template_shingles - 1e-9)
        return min_shared / (window_shingles + template_shingles - min_shared)

    def bands(self, template_shingles: int, window_shingles: int) -> int:
        """Return the number of bands needed to meet ``miss_chance`` at the minimum similarity."""
        collision_prob = (
            self.least_similarity(template_shingles, window_shingles) ** self.band_rows
        )
        return math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses``, ``matches`` and ``mentions`` for each input row.

    Each match describes a template's best window: ``license``, ``containment``, and ``start`` and
    ``end`` word offsets. A match is dropped if it overlaps a better one, as happens between
    versions of a licence; ties are all kept. A null or empty text, or a null ID, yields empty
    arrays. Rows with the same ID are scanned as one document. Empty input returns no rows, and
    only ``doc_id`` and ``text`` are read.

    A licence that appears only as a bare title, or inside the text of another licence, is reported
    in ``mentions`` instead of ``licenses``.

    Full notices share much of their wording, and a wide window can combine shingles from several.
    A passage from another licence therefore takes precedence if it matches at least as well. The
    notice wins only if its template contains that passage, as BSD-3-Clause contains the opening of
    BSD-2-Clause.
    """
    sort_key = F.array(-F.col("closeness"), -F.col("containment")).alias("deficit")
    best_window = F.min(F.struct(sort_key, "start", "end", "containment"))
    metric_cols = ("best.containment", "best.start", "best.end", "best.deficit")
    match_struct = F.struct("license", *metric_cols, "template", "grants")
    matches_df = (
        find_matching_windows(documents, templates, settings)
        .transform(_with_grant_flag)
        .groupBy("doc_id", "template", "license", "grants")
        .agg(best_window.alias("best"))
        .groupBy("doc_id")
        .agg(F.collect_set(match_struct).alias("found"))
    )
    matches_df = _resolve_overlapping_matches(matches_df, templates)
    grants = F.filter("found", lambda match: match.grants)
    matches = F.transform(
        grants, lambda match: match.dropFields("deficit", "template", "grants")
    )
    mentions = F.array_except("found.license", "matches.license")
    return (
        lookup(documents.select("doc_id"), matches_df, "doc_id")
        .withColumn("found", F.coalesce("found", F.array()))
        .withColumn("matches", F.sort_array(F.array_distinct(matches)))
        .withColumn("licenses", F.array_distinct("matches.license"))
        .select(
            "doc_id", "licenses", "matches", F.sort_array(mentions).alias("mentions")
        )
    )


def find_matching_windows(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per matching (window, template) pair, with the span of the shared shingles.

    ``closeness`` is the highest containment over any span of roughly the template's length within
    the window. Unlike ``containment``, it is not inflated by shingles from a neighbouring notice.
    If the template includes the licence version, the window must include it too.
    """
    templates_df = _build_template_table(documents.sparkSession, templates, settings)
    index_df = templates_df.select(
        "template", F.explode(_lsh_band_keys("shingles", settings)).alias("key")
    )
    candidates_df = (
        _windows(documents, templates_df, settings)
        .select(
            "doc_id",
            "held",
            F.explode(_lsh_band_keys("held.shingle", settings)).alias("key"),
        )
        .join(F.broadcast(index_df), "key")
        .select("doc_id", "held", "template")
        .distinct()
    )
    shared = F.filter("held", lambda x: F.array_contains("shingles", x.shingle))
    containment = F.size(F.array_intersect("shingles", "held.shingle")) / F.size(
        "shingles"
    )

    def count_in_span(anchor: Column) -> Column:
        in_span = F.filter(
            "shared",
            lambda x: (x.position - anchor.position).between(0, F.col("reach")),
        )
        return F.size(F.array_distinct(in_span.shingle))

    return (
        candidates_df.join(F.broadcast(templates_df), "template")
        .withColumns({"containment": containment, "shared": shared})
        .filter(
            F.col("containment")
            >= F.when(F.col("exact"), 1).otherwise(settings.containment)
        )
        .filter(F.arrays_overlap("versioned", "held.shingle"))
        .select(
            "doc_id",
            "template",
            "license",
            "role",
            "containment",
            (
                F.array_max(F.transform("shared", count_in_span)) / F.size("shingles")
            ).alias("closeness"),
            F.array_min("shared.position").cast("long").alias("start"),
            (F.array_max("shared.position") + SHINGLE_WORDS).cast("long").alias("end"),
        )
    )


def _with_grant_flag(windows: DataFrame) -> DataFrame:
    """Add a ``grants`` flag to each match and drop matches with the ``closing`` role.

    The flag is false for bare titles and for matches inside another licence's full text.
    """
    role, start = F.col("role"), F.col("start")
    boundary = F.when(
        role.isin("opening", "closing"), F.struct("start", "role", "license")
    )

    def encloses_match(opening: Column) -> Column:
        opens_before_match = (opening.role == "opening") & (opening.start < start)
        closings = F.filter(
            "edges",
            lambda closing: (closing.role == "closing")
            & (closing.license == opening.license)
            & (closing.start > opening.start),
        )
        is_other_license = opening.license != F.col("license")
        return (
            opens_before_match
            & is_other_license
            & (F.array_min(closings.start) > start).eqNullSafe(True)
        )

    return (
        windows.withColumn(
            "edges", F.collect_set(boundary).over(Window.partitionBy("doc_id"))
        )
        .filter(role != "closing")
        .withColumn("grants", (role != "title") & ~F.exists("edges", encloses_match))
    )


def _resolve_overlapping_matches(
    matches_df: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Remove matches from each ``found`` array when an overlapping match takes precedence."""
    notice_ids = [
        template_id for template_id, tmpl in enumerate(templates) if tmpl.whole
    ]
    notice_passage_keys = [
        notice_id * len(templates) + template_id
        for notice_id in notice_ids
        for template_id, tmpl in enumerate(templates)
        if not tmpl.whole and tmpl.text in templates[notice_id].text
    ]

    def is_notice(match: Column) -> Column:
        return match.template.isin(notice_ids)

    def contains_passage(notice: Column, passage: Column) -> Column:
        return (notice.template * len(templates) + passage.template).isin(
            notice_passage_keys
        )

    def overrides_notice(other: Column, match: Column) -> Column:
        conflicts = (
            ~is_notice(other)
            & (other.license != match.license)
            & ~contains_passage(match, other)
        )
        return is_notice(match) & conflicts & (other.deficit <= match.deficit)

    def is_better_match(other: Column, match: Column) -> Column:
        return (is_notice(other) == is_notice(match)) & (other.deficit < match.deficit)

    def subsumes_passage(other: Column, match: Column) -> Column:
        return contains_passage(other, match) & (other.license != match.license)

    def drop_superseded(supersedes: Callable[[Column, Column], Column]) -> Column:
        return F.filter(
            "found",
            lambda match: ~F.exists(
                "found",
                lambda other: supersedes(other, match)
                & (other.start < match.end)
                & (match.start < other.end),
            ),
        )

    for rule in (is_better_match, overrides_notice, subsumes_passage):
        matches_df = matches_df.withColumn("found", drop_superseded(rule))
    return matches_df


def _shingles(text_col: str) -> Column:
    def build_shingles(words: Column) -> Column:
        num_shingles = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))
        return F.transform(
            F.slice(words, 1, num_shingles),
            lambda word, i: F.concat_ws(
                " ", word, *(words[i + offset] for offset in range(1, SHINGLE_WORDS))
            ),
        )

    # Wrap the words in a single-element array so the text is split once, not once per shingle.
    words = F.array_remove(F.split(F.lower(text_col), _SEPARATOR_PATTERN), "")
    return F.transform(F.array(words), build_shingles)[0]


def _lsh_band_keys(shingles_col: str, settings: ScanSettings) -> Column:
    """Return one join key for each of the row's ``bands``, hashed from its MinHash values."""

    def minhash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(shingles_col, lambda x: F.xxhash64(band, F.lit(row), x))
        )

    return F.transform(
        F.sequence(F.lit(1), "bands"),
        lambda band: F.xxhash64(
            "stride", band, *(minhash(band, row) for row in range(settings.band_rows))
        ),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], settings: ScanSettings
) -> DataFrame:
    """Return each template's shingles, with the ``stride`` and ``bands`` of its size group."""
    if not 0 < sum(len(tmpl.text) for tmpl in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters"
        )
    texts_df = spark.createDataFrame(
        pa.Table.from_pylist([tmpl._asdict() for tmpl in templates])
    )
    rows, num_bands = [], {}
    for name, text, _, role, exact, shingles in texts_df.select(
        "*", _shingles("text")
    ).collect():
        if not shingles:
            raise ValueError(
                f"the template {text!r} has fewer than {SHINGLE_WORDS} words"
            )
        stride = 2 ** math.ceil(math.log2(_SPAN_LENGTH_FACTOR * len(shingles)))
        max_span = int(_SPAN_LENGTH_FACTOR * len(shingles))
        shingles = sorted(set(shingles))
        num_bands[stride] = max(
            num_bands.get(stride, 1), settings.bands(len(shingles), 2 * stride)
        )
        rows.append(
            {
                "license": name,
                "role": role,
                "exact": exact,
                "stride": stride,
                "reach": max_span,
            }
            | {
                "shingles": shingles,
                "versioned": _filter_version_shingles(shingles, name),
            }
        )
    rows = [
        {**row, "template": i, "bands": num_bands[row["stride"]]}
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _filter_version_shingles(shingles: list[str], license_id: str) -> list[str]:
    """Return the shingles containing the version suffix of ``license_id``, or all if none do."""
    if version := re.search(r"-([0-9]+)\.([0-9]+)$", license_id):
        for version_text in (f" {version[1]} {version[2]} ", f" {version[1]} "):
            if matching := [
                shingle for shingle in shingles if version_text in f" {shingle} "
            ]:
                return matching
    return shingles


def _windows(
    documents: DataFrame, templates_df: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Collect each window's template shingles in ``held``, dropping windows with too few to match."""
    vocabulary_df = (
        templates_df.select("*", F.explode("shingles").alias("shingle"))
        .groupBy("shingle", "stride", "bands")
        .agg(F.min(F.size("shingles")).alias("smallest"))
    )
    window_idx = F.floor(F.col("position") / F.col("stride"))
    return (
        documents.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(_shingles("text")).alias("position", "shingle"))
        .join(F.broadcast(vocabulary_df), "shingle")
        .withColumn("window", F.explode(F.array(window_idx - 1, window_idx)))
        .groupBy("doc_id", "stride", "bands", "window")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "shingle"))).alias("held"),
            F.min("smallest").alias("smallest"),
        )
        .filter(F.size("held") / F.col("smallest") >= settings.containment)
    )
