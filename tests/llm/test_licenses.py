"""Test that MinHash LSH license scanning matches brute force using only native Spark expressions."""

import re
from functools import cache
from itertools import permutations
from pathlib import Path
from random import Random

import pytest

from parcelyard.llm.license_templates import TEMPLATES, LicenseTemplate
from parcelyard.llm.licenses import ScanSettings, find_matching_windows, scan_licenses
from tests.llm import notices
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_words,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, collect_tuples

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


@cache
def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def matches(template, text, window_factor):
    """Return whether any window contains enough of the template's shingles and its version.

    The window size is ``window_factor`` times the template length.
    """
    template_shingles = set(shingles(template.text))
    text_shingles = shingles(text)
    version = re.sub(r".*-(\d)\.(\d)$", r" \1 \2 ", template.license)
    version_variants = (
        {s for s in template_shingles if v in f" {' '.join(s)} "}
        for v in (version, version[:3], "")
    )
    version_shingles = (
        next(filter(None, version_variants))
        if version != template.license
        else template_shingles
    )

    def is_match(window):
        overlap = template_shingles.intersection(window)
        return len(overlap) / len(template_shingles) >= (
            1 if template.exact else 0.8
        ) and bool(overlap & version_shingles)

    window_size = int(window_factor * len(shingles(template.text)))
    return is_match(text_shingles) and any(
        is_match(text_shingles[i : i + window_size]) for i in range(len(text_shingles))
    )


def embed_in_random_text(rng, passage):
    return " ".join(
        [
            *generate_words(rng, rng.randrange(40)),
            passage,
            *generate_words(rng, rng.randrange(9)),
        ]
    )


def test_matching_windows_agree_with_brute_force(spark):
    rng, texts = Random(1), []
    for template in TEMPLATES * 4:
        words = template.text.split()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = generate_words(rng, 1)
        texts.append(embed_in_random_text(rng, " ".join(words)))
    actual = set(
        collect_tuples(find_matching_windows(table(spark, texts)), "doc_id", "template")
    )

    def brute_force_matches(window_factor):
        return {
            (doc_id, template_id)
            for doc_id, text in enumerate(texts)
            for template_id, template in enumerate(TEMPLATES)
            if matches(template, text, window_factor)
        }

    assert len(TEMPLATES) < len(actual) and brute_force_matches(
        1.25
    ) <= actual <= brute_force_matches(5)


def test_distinguishes_similar_templates(spark):
    rng = Random(2)
    texts = [
        embed_in_random_text(rng, template.text.upper().replace(" ", "\n * "))
        for template in TEMPLATES
    ]
    results = collect_by_id(scan_licenses(table(spark, texts)))
    assert [
        (results[doc_id].licenses, results[doc_id].mentions)
        for doc_id in sorted(results)
    ] == [
        ([name] * (role in ("grant", "opening")), [name] * (role == "title"))
        for name, _, _, role, _ in TEMPLATES
    ]


def test_spdx_tags_and_short_notices_match_substring_search(spark):
    license_by_notice = {
        "SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0",
        "CC BY-SA 3.0": "CC-BY-SA-3.0",
        "the Creative Commons Attribution-ShareAlike License 4.0": "CC-BY-SA-4.0",
        "released under the GNU General Public License, version 3": "GPL-3.0",
    }
    # Synthetic negative examples: a nonexistent version and a title-only mention.
    negatives = [
        notices.GPL_3.replace("3", "9"),
        "the GNU Affero General Public License version 3",
    ]
    rng = Random(4)
    samples = [
        rng.sample([*license_by_notice, *negatives], rng.randrange(4))
        for _ in range(80)
    ]
    texts = [
        " ".join(
            embed_in_random_text(rng, f"{notice} {'pad ' * 70}") for notice in sample
        )
        for sample in samples
    ]
    results = collect_by_id(scan_licenses(table(spark, texts)))
    assert [results[doc_id].licenses for doc_id in sorted(results)] == [
        sorted(name for notice, name in license_by_notice.items() if notice in text)
        for text in texts
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no licence texts"
)
def test_full_license_text_reports_referenced_licenses_only_as_mentions(spark):
    filenames = "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 GFDL-1.2 GFDL-1.3 MPL-1.1 MPL-2.0 Apache-2.0"
    license_by_file = {
        name: name if "." in name else f"{name}.0"
        for name in [*filenames.split(), "CC0-1.0"]
    }
    license_by_file["Artistic"] = "Artistic-1.0-Perl"
    cases = [
        *([name] for name in license_by_file),
        ["LGPL-3", "GPL-3"],
        ["MPL-2.0", "GPL-2"],
    ]
    texts = [
        "".join((SYSTEM_LICENSES / name).read_text() for name in case) for case in cases
    ]
    results = collect_by_id(scan_licenses(table(spark, texts)))
    expected = [sorted(map(license_by_file.get, case)) for case in cases]
    assert [results[doc_id].licenses for doc_id in sorted(results)] == expected
    assert results[cases.index(["MPL-2.0"])].mentions == [
        "AGPL-3.0",
        "GPL-2.0",
        "LGPL-2.1",
    ]


def test_detects_full_truncated_and_concatenated_real_notices(spark):
    gnu_notices = {
        "AGPL-3.0": notices.AGPL_3,
        "GPL-2.0": notices.GPL_2,
        "GPL-3.0": notices.GPL_3,
        "LGPL-2.0": notices.LGPL_2,
        "LGPL-2.1": notices.LGPL_2_1,
        "LGPL-3.0": notices.LGPL_3,
    }
    cases = [
        *(([name], text) for name, text in gnu_notices.items()),
        *(
            ([name], text.split("any later version")[0])
            for name, text in gnu_notices.items()
        ),
        *(
            ([name], re.sub("[Tt]his (program|library)", "Foo", text))
            for name, text in gnu_notices.items()
        ),
        *(
            (sorted([first, second]), gnu_notices[first] + gnu_notices[second])
            for first, second in permutations(gnu_notices, 2)
        ),
        (["Apache-2.0"], notices.APACHE_FOUNDATION),
    ]
    rng = Random(3)
    results = collect_by_id(
        scan_licenses(
            table(spark, [embed_in_random_text(rng, text) for _, text in cases])
        )
    )
    assert [results[doc_id].licenses for doc_id in sorted(results)] == [
        names for names, _ in cases
    ]


def test_detects_full_notice_with_reworded_key_sentence(spark):
    # This rewording is synthetic, not taken from a real notice.
    reworded = notices.AGPL_3.replace("terms", "conditions").replace(
        "published", "issued"
    )
    assert collect_tuples(
        scan_licenses(table(spark, [reworded])).selectExpr("explode(licenses)")
    ) == [("AGPL-3.0",)]


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    long_text = (
        f"All rights reserved. {'under the sea ' * 100_000} Under the MIT license"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "All rights reserved"),
        *[(99, long_text)] * 2,
    ]
    results = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    expected_matches = [
        ("LicenseRef-All-Rights-Reserved", 1.0, 0, 3),
        ("MIT", 1.0, 300_003, 300_007),
    ]
    assert len(results) == len(rows)
    assert all(
        row.matches == (expected_matches if row.doc_id == 99 else []) for row in results
    )


def test_scan_uses_no_python_udfs_and_handles_empty_input(spark):
    scanned_df = scan_licenses(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop", get_physical_plan(scanned_df)
    )
    assert collect_tuples(scan_licenses(table(spark, []))) == []


@pytest.mark.parametrize("template, window", [(1, 4), (7, 32), (26, 128), (900, 4096)])
def test_band_count_bounds_false_negative_rate_at_minimum_similarity(template, window):
    settings = ScanSettings()
    band_collision_prob = (
        settings.least_similarity(template, window) ** settings.band_rows
    )
    assert (1 - band_collision_prob) ** settings.bands(
        template, window
    ) <= settings.miss_chance


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(table(spark, []), [LicenseTemplate("MIT", "MIT License")])
