"""Tests that fill-in-the-middle (FIM) splits match a brute-force reference and are reversible."""

from hashlib import sha256
from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from parcelyard.llm import fill_in_middle
from parcelyard.llm.fill_in_middle import (
    UNIT_PATTERNS,
    FimSettings,
    apply_fim,
    restored,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, get_physical_plan, collect_tuples

FRAGMENTS = [
    "<",
    "P>",
    "<S",
    ">",
    "word",
    " ",
    "\n",
    "\r\n",
    "é",
    "👩‍🚀",
    "🇩🇪",
    "\x00",
]


def brute_force(doc_id, text, config):
    text = text or ""
    units = regex.findall(UNIT_PATTERNS[config.unit], text, regex.DOTALL)
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(marker in text for marker in config.markers)
        or hash_values[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    segments = dict(
        zip("psm", map(str.__add__, config.markers, (prefix, suffix, middle)))
    )
    form = "spm" if hash_values[3] % 100 < config.spm_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(map(segments.get, form)),
        text,
    )


def round_trip(documents_df, config=FimSettings()):
    restored_text = restored(F.col("output"), F.col("form"), config)
    return apply_fim(documents_df, config).withColumn("restored", restored_text)


def generate_documents(count):
    rng = Random(1)
    return list(
        enumerate("".join(rng.choices(FRAGMENTS, k=i % 20)) for i in range(count))
    )


@pytest.mark.parametrize("stretch", [fill_in_middle.MATCH_CHARS, 3])
@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_splits_on_unit_boundaries_regardless_of_match_size(
    spark, monkeypatch, unit, stretch
):
    monkeypatch.setattr(fill_in_middle, "MATCH_CHARS", stretch)
    config = FimSettings(unit)
    rows = generate_documents(600)
    expected = [brute_force(*row, config) for row in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in expected)
    assert_same_rows(round_trip(create_documents_df(spark, rows), config), expected)


def test_applies_custom_seed_rates_and_markers(spark):
    config = FimSettings("line", 7, 50, 100, ("[pre]", "[suf]", "[mid]"))
    rows = generate_documents(200)
    expected = [brute_force(*row, config) for row in rows]
    assert {row[2] for row in expected} == {"plain", "spm"}
    assert_same_rows(round_trip(create_documents_df(spark, rows), config), expected)


def test_transforms_edge_case_rows_without_shuffle(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a <M> b", "é𝔘 \n" * 1_100_000]),
        (3, "one"),
        (None, "no id"),
    ]
    rows.append((-(2**63), "the least id"))
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows)
    ).withColumn("form", F.lit(0))
    result_df = round_trip(documents_df)
    assert_same_rows(result_df, [brute_force(*row, FimSettings()) for row in rows])
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_tuples(round_trip(table(spark, []))) == []


def test_invalid_utf8_is_restored_byte_for_byte(spark):
    # This text is corrupted on purpose.
    invalid_utf8 = b"ab\xffcd\xfe"
    documents_df = spark.range(20).select(
        F.col("id").alias("doc_id"), F.lit(invalid_utf8).cast("string")
    )
    result_df = round_trip(documents_df.toDF("doc_id", "text"))
    assert set(collect_tuples(result_df.select("n", F.hex("restored")))) == {
        (6, invalid_utf8.hex().upper())
    }


@pytest.mark.parametrize(
    "settings",
    [
        {"unit": "sentence"},
        {"percent": 101},
        {"markers": ("<a>", "<a>", "<b>")},
        {"markers": ("|a|", "<b>", "<c>")},
        {"markers": ("", "<b>", "<c>")},
    ],
)
def test_rejects_invalid_or_irreversible_settings(settings):
    with pytest.raises(ValueError):
        FimSettings(**settings)
