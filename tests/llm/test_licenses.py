"""Tests for detecting license names at any position and fuzzy matching of edited notices."""

import re
import string

import pyarrow.parquet as pq
import pytest

from foldwright.llm import queries
from foldwright.llm.license_templates import NOTICES, LicenseTemplate
from foldwright.llm.licenses import scan_licenses
from tests.llm.corpus import awkward_documents, sorted_tuples, documents, generate_text

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
    )


def brute_force_name_matches(doc_id, text):
    words = tokenize(text)
    matches = [
        (pos, label)
        for name, label in LICENSE_NAMES.items()
        for pos in range(len(words))
        if words[pos : pos + len(name.split())] == name.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(positions, default=None)
    last = max(positions, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def best_matches(spark, texts, *templates):
    matches_df = scan_licenses(documents(spark, enumerate(texts)), *templates).orderBy(
        "doc_id"
    )
    return [
        [match for match in row.matches if match.best] for row in matches_df.collect()
    ]


def test_each_notice_matches_its_own_template(spark):
    texts = [
        f"{generate_text(1, 5)} {notice.text} {generate_text(2, 5)}"
        for notice in NOTICES
    ]
    for notice, (match,) in zip(NOTICES, best_matches(spark, texts), strict=True):
        assert (match.label, match.similarity) == (notice.label, 1)
        assert (match.start, match.stop) == (5, 5 + len(tokenize(notice.text)))


@pytest.mark.parametrize("large", [False, True])
def test_fuzzy_matching_aligns_edited_notices(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    words = [f"w{n}" for n in range(40)]
    shifted = [
        *words[:8],
        "added",
        "twice",
        *words[8:20],
        *words[21:30],
        "other",
        *words[31:],
    ]
    substituted = ["other" if n % 5 == 2 else word for n, word in enumerate(words)]
    texts = [
        shifted,
        substituted,
        ["other", *substituted[1:]],
        words[6:],
        words[20:] + words[:20],
        words * 2,
    ]
    matches_per_doc = best_matches(
        spark, map(" ".join, texts), [LicenseTemplate("own", " ".join(words), 0.2)]
    )
    assert [
        [(m.start, m.stop, round(m.similarity, 3)) for m in matches]
        for matches in matches_per_doc
    ] == [
        [(0, 41, 0.9)],
        [(0, 40, 0.8)],
        [],
        [(0, 34, 0.85)],
        [],
        [(0, 40, 1), (40, 80, 1)],
    ]


def test_prefers_longest_overlapping_name(spark):
    texts = [
        "GNU Lesser General Public License",
        "CC BY-NC-SA 4.0; all rights reserved",
    ]
    labels = [
        [match.label for match in matches] for matches in best_matches(spark, texts)
    ]
    assert labels == [["lgpl"], ["cc-by-nc-sa", "all-rights-reserved"]]


def test_detects_spdx_identifiers(spark):
    spdx_ids = ["MIT", "Apache-2.0", "LGPL-2.1-or-later", "BSD-3-Clause", "NOASSERTION"]
    matches_per_doc = best_matches(
        spark,
        [f"// SPDX-License-Identifier: {spdx_id}\nint x;" for spdx_id in spdx_ids],
    )
    labels = [[match.label for match in matches] for matches in matches_per_doc]
    assert labels == [["mit"], ["apache"], ["lgpl"], ["bsd"], []]


def test_handles_edge_case_rows(spark, tmp_path):
    texts = [
        "MIT_LICENSE",
        "mit mit license license",
        "émit license",
        "MİT license",
        "mit",
    ]
    texts += ["license", "Lesser General\n* Public -- License, Apache license"]
    texts += ["MIT License " * 30_000]
    rows = [
        *awkward_documents(),
        *enumerate(texts),
        (1, texts[1]),
        (1, texts[0]),
        (None, texts[0]),
    ]
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    findings = queries.license_findings(spark, str(tmp_path)).collect()
    assert sorted_tuples(row[:6] for row in findings) == sorted_tuples(
        brute_force_name_matches(*row) for row in rows
    )
    label_scores = {(row.labels, row.score) for row in findings}
    assert label_scores == {("", 0), ("mit", 1), ("apache,gpl,lgpl", 1)}


def test_accepts_empty_table_and_rejects_template_without_words(spark):
    assert best_matches(spark, []) == []
    with pytest.raises(ValueError, match="needs a word"):
        best_matches(spark, [], [LicenseTemplate("none", "--")])


def test_query_matches_brute_force_and_labels_cc_by_nc(spark, data_dir):
    docs = (
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    findings = queries.license_findings(spark, data_dir).collect()
    assert sorted_tuples(row[:6] for row in findings) == sorted_tuples(
        brute_force_name_matches(*row) for row in docs
    )
    restricted_ids = {
        row.doc_id for row in findings if "cc-by-nc" in row.labels.split(",")
    }
    assert restricted_ids == {
        doc_id for doc_id, text in docs if " cc by nc " in " ".join(tokenize(text))
    }
