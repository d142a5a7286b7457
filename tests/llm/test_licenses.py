"""Tests for license detection on a synthetic source tree."""

import math
import re
from collections import Counter

import pytest

from hireledger.llm.license_templates import LONG_TEXTS, ALL_RIGHTS_RESERVED, TEMPLATES
from hireledger.llm.licenses import UNRECOGNISED, scan_licenses
from tests.helpers import make_df, rows
from tests.llm.corpus import prose, with_conflicting_columns

FILES_SCHEMA = "doc_id bigint, path string, text string"


def source_file(spdx: str) -> str:
    header = [
        "Copyright 2020 Made Up Ltd. All rights reserved.",
        "",
        *LONG_TEXTS[spdx].split("\n"),
    ]
    return "".join(f"# {line}\n" for line in header) + "\n" + prose(1, 500)


# Each entry is (path, text, expected license, path of the file that declares the license).
TREE = [
    (
        "a/LICENSE",
        "Copyright (c) 2019 Made Up\n\n" + LONG_TEXTS["MIT"],
        "MIT",
        "a/LICENSE",
    ),
    ("a/src/deep/x.py", prose(2, 60_000), "MIT", "a/LICENSE"),
    ("/a//null.py", None, "MIT", "a/LICENSE"),
    ("a/src/license.py", "", "MIT", "a/LICENSE"),
    ("a/lib/COPYING.txt", LONG_TEXTS["GPL-2.0"], "GPL-2.0", "a/lib/COPYING.txt"),
    ("a/lib/y.c", "Mit dem Hut.\nMit.", "GPL-2.0", "a/lib/COPYING.txt"),
    ("a/lib/z.c", "// SPDX-License-Identifier: ISC\nint z;", "ISC", "a/lib/z.c"),
    ("a/closed/LICENSE.md", "Ask us first.", UNRECOGNISED, "a/closed/LICENSE.md"),
    ("a/closed/w.py", "w = 1", UNRECOGNISED, "a/closed/LICENSE.md"),
    ("ab/x.py", "Released under the Madeup License.", None, None),
    (
        "b/late.txt",
        prose(3, 9000) + "\nLicensed under CC BY-NC 4.0",
        "CC-BY-NC-4.0",
        "b/late.txt",
    ),
    (
        "b/mine.txt",
        "Copyright (c) 2021 Someone. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "b/mine.txt",
    ),
    ("b/plain.txt", "No licence is named here.", None, None),
    ("c/LICENSE-1", "Released under the ISC License.", "ISC", "c/LICENSE-1"),
    ("c/LICENSE-2", "Released under the MIT License.", "MIT", "c/LICENSE-2"),
    ("c/tie.py", "", "MIT", "c/LICENSE-2"),
    (None, "Released under the MIT License.", "MIT", None),
    (None, None, None, None),
    *((f"d/{spdx}.py", source_file(spdx), spdx, f"d/{spdx}.py") for spdx in LONG_TEXTS),
]


def test_detects_declared_and_inherited_licenses(spark, either_join):
    files = [(doc_id, path, text) for doc_id, (path, text, *_) in enumerate(TREE)]
    result_df = scan_licenses(
        with_conflicting_columns(make_df(spark, FILES_SCHEMA, files))
    )
    actual = sorted(rows(result_df.select("doc_id", "path", "license", "license_path")))
    assert [row[1:] for row in actual] == [
        (path, *expected) for path, _, *expected in TREE
    ]


def test_similarity_matches_tf_idf_cosine_with_duplicate_rows(spark):
    templates = [("A", "free to use use and share"), ("B", "never share or use this")]
    text = "Free, free to use and share widely"

    def compute_tf_idf(document: str) -> dict[str, float]:
        counts = Counter(re.findall(r"\w+", document.lower()))
        doc_freq = {
            term: sum(term in body.split() for _, body in templates) for term in counts
        }
        return {
            term: (1 + math.log(count)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, count in counts.items()
        }

    text_vector = compute_tf_idf(text)
    template_vector = compute_tf_idf(templates[0][1])
    cosine = sum(
        text_vector[term] * template_vector.get(term, 0) for term in text_vector
    )
    cosine /= math.hypot(*text_vector.values()) * math.hypot(*template_vector.values())
    df = make_df(
        spark, FILES_SCHEMA, [(None, "LICENSE", text)] * 3 + [(None, "x/y", "")]
    )
    actual = sorted(
        rows(scan_licenses(df, templates).select("basis", "license", "similarity"))
    )
    assert actual == [
        (basis, "A", pytest.approx(cosine)) for basis in ["inherited", *["own"] * 3]
    ]


# Synthetic license notices and near misses, mapped to the expected license.
SHARED_LINES = {
    "Acme Widgets is released under the MIT License.": "MIT",
    "Copyright (c) 2020 Acme Inc. Licensed under the MIT License.": "MIT",
    "Copyright 2020 Acme Inc. Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.\nAcme Widgets is released under\n# the ISC License since May": "ISC",
    "Acme Widgets ships today. Apache License, Version 2.0. Ask Acme Inc.": "Apache-2.0",
    "Acme Widgets Inc, Springfield, all rights reserved worldwide": ALL_RIGHTS_RESERVED,
    "Acme Widgets is released under the Madeup License.": None,
    "Acme Widgets is licensed under CC BY-ND 4.0 since May": None,
    "They studied under the MIT professor who lost a driving license.": None,
}


def test_detects_inline_license_notices(spark):
    df = make_df(
        spark,
        FILES_SCHEMA,
        [(n, f"{n}.py", text) for n, text in enumerate(SHARED_LINES)],
    )
    actual = sorted(rows(scan_licenses(df).select("doc_id", "license")))
    assert actual == list(enumerate(SHARED_LINES.values()))


def test_detects_every_template_mid_sentence(spark):
    filler = " ".join(re.findall(r"\w+", prose(4, 400)))
    texts = [
        " ".join([filler, *template.rstrip(".").split(), filler])
        for _, template in TEMPLATES
    ]
    df = make_df(spark, FILES_SCHEMA, [(n, None, text) for n, text in enumerate(texts)])
    actual = sorted(rows(scan_licenses(df).select("doc_id", "license", "similarity")))
    assert actual == [
        (n, spdx, pytest.approx(1)) for n, (spdx, _) in enumerate(TEMPLATES)
    ]


def test_handles_empty_input(spark):
    assert rows(scan_licenses(make_df(spark, FILES_SCHEMA, []))) == []
