import re
from collections import Counter
from math import hypot, log
from random import Random
from textwrap import fill, indent

import pytest

from musterroll.llm.license_templates import LICENSE_KEYWORDS, RESERVED, TEMPLATES
from musterroll.llm.licenses import scan_licenses
from tests.llm.corpus import generate_random_text, with_clashing_columns
from tests.support import to_multiset

FILES_SCHEMA = "doc_id long, path string, text string"


@pytest.fixture
def scan(frame):
    def scan_files(*files, **options):
        files_df = frame(
            FILES_SCHEMA, *((doc_id, *file) for doc_id, file in enumerate(files))
        )
        return sorted(
            scan_licenses(with_clashing_columns(files_df), **options).collect()
        )

    return scan_files


def get_longest_template(license_id):
    return " ".join(
        max((text for spdx, text in TEMPLATES if spdx == license_id), key=len).split()
    )


def test_every_template_contains_keyword_and_matches_its_license(scan):
    assert all(
        any(keyword in template.lower() for keyword in LICENSE_KEYWORDS)
        for _, template in TEMPLATES
    )
    rows = scan(
        *((f"{i}/LICENSE", template) for i, (_, template) in enumerate(TEMPLATES))
    )
    assert [(row.license, row.cosine) for row in rows] == [
        (license_id, 1.0) for license_id, _ in TEMPLATES
    ]


def test_cosine_similarity_matches_tf_idf_reference(scan):
    templates = [("A", "free free license for all"), ("B", "strict license for none")]
    statement = "a free license license for all"

    def tf_idf(text):
        def idf(term):
            return 1 + log(
                3 / (1 + sum(term in template.split() for _, template in templates))
            )

        return {
            t: (1 + log(count)) * idf(t) for t, count in Counter(text.split()).items()
        }

    statement_vector = tf_idf(statement)
    template_vector = tf_idf(templates[0][1])
    dot_product = sum(
        weight * template_vector.get(term, 0)
        for term, weight in statement_vector.items()
    )
    cosine = (
        dot_product
        / hypot(*statement_vector.values())
        / hypot(*template_vector.values())
    )

    [row] = scan(("a.txt", statement), templates=templates, threshold=0.1)
    assert (row.license, row.cosine) == ("A", pytest.approx(cosine))


def test_detects_licenses_in_comments_and_at_end_of_long_texts(scan):
    def build_source_file(license_id, prefix):
        notice = f"Copyright Example Inc. All rights reserved.\n\n{fill(get_longest_template(license_id))}"
        return (
            indent(notice, prefix, lambda line: True)
            + "\nimport os\n"
            + generate_random_text(Random(0), 500)
        )

    license_ids = [
        "MIT",
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "LGPL-3.0",
    ]
    texts = [
        build_source_file(license_id, prefix)
        for license_id, prefix in zip(license_ids, ["# ", " * ", "// "] * 2)
    ]
    texts += [
        generate_random_text(Random(1), 200_000) + ". Licensed under CC BY-NC 4.0.",
        "All rights reserved",
    ]
    texts += ["My driving license gives me no rights over the MIT campus."]

    rows = scan(*((f"{i}.txt", text) for i, text in enumerate(texts)))

    assert [row.license for row in rows] == [
        *license_ids,
        "CC-BY-NC-4.0",
        RESERVED,
        None,
    ]
    assert rows[0].stated == [RESERVED, "MIT"]


def test_license_file_with_numbered_paragraphs_matches_full_template(scan):
    clause_pattern = r" (Redistributions|Neither|THIS SOFTWARE IS)"
    text = re.sub(clause_pattern, r"\n\n1. \1", get_longest_template("BSD-3-Clause"))
    [row] = scan(
        ("COPYING.txt", f"Copyright (c) 2020, Example\nAll rights reserved.\n\n{text}")
    )
    assert row.license == "BSD-3-Clause"


@pytest.mark.usefixtures("either_join")
def test_files_inherit_from_nearest_ancestor_license_file(scan):
    mit = "Released under the MIT License."
    apache = "SPDX-License-Identifier: Apache-2.0"
    rows = scan(
        *[
            ("p/LICENSE", mit),
            ("p/lib/License.md", apache),
            ("p/closed/COPYING", "Ask us first."),
        ],
        *[("p/a/b/c.py", ""), ("./p//lib/deep/d.py", None), ("p/library/e.py", "code")],
        *[
            ("p/closed/f.py", ""),
            ("p/lib/g.py", mit),
            ("q/h.py", ""),
            (None, ""),
            ("", mit),
        ],
    )
    assert [(row.license, row.origin, row.license_path) for row in rows[2:]] == [
        (None, "own", "p/closed/COPYING"),
        ("MIT", "inherited", "p/LICENSE"),
        ("Apache-2.0", "inherited", "p/lib/License.md"),
        ("MIT", "inherited", "p/LICENSE"),
        (None, "inherited", "p/closed/COPYING"),
        ("MIT", "own", "p/lib/g.py"),
        (None, "none", None),
        (None, "none", None),
        ("MIT", "own", ""),
    ]


def test_handles_duplicate_rows_and_empty_input(frame):
    files_df = frame(
        FILES_SCHEMA,
        *[(None, "LICENSE", "MIT License"), (1, "a/b", None), (2, None, "")] * 2,
    )
    result = scan_licenses(files_df).select("doc_id", "license")
    assert to_multiset(result) == {(None, "MIT"): 2, (1, "MIT"): 2, (2, None): 2}
    assert scan_licenses(frame(FILES_SCHEMA)).isEmpty()
