import textwrap

import pytest
from pyspark.sql import functions as F

from playlake.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from playlake.llm.licenses import UNRECOGNIZED, LicenseMatcher, scan_licenses
from playlake.operators.frames import create_literal_df, union_all
from tests.llm.corpora import assert_rows_pass_through, generate_words

RESULT_COLUMNS = ["license", "origin", "license_path", "declared", "similarity"]

MATCHER = LicenseMatcher()
MIT = "Released under the MIT License."
APACHE = "Apache License\nVersion 2.0, January 2004"


def test_every_template_is_recognized_as_a_wrapped_comment_header():
    for name, template in TEMPLATES:
        lines = [
            "Copyright 2031 Made-Up Works",
            "All rights reserved.",
            "",
            *textwrap.wrap(template, 50),
        ]
        source = (
            "".join(f"# {line}\n" for line in lines)
            + "\n"
            + " ".join(generate_words(name, 300))
        )
        assert MATCHER.best_match(source)[0] == name, template


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("This project is licensed under the MIT license", "MIT"),
        ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
        ("All rights reserved.", ALL_RIGHTS_RESERVED),
        ("Mit.", None),
        (
            "We argued for hours about whether the MIT License or the weather was to blame for it.",
            None,
        ),
        (
            "The apache helicopter, version 2, was reserved for the general public.",
            None,
        ),
    ],
)
def test_matches_notices_anywhere_in_text_and_ignores_mentions(text, expected):
    assert (
        MATCHER.best_match(f"{' '.join(generate_words(1, 5000))}\n{text}\nThe end.")[0]
        == expected
    )


# These headers and their copyright holders are made up for the test.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("// Copyright (c) 2020 Acme Corp. Licensed under the MIT License.", "MIT"),
        (
            "// Copyright (c) 2020 Acme Widget Corp, licensed under the MIT License",
            "MIT",
        ),
        (
            "# Copyright 2020 Acme Widget Corp. All rights reserved. Released under the ISC License.",
            "ISC",
        ),
        ("© 2020 Acme Widget Corp, all rights reserved", ALL_RIGHTS_RESERVED),
        (
            "/*! widget v1.2 | by Acme Corp | Licensed under the MIT License */var a=b(c,d,e,f,g)",
            "MIT",
        ),
        (
            "import widget, gadget, gizmo as w, sprocket as s  # SPDX-License-Identifier: MIT",
            "MIT",
        ),
        (
            "# A widget kit by Acme Corp. Licensed under\n# the MIT License. Ask Acme Corp about gadgets.",
            "MIT",
        ),
        (
            "We met at noon. Some liked tea, the MIT License, and long walks by the sea. Others left.",
            None,
        ),
    ],
)
def test_matches_inline_notices(text, expected):
    assert (
        MATCHER.best_match(f"{text}\n{' '.join(generate_words(1, 300))}")[0] == expected
    )


def test_every_template_is_recognized_within_one_long_line():
    for name, template in TEMPLATES:
        line = ". ".join(
            " ".join(words)
            for words in (
                generate_words(1, 300),
                template.split(),
                generate_words(2, 300),
            )
        )
        assert MATCHER.best_match(line) == (name, 1.0), template


def test_prefilter_has_no_false_negatives():
    for words in (template.split() for _, template in TEMPLATES):
        for passage in (
            " ".join(part)
            for part in (words[:2], words[1:], words[::2], words[len(words) // 2 :])
        ):
            assert MATCHER._could_match(passage) or not MATCHER._matches(passage)


def test_files_inherit_from_nearest_license_file(spark):
    cases = {
        "app/LICENSE": (APACHE, "Apache-2.0", "declared", "app/LICENSE"),
        "app/src/deep/er/a.py": ("pass", "Apache-2.0", "inherited", "app/LICENSE"),
        "app/src/license.py": ("pass", "Apache-2.0", "inherited", "app/LICENSE"),
        "app/src/b.py": (f"# {MIT}\npass", "MIT", "declared", "app/src/b.py"),
        "app/vendor/Copying.txt": (MIT, "MIT", "declared", "app/vendor/Copying.txt"),
        "app/vendor/LICENSE-OTHER": (
            APACHE,
            "Apache-2.0",
            "declared",
            "app/vendor/LICENSE-OTHER",
        ),
        "./app//vendor/x/c.py": (None, "MIT", "inherited", "app/vendor/Copying.txt"),
        "app/vendored/d.py": ("", "Apache-2.0", "inherited", "app/LICENSE"),
        "app/closed/LICENSE.md": (
            "Ask us first.",
            UNRECOGNIZED,
            "inherited",
            "app/closed/LICENSE.md",
        ),
        "app/closed/e.py": ("pass", UNRECOGNIZED, "inherited", "app/closed/LICENSE.md"),
        "apple/f.py": ("pass", None, "none", None),
        "g.py": ("pass", None, "none", None),
    }
    files_df = create_literal_df(
        spark,
        [(path, text) for path, (text, *_) in cases.items()],
        "path string, text string",
    )
    rows = scan_licenses(files_df).collect()
    assert {
        row.path: (row.text, row.license, row.origin, row.license_path) for row in rows
    } == cases


def test_handles_edge_case_rows_under_root_license(spark, odd):
    root_license_df = create_literal_df(
        spark, [("LICENSE", MIT)], "path string, text string"
    )
    files_df = union_all(
        [odd.withColumn("path", F.concat("source", F.lit("/x"))), root_license_df]
    )
    rows = assert_rows_pass_through(scan_licenses(files_df), files_df, RESULT_COLUMNS)
    assert {(row["path"] is None, row["license"]) for row in rows} == {
        (True, None),
        (False, "MIT"),
    }


def test_handles_empty_input(spark):
    files_df = create_literal_df(spark, [], "path string, text string")
    assert_rows_pass_through(scan_licenses(files_df), files_df, RESULT_COLUMNS)
