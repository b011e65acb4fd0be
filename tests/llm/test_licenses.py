"""Whole licence texts are found, also in the forms that projects usually copy."""

from __future__ import annotations

from pathlib import Path

import pytest

from tickspark.llm import licenses

FOLDER = Path(licenses.__file__).parent / "known_licenses"

HEADINGS = [
    "",
    "MIT License\n\nCopyright (c) 2020 A. Person\n\n",
    "The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n\n",
    "(The MIT License)\n\n",
    "BSD 3-Clause License\n\nCopyright (c) 2020, A. Person\nAll rights reserved.\n\n",
    "ISC License (ISC)\nCopyright Example Foundation and contributors\n\n",
    "Copyright Example Foundation and contributors\r\n\r\nAll rights reserved.\r\n\r\n",
]


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()
    return [x["whole_license"] for x in sorted(rows, key=lambda x: x["doc_id"])]


def test_long_licenses_are_known(spark):
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"]
    texts = [(FOLDER / f"{x}.txt").read_text() for x in names]
    assert found(spark, texts) == names
    assert found(spark, [texts[0].split("APPENDIX")[0]]) == ["Apache-2.0"]


@pytest.mark.parametrize("name", ["MIT", "ISC", "Zlib", "BSD-2-Clause", "BSD-3-Clause", "0BSD"])
def test_usual_headings_make_no_difference(spark, name):
    body = (FOLDER / f"{name}.txt").read_text()
    body = body[body.index("holders>") + len("holders>") :].strip()
    assert found(spark, [f"{x}{body}" for x in HEADINGS]) == [name] * len(HEADINGS)


def test_any_number_of_copyright_lines(spark):
    body = (FOLDER / "MIT.txt").read_text()
    body = body[body.index("holders>") + len("holders>") :].strip()
    holders = "".join(f"Copyright Contributor {k}\n" for k in range(20_000))
    assert found(spark, [f"MIT License\n\n{holders}\n{body}"]) == ["MIT"]


def test_a_heading_alone_is_no_license(spark):
    assert found(spark, ["MIT License", "Copyright Example Foundation\nAll rights reserved.", "The MIT License (MIT)\n\nSome other text."]) == [None] * 3
