import re
import textwrap
from pathlib import Path

import pytest

from tests.llm.support import collect_by_id, documents, generate_text
from tillhouse.llm import licenses
from tillhouse.llm.license_texts import MIT, ALL_RIGHTS_RESERVED, LICENSE_TEXTS

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
BSD = dict(LICENSE_TEXTS)["BSD-3-Clause"]
REWRAPPED_MIT = textwrap.indent(
    textwrap.fill(MIT.upper().replace("SUBLICENSE", "sub-licence"), 31), " * "
)
# The copyright holders are fictional.
CASES = {
    "title and copyright": (
        f"MIT License\r\n\r\nCopyright (c) 2031 Nobody\r\n\r\n{MIT}",
        ["MIT"],
        True,
    ),
    "comment, case and spelling": (f"/* © Nobody\n{REWRAPPED_MIT}\n */", ["MIT"], True),
    "wrapped before the word copyright": (
        MIT.replace(" copyright notice", "\ncopyright\nnotice"),
        ["MIT"],
        True,
    ),
    "other bullets": (
        "Copyright Nobody Ltd\nAll rights reserved.\n"
        + BSD.replace("1. ", "* ").replace("2. ", "(b) "),
        ["BSD-3-Clause"],
        True,
    ),
    "owner for holder": (
        BSD.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"),
        ["BSD-3-Clause"],
        True,
    ),
    "a named holder": (
        re.sub(r"(?i)the\s+copyright\s+holders?", "Nobody & Sons,\nLtd.", BSD),
        ["BSD-3-Clause"],
        True,
    ),
    "a named author": (
        re.sub(r"THE\s+AUTHORS\s+OR\s+COPYRIGHT\s+HOLDERS", "NOBODY", MIT),
        ["MIT"],
        True,
    ),
    "terms in the holder's place": (
        MIT.replace("AUTHORS", generate_text(1, 20)),
        [],
        False,
    ),
    "changed terms": (MIT.replace("free of charge", "for a fee"), [], False),
    "notice after a long text": (
        f"{generate_text(1, 50_000)}\nReleased under the MIT Licence.",
        ["MIT"],
        False,
    ),
    "wrapped notice": (
        "# Licensed under the Apache\n# License, Version 2.0.\n#\ncode",
        ["Apache-2.0"],
        False,
    ),
    "two notices": (
        "All rights reserved.\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        False,
    ),
    "only a notice": (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        True,
    ),
    "tag": (
        "// SPDX-License-Identifier: LGPL-2.1-or-later\ncode",
        ["LGPL-2.1-or-later"],
        False,
    ),
    "mention": ("It was never released under the MIT License.", [], False),
    "empty": ("", [], False),
    "null": (None, [], False),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(None, text, name) for name, (text, _, _) in CASES.items()]
    result = licenses.scan_licenses(documents(spark, rows * 2)).collect()
    assert len(result) == 2 * len(rows)
    return {row.source: row for row in result}


@pytest.mark.parametrize("name", CASES)
def test_detects_expected_licenses(found, name):
    assert (
        found[name].text,
        found[name].licenses,
        found[name].is_license_text,
    ) == CASES[name]


def test_equivalent_texts_share_a_digest(found):
    assert (
        found["comment, case and spelling"].canonical_digest
        != found["changed terms"].canonical_digest
    )
    assert found["empty"].canonical_digest == found["null"].canonical_digest


def test_matches_folder_catalog_too_large_to_broadcast(
    spark_in_pieces, tmp_path, monkeypatch
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 0)
    for name, text in {
        "Own-1.0": "Use it & be kind.",
        "Own-1.1": "use it, and be kind",
        "Blank": "\n",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalog_df = licenses.read_license_folder(spark_in_pieces, str(tmp_path))
    result = collect_by_id(
        licenses.scan_licenses(
            documents(spark_in_pieces, [(1, "USE IT\nAND BE KIND"), (2, "")]),
            catalog_df,
        )
    )
    assert (result[1].licenses, result[2].licenses) == (["Own-1.0", "Own-1.1"], [])


def test_scan_digests_can_be_reused_as_catalog(spark):
    scanned_df = licenses.scan_licenses(documents(spark, [(1, "Use it & be kind.")]))
    catalog_df = scanned_df.selectExpr(
        "'Own-1.0' AS license_id", "canonical_digest AS digest"
    )
    assert licenses.scan_licenses(
        documents(spark, [(2, "USE IT AND BE KIND")]), catalog_df
    ).first().licenses == ["Own-1.0"]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system ships no licence texts"
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    expected_licenses = {
        "Apache-2.0": ["Apache-2.0"],
        "BSD": ["BSD-3-Clause"],
        "CC0-1.0": ["CC0-1.0"],
        "GPL-3": ["GPL-3.0-only", "GPL-3.0-or-later"],
        "LGPL-3": ["LGPL-3.0-only", "LGPL-3.0-or-later"],
        "MPL-2.0": ["MPL-2.0"],
    }
    rows = []
    for name in expected_licenses:
        terms, end_marker, appendix = (
            (SYSTEM_LICENSES / name)
            .read_text()
            .partition("END OF TERMS AND CONDITIONS")
        )
        rows += [
            (1, text, name)
            for text in (
                terms,
                terms + end_marker,
                (terms + end_marker + appendix).upper(),
            )
        ]
        rows.append(
            (2, f"{terms}{end_marker}{appendix}\nNot for commercial use.", name)
        )
    for row in licenses.scan_licenses(documents(spark, rows)).collect():
        assert row.is_license_text == (row.doc_id == 1)
        assert row.licenses == expected_licenses[row.source] or not row.is_license_text
