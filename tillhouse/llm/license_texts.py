"""Texts of common licences and their notices, keyed by SPDX identifier.

For long licences, only the notices are included; use ``licenses.read_license_folder`` to load full texts.
"""

from __future__ import annotations

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Published texts of short licences and standard file headers.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_OPENING = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_APACHE_CLOSING = """http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

LICENSE_TEXTS = (
    ("MIT", MIT),
    ("ISC", f"{_ISC_GRANT}{_ISC_CONDITION}.\n{_ISC_DISCLAIMER}"),
    ("0BSD", f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}"),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS}\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS}\n{_BSD_NO_ENDORSEMENT}\n{_BSD_DISCLAIMER}"),
    ("Apache-2.0", _APACHE_OPENING),
    ("Apache-2.0", f"{_APACHE_OPENING}\n{_APACHE_CLOSING}"),
    ("MPL-2.0", _MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Alternative names used in titles and notices, in addition to the SPDX identifiers.
LICENSE_ALIASES = {
    "MIT": [],
    "ISC": [],
    "0BSD": ["BSD Zero Clause"],
    "BSD-2-Clause": ["2-clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-clause BSD", "New BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}
GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CREATIVE_COMMONS_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _iter_license_aliases() -> Iterator[tuple[str, list[str]]]:
    yield from LICENSE_ALIASES.items()
    for family, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            names = [
                f"{name}, version {short_version}",
                f"{name} v{version}",
                f"{family}v{short_version}",
                f"{family}-{version}",
            ]
            yield f"{family}-{version}-only", names
            yield f"{family}-{version}-or-later", [f"{name} or later" for name in names]
    for kind in CREATIVE_COMMONS_KINDS:
        full_name = "Creative Commons " + "-".join(
            CREATIVE_COMMONS_TERMS[term] for term in kind.split("-")
        )
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            yield f"CC-{kind}-{version}", [
                f"{full_name} {version}",
                f"{full_name} {version} {scope}",
            ]


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield all built-in ``(license_id, text)`` pairs."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, text in LICENSE_TEXTS:
        names = [license_id, *LICENSE_ALIASES[license_id]]
        for title in [
            "",
            f"The {license_id} License ({license_id})",
            *(f"{name} License" for name in names),
        ]:
            yield license_id, f"{title}\n{text}"
            yield license_id, f"{title}\nAll rights reserved.\n{text}"
    for family, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            for work in ("program", "library"):
                header = _GNU_HEADER.format(
                    work=work, name=name, version=version.removesuffix(".0")
                )
                yield f"{family}-{version}-or-later", header
    for license_id, names in _iter_license_aliases():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in [license_id, *names]:
            yield license_id, f"Licensed under {name}."
            yield license_id, f"Licensed under the {name} License."
