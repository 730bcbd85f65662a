"""Default license texts and notices for the scanner. Licenses are named by their SPDX identifiers."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

# Stop words that can appear in a license name without changing which license it refers to.
NEUTRAL_WORDS = "generic international licence license public the unported v version"


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that grants a license or reserves rights.

    A match must contain the ``key_phrases`` that identify the license, with only ``NEUTRAL_WORDS`` inserted into them.
    """

    license: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The published texts and standard headers of common licenses, without their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""

_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_UNLICENSE_DEDICATION = """In jurisdictions that recognize copyright laws, the author or authors of this software
dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of
the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
For more information, please refer to <https://unlicense.org/>"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

# Each GNU license's abbreviation, name and versions.
_GNU_LICENSES = [
    ("GPL", "GNU General Public License", ["1", "2", "3"]),
    ("LGPL", "GNU Library General Public License", ["2"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
]
# Creative Commons license conditions with their spelling variants, followed by the valid combinations and versions.
_CC_CONDITIONS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
    "SA": ["ShareAlike", "Share Alike"],
}
_CC_COMBINATIONS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
# Names of the remaining licenses as they appear in titles and one-line notices.
_LICENSE_NAMES = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-4-Clause", "BSD 4-Clause License"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
]


def default_templates() -> list[LicenseTemplate]:
    """Return templates for full texts, headers, titles, one-line notices ("... under the MIT License") and SPDX tags."""
    templates = [*_texts(), *_notice_templates(), *_cc_notice_templates()]
    tags = {
        license_id: f"SPDX-License-Identifier: {license_id}"
        for license_id in (t.license for t in templates)
    }
    reserved = LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved")
    return [
        *templates,
        *(LicenseTemplate(license_id, tag, (tag,)) for license_id, tag in tags.items()),
        reserved,
    ]


def _texts() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate("MIT", _MIT)
    three_clauses = f"{_BSD_TWO_CLAUSES}\n3. {_BSD_NO_ENDORSEMENT}"
    four_clauses = (
        f"{_BSD_TWO_CLAUSES}\n3. {_BSD_ADVERTISING}\n4. {_BSD_NO_ENDORSEMENT}"
    )
    # These are often quoted without their disclaimer, so the grant alone is a template too.
    for license_id, grant, disclaimer, key_phrases in [
        ("ISC", _ISC, _ISC_DISCLAIMER, ()),
        ("BSD-2-Clause", _BSD_TWO_CLAUSES, _BSD_DISCLAIMER, ()),
        ("BSD-3-Clause", three_clauses, _BSD_DISCLAIMER, ("endorse",)),
        ("BSD-4-Clause", four_clauses, _BSD_DISCLAIMER, ("advertising",)),
        ("Unlicense", _UNLICENSE, _UNLICENSE_DEDICATION, ()),
    ]:
        yield from (
            LicenseTemplate(license_id, text, key_phrases)
            for text in (f"{grant}\n{disclaimer}", grant)
        )
    yield LicenseTemplate("Apache-2.0", _APACHE, ("Apache",))
    yield LicenseTemplate("MPL-2.0", _MOZILLA, ("Mozilla",))
    for license_id, name, version in _expand_gnu_licenses():
        yield LicenseTemplate(
            license_id, _GNU.format(name=name, version=version), (name, version)
        )


def _expand_gnu_licenses() -> list[tuple[str, str, str]]:
    return [
        (f"{abbrev}-{float(version)}", name, version)
        for abbrev, name, versions in _GNU_LICENSES
        for version in versions
    ]


def _notice_templates() -> Iterator[LicenseTemplate]:
    gnu_names = [
        (license_id, f"{name}, version {version}")
        for license_id, name, version in _expand_gnu_licenses()
    ]
    for license_id, name in [*_LICENSE_NAMES, *gnu_names]:
        title = name if len(name.split()) > 2 else f"The {name}"
        yield from (
            LicenseTemplate(license_id, text, (name,))
            for text in (title, f"under the {name}")
        )
    yield from (
        LicenseTemplate(license_id, license_id, (license_id,))
        for license_id, _ in gnu_names
    )


def _cc_notice_templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate("CC0-1.0", "CC0 1.0", ("CC0",))
    for combination, version in product(_CC_COMBINATIONS, _CC_VERSIONS):
        spellings = product(
            *(_CC_CONDITIONS[condition] for condition in combination.split("-"))
        )
        for name in (
            f"CC {combination}",
            *(f"Creative Commons {'-'.join(words)}" for words in spellings),
        ):
            yield LicenseTemplate(
                f"CC-{combination}-{version}",
                f"{name} {version}",
                (f"{name} {version}",),
            )
