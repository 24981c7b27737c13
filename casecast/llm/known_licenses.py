"""Built-in licence texts and notices, used when the caller does not supply a catalogue."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from itertools import product

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "License:",
    "SPDX-License-Identifier:",
    *(
        f"{subject}{verb} under{article}"
        for subject in (
            "",
            "This work is ",
            "This file is ",
            "This project is ",
            "Text is ",
        )
        for verb in ("licensed", "released", "distributed", "available")
        for article in ("", " the", " a", " the terms of the")
    ),
)

# Licence names used in notices, keyed by SPDX identifier. The identifier itself also matches.
_LICENSE_NAMES = {
    "MIT": ("MIT",),
    "ISC": ("ISC",),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "Unlicense": ("Unlicense",),
}
_GNU_LICENSES = {
    "GPL": ("General Public License", ("2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
    "GFDL": ("Free Documentation License", ("1.2", "1.3")),
}
_CREATIVE_COMMONS_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# Published text of the short licences, and the standard file headers of the long ones.
_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} {versions}."""
_GNU_VERSIONS = (
    (
        "or-later",
        "as published by the Free Software Foundation, either version {} of the License, or (at"
        " your option) any later version",
    ),
    ("only", "as published by the Free Software Foundation, version {}"),
    ("only", "as published by the Free Software Foundation, version {} of the License"),
    ("only", "version {} as published by the Free Software Foundation"),
)
_GNU_DISCLAIMER = """This {work} is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the GNU {name} for more details."""
_GNU_COPY_NOTICE = (
    "You should have received a copy of the GNU {name} along with this {work}. If not,"
)
_GNU_ADDRESSES = (
    "see <https://www.gnu.org/licenses/>.",
    *(
        f"write to the Free Software Foundation, Inc., {address}, USA."
        for address in (
            "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301",
            "51 Franklin St, Fifth Floor, Boston, MA 02110-1301",
            "59 Temple Place, Suite 330, Boston, MA 02111-1307",
        )
    ),
)

_GFDL_HEADER = """Permission is granted to copy, distribute and/or modify this document under the
terms of the GNU Free Documentation License, Version {}; with no Invariant Sections, no Front-Cover
Texts, and no Back-Cover Texts. A copy of the license is included in the section entitled "GNU Free
Documentation License"."""
_GFDL_OR_LATER_CLAUSE = "or any later version published by the Free Software Foundation"

# Copies are often truncated after these markers, omitting the appendix or link that follows.
_END_OF_TERMS_MARKERS = (
    "END OF TERMS AND CONDITIONS",
    "OTHER DEALINGS IN THE SOFTWARE.",
)

FULL_TEXTS = {
    "MIT": _MIT_TEXT,
    "ISC": _ISC_TEXT,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every built-in full text, header and one-line notice."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, text in FULL_TEXTS.items():
        title = f"{license_id} License"
        for heading in ("", title, f"The {title}", f"The {title} ({license_id})"):
            yield license_id, f"{heading}\n{text}"
    yield from _iter_bundled_texts()
    yield from _iter_gnu_headers()
    for license_id, names in _iter_license_names():
        for name in dict.fromkeys((license_id, *names)):
            for suffix in ("",) if "License" in name else ("", " License"):
                yield from (
                    (license_id, f"{prefix} {name}{suffix}")
                    for prefix in _NOTICE_PREFIXES
                )


def _iter_bundled_texts() -> Iterator[tuple[str, str]]:
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        license_id = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        yield license_id, text
        for terms, marker, _ in map(text.partition, _END_OF_TERMS_MARKERS):
            if marker:
                yield license_id, terms + marker


def _iter_gnu_headers() -> Iterator[tuple[str, str]]:
    """Yield GNU header variants, with an ``-only`` or ``-or-later`` identifier to match each."""
    for short_name, (full_name, versions) in _GNU_LICENSES.items():
        for version in versions:
            base_id = f"{short_name}-{version}"
            short_version = version.removesuffix(".0")
            if short_name == "GFDL":
                yield f"{base_id}-only", _GFDL_HEADER.format(short_version)
                yield f"{base_id}-or-later", _GFDL_HEADER.format(
                    f"{short_version} {_GFDL_OR_LATER_CLAUSE}"
                )
                continue
            for work, (scope, clause) in product(
                ("program", "library", "file"), _GNU_VERSIONS
            ):
                fields = {
                    "work": work,
                    "name": full_name,
                    "versions": clause.format(short_version),
                }
                for footer in (
                    "",
                    *(f"{_GNU_COPY_NOTICE} {address}" for address in _GNU_ADDRESSES),
                ):
                    header = "\n\n".join((_GNU_GRANT, _GNU_DISCLAIMER, footer))
                    yield f"{base_id}-{scope}", header.format(**fields)


def _iter_license_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from _LICENSE_NAMES.items()
    for short_name, (full_name, versions) in _GNU_LICENSES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            names = (
                f"GNU {full_name}, version {short_version}",
                f"GNU {full_name} v{version}",
                f"{short_name}v{short_version}",
            )
            yield f"{short_name}-{version}-only", names
    for variant in _CREATIVE_COMMONS_VARIANTS:
        expanded_terms = "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in variant.split("-")
        )
        for version in _CREATIVE_COMMONS_VERSIONS:
            name = f"Creative Commons {expanded_terms} {version}"
            yield f"CC-{variant}-{version}", (name, f"{name} International")
