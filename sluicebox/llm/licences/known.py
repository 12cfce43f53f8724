"""Built-in catalogue of short licence texts and standard notices, keyed by SPDX identifier.

The texts are those published by each licence's steward. Long licences are matched only by their notices;
to recognise their full texts too, pass a custom catalogue to the scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so"""
_MIT_CONDITION = """subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""
_APACHE_URL = "http://www.apache.org/licenses/LICENSE-2.0"
_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# (SPDX identifier, paragraphs) for each licence text.
_LICENCE_TEXTS = [
    ("MIT", [_MIT_GRANT, _MIT_CONDITION, _MIT_DISCLAIMER]),
    ("MIT-0", [_MIT_GRANT, _MIT_DISCLAIMER]),
    ("ISC", [_ISC_GRANT, _ISC_CONDITION, _ISC_DISCLAIMER]),
    ("0BSD", [_ISC_GRANT, _ISC_DISCLAIMER]),
    ("BSD-2-Clause", [_BSD_CONDITIONS, _BSD_DISCLAIMER]),
    ("BSD-3-Clause", [_BSD_CONDITIONS, _BSD_ENDORSEMENT, _BSD_DISCLAIMER]),
    ("Apache-2.0", [_APACHE_NOTICE]),
    ("Apache-2.0", [_APACHE_NOTICE, _APACHE_URL]),
    ("MPL-2.0", [_MOZILLA_NOTICE]),
]

# Common licence names, used in titles and one-line notices.
_LICENCE_NAMES = {
    "MIT": "MIT License",
    "MIT-0": "MIT No Attribution",
    "ISC": "ISC License",
    "0BSD": "BSD Zero Clause License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "Apache-2.0": "Apache License, Version 2.0",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "Unlicense": "Unlicense",
    "CC0-1.0": "CC0 1.0 Universal",
}
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
# One-line notices are built from a subject, a verb and a licence name.
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
]
_NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]


def iter_known_licences() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) pairs for all built-in licence texts and notices."""
    yield RIGHTS_RESERVED, "All rights reserved."
    for spdx_id, paragraphs in _LICENCE_TEXTS:
        titles = [
            "",
            _LICENCE_NAMES[spdx_id],
            f"The {_LICENCE_NAMES[spdx_id]}",
            f"The {_LICENCE_NAMES[spdx_id]} ({spdx_id})",
        ]
        for title, rights_notice in product(titles, ["", "All rights reserved."]):
            yield spdx_id, "\n".join([title, rights_notice, *paragraphs])
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version, work in product(versions, ["program", "library"]):
            notice = _GNU_NOTICE.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            yield f"{family}-{version}-or-later", notice
    for spdx_id, name in _iter_licence_names():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for parts in product(
            _NOTICE_SUBJECTS,
            _NOTICE_VERBS,
            [name, f"the {name}", f"a {name}", spdx_id, f"the {spdx_id} license"],
        ):
            yield spdx_id, " ".join(parts)


def _iter_licence_names() -> Iterator[tuple[str, str]]:
    yield from _LICENCE_NAMES.items()
    yield "Apache-2.0", "Apache License 2.0"
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            yield f"{family}-{version}", f"{name}, version {version}"
            for suffix in ("", "-only", "-or-later"):
                yield f"{family}-{version}{suffix}", f"{name}, version {version.removesuffix('.0')}{suffix}"
    for variant in _CREATIVE_COMMONS_VARIANTS:
        variant_name = "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in variant.split("-")
        )
        yield f"CC-{variant}-4.0", f"Creative Commons {variant_name} 4.0 International License"
