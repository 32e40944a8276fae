"""Reference texts for common licenses and notices, keyed by SPDX identifier where available."""

from __future__ import annotations

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names used in one-line notices, in addition to the identifier.
_LICENSE_ALIASES = {
    "0BSD": ["BSD Zero Clause"],
    "Apache-2.0": ["Apache License 2.0", "Apache Software License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal", "Creative Commons Zero"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GFDL-1.3": ["GNU Free Documentation License 1.3"],
    "ISC": [],
    "MIT": ["Expat"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "Unlicense": [],
    "Zlib": [],
}

# The GNU licenses with their titles and versions.
_GNU_LICENSES = {
    "GPL": ("General Public License", ["2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
}

# The Creative Commons licenses with their titles.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# The full texts of short licenses, and the standard file headers of long ones.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_TEMPLATE = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD_TEMPLATE = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{title} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)


def iter_license_variants() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` for every known variant of each license."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    yield from _iter_full_texts()
    yield from _iter_headers()
    for identifier, aliases in _build_aliases().items():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for name in [identifier, *aliases]:
            yield identifier, f"Licensed under {name}"
            yield identifier, f"Licensed under {name} License"


def _iter_full_texts() -> Iterator[tuple[str, str]]:
    texts = {
        "MIT": MIT,
        "ISC": _ISC_TEMPLATE.format(condition=_ISC_CONDITION),
        "0BSD": _ISC_TEMPLATE.format(condition=""),
        "BSD-2-Clause": _BSD_TEMPLATE.format(third_clause=""),
        "BSD-3-Clause": _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
    }
    for identifier, text in texts.items():
        for title in (
            "",
            f"{identifier} License",
            f"The {identifier} License ({identifier})",
        ):
            for rights_notice in ("", "All rights reserved."):
                yield identifier, f"{title}\n{rights_notice}\n{text}"


def _iter_headers() -> Iterator[tuple[str, str]]:
    yield "Apache-2.0", _APACHE_HEADER
    yield "MPL-2.0", _MOZILLA_HEADER
    yield "Unlicense", _UNLICENSE_OPENING
    for family, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            for suffix in ("only", "or-later"):
                yield f"{family}-{version}", f"SPDX-License-Identifier: {family}-{version}-{suffix}"
            for work in ("program", "library"):
                header = _GNU_HEADER.format(work=work, title=title, version=version)
                yield f"{family}-{version}", header


def _build_aliases() -> dict[str, list[str]]:
    aliases = dict(_LICENSE_ALIASES)
    for family, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            short_name = f"{family}v{version.removesuffix('.0')}"
            long_names = [f"GNU {name} {version}" for name in (title, family)]
            aliases[f"{family}-{version}"] = [
                *long_names,
                short_name,
                f"GNU {short_name}",
            ]
    for family, title in _CREATIVE_COMMONS.items():
        for version, edition in _CREATIVE_COMMONS_VERSIONS.items():
            full_name = f"Creative Commons {title} {version}"
            aliases[f"CC-{family}-{version}"] = [full_name, f"{full_name} {edition}"]
    return aliases
