"""Text templates for common licences and their notices, by SPDX identifier.

Long licences are stored verbatim, as published by their stewards, in the `license_texts` folder.
"""

from __future__ import annotations

import re
from importlib import resources
from pathlib import Path
from typing import NamedTuple

# Not a grant, and common in open-source headers, so it applies only if nothing else matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Licence terms are present but match no known licence.
UNRECOGNISED = "NOASSERTION"

# Template kinds: full text, title (when the text is not bundled), licence notice and SPDX tag.
WHOLE = "whole"
TITLE = "title"
NOTICE = "notice"
TAG = "tag"


class LicenseTemplate(NamedTuple):
    """Licence text to match, with `required` phrases that distinguish similar licences."""

    license: str
    text: str
    kind: str = NOTICE
    required: tuple[str, ...] = ()


def read_templates(folder: Path) -> list[LicenseTemplate]:
    """Load full-text licence templates from a folder of `<identifier>.txt` files.

    Each file's first paragraph, up to any URL, is its title and becomes a required phrase.
    Appendices are dropped, since many copies omit them.
    """
    templates = []
    for file in sorted(folder.iterdir(), key=lambda file: file.name):
        if file.name.endswith(".txt"):
            license_text = (
                file.read_text(encoding="utf-8").partition(_END_OF_TERMS)[0].strip()
            )
            title = re.split(r"\n\n|https?:", license_text)[0]
            templates.append(
                LicenseTemplate(
                    file.name.removesuffix(".txt"), license_text, WHOLE, (title,)
                )
            )
    return templates


def _exact_match_template(
    license_id: str, text: str, kind: str = NOTICE
) -> LicenseTemplate:
    return LicenseTemplate(license_id, text, kind, (text,))


_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so{condition}. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
_MIT_CONDITION = """, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution. {clauses} THIS SOFTWARE
IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_ADVERTISING = """
All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder.
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software. Permission is granted
to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions: 1. The origin of this software
must not be misrepresented; you must not claim that you wrote the original software. If you use this
software in a product, an acknowledgment in the product documentation would be appreciated but is
not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any
source distribution.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
"""
_GNU_FREE_SOFTWARE_CLAUSE = (
    "is free software: you can redistribute it and/or modify it under the terms of the"
)
_PUBLISHED_BY_FSF = "as published by the Free Software Foundation"
_SPDX_PREFIX = "SPDX-License-Identifier:"

# SPDX identifier, name and version.
_GNU_LICENSES = [
    ("GPL-1.0", "GNU General Public License", "version 1"),
    ("GPL-2.0", "GNU General Public License", "version 2"),
    ("GPL-3.0", "GNU General Public License", "version 3"),
    ("LGPL-2.0", "GNU Library General Public License", "version 2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "version 3"),
    ("AGPL-3.0", "GNU Affero General Public License", "version 3"),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "BSL-1.0": "Boost Software License - Version 1.0",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "PSF-2.0": "Python Software Foundation License Version 2",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{
        f"CC-{code}-4.0": f"{name} 4.0 International"
        for code, name in _CREATIVE_COMMONS.items()
    },
}
# SPDX identifier, notice prefix and licence name.
_REFERENCES = [
    ("MIT", "Released under the", "MIT License"),
    ("MIT", "Licensed under the", "MIT License"),
    ("Apache-2.0", "Licensed under the", "Apache License, Version 2.0"),
    ("MPL-2.0", "", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "is subject to the terms of the", "Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "", "CC0 1.0 Universal"),
    *(
        (license_id, "licensed under the", f"{title}, {version}")
        for license_id, title, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{code}-4.0", "Licensed under", f"CC {code} 4.0")
        for code in _CREATIVE_COMMONS
    ),
]
_NAMED_TEMPLATES = [
    LicenseTemplate("MIT", _MIT.format(condition=_MIT_CONDITION), WHOLE),
    LicenseTemplate(
        "MIT-0", _MIT.format(condition=""), WHOLE, ("to do so. THE SOFTWARE",)
    ),
    LicenseTemplate("ISC", _ISC.format(condition=_ISC_CONDITION), WHOLE),
    LicenseTemplate(
        "0BSD", _ISC.format(condition=""), WHOLE, ("granted. THE SOFTWARE",)
    ),
    LicenseTemplate(
        "BSD-2-Clause", _BSD.format(clauses=""), WHOLE, ("distribution. THIS",)
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        _BSD.format(clauses=_NO_ENDORSEMENT),
        WHOLE,
        ("endorse or promote",),
    ),
    LicenseTemplate(
        "BSD-4-Clause",
        _BSD.format(clauses=_ADVERTISING + _NO_ENDORSEMENT),
        WHOLE,
        ("advertising",),
    ),
    LicenseTemplate("Zlib", _ZLIB, WHOLE),
    *read_templates(resources.files(__package__) / "license_texts"),
    *(
        _exact_match_template(license_id, title, TITLE)
        for license_id, title in _TITLES.items()
    ),
    *(
        LicenseTemplate(license_id, f"{prefix} {title}", NOTICE, (title,))
        for license_id, prefix, title in _REFERENCES
    ),
    LicenseTemplate(
        "Apache-2.0", _APACHE_NOTICE, NOTICE, ("Apache License, Version 2.0",)
    ),
    *(
        LicenseTemplate(
            license_id,
            f"{_GNU_FREE_SOFTWARE_CLAUSE} {title} {suffix}",
            NOTICE,
            (title, version),
        )
        for license_id, title, version in _GNU_LICENSES
        for suffix in (
            f"{_PUBLISHED_BY_FSF}, either {version} of the License",
            f"{version} {_PUBLISHED_BY_FSF}",
        )
    ),
]

TEMPLATES: tuple[LicenseTemplate, ...] = (
    *_NAMED_TEMPLATES,
    *(
        _exact_match_template(license_id, f"{_SPDX_PREFIX} {license_id}", TAG)
        for license_id in sorted({template.license for template in _NAMED_TEMPLATES})
    ),
    _exact_match_template(UNRECOGNISED, _SPDX_PREFIX),
    LicenseTemplate(UNRECOGNISED, _GNU_FREE_SOFTWARE_CLAUSE),
    _exact_match_template(ALL_RIGHTS_RESERVED, "All rights reserved."),
)
