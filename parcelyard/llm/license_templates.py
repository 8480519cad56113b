"""Notice and passage templates used to detect common licences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text used to detect a licence.

    Attributes:
        license: The licence identifier, which is the SPDX ID where one exists.
        text: The text to match.
        whole: Whether the text is a full notice rather than a passage.
        role: ``grant`` if the text applies the licence to a work, ``title`` if it only names the
            licence, or ``opening`` / ``closing`` if it marks a boundary of the full licence text.
        exact: Whether every word must match, for templates too short for fuzzy matching.
    """

    license: str
    text: str
    whole: bool = False
    role: str = "grant"
    exact: bool = False


def _gnu_grant(variant: str, version: str) -> str:
    return (
        f"under the terms of the GNU {variant} Public License as published by the Free Software "
        f"Foundation, either version {version} of the License"
    )


def _gnu_notice(variant: str, version: str, work_type: str = "program") -> str:
    return (
        f"This {work_type} is free software: you can redistribute it and/or modify it "
        f"{_gnu_grant(variant, version)}, or (at your option) any later version. This {work_type} is "
        "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
        "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
        f"{variant} Public License for more details. You should have received a copy of the GNU "
        f"{variant} Public License along with this {work_type}. If not, see "
        "<https://www.gnu.org/licenses/>."
    )


# Key sentences that identify a licence even when its notice is shortened or reworded.
_PASSAGES = {
    "AGPL-3.0": [_gnu_grant("Affero General", "3")],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "BSD-3-Clause": [
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-1.0": [
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 1, or (at your option)",
    ],
    "GPL-2.0": [
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
    ],
    "GPL-3.0": [
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "LGPL-2.0": [_gnu_grant("Library General", "2"), _gnu_grant("Lesser General", "2")],
    "LGPL-2.1": [_gnu_grant("Lesser General", "2.1")],
    "LGPL-3.0": [_gnu_grant("Lesser General", "3")],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ],
    "MPL-1.1": ["subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

_BSD_CONDITIONS = (
    f"{_PASSAGES['BSD-2-Clause'][0]}: 1. Redistributions of source code must retain the above "
    "copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
    "binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)
_NO_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
    "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)

# Standard notices without their copyright lines. For short licences, this is the full text.
_NOTICES = {
    "AGPL-3.0": _gnu_notice("Affero General", "3"),
    "Apache-2.0": (
        f'{_PASSAGES["Apache-2.0"][0]} (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        f"http://www.apache.org/licenses/LICENSE-2.0 {_PASSAGES['Apache-2.0'][1]} See the License "
        "for the specific language governing permissions and limitations under the License."
    ),
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder "
        f"{_PASSAGES['BSD-3-Clause'][0]}. {_BSD_DISCLAIMER}"
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related "
        "and neighboring rights to this software to the public domain worldwide. This software is "
        "distributed without any warranty. You should have received a copy of the CC0 Public "
        "Domain Dedication along with this software. If not, see "
        "<http://creativecommons.org/publicdomain/zero/1.0/>."
    ),
    "GPL-2.0": _gnu_notice("General", "2"),
    "GPL-3.0": _gnu_notice("General", "3"),
    "ISC": (
        f"{_PASSAGES['ISC'][0]}, provided that the above copyright notice and this permission "
        'notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS '
        "ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
        "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS "
        "OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS "
        "ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
    "LGPL-2.0": _gnu_notice("Library General", "2", "library"),
    "LGPL-2.1": _gnu_notice("Lesser General", "2.1", "library"),
    "LGPL-3.0": _gnu_notice("Lesser General", "3"),
    "MIT": (
        f"{_PASSAGES['MIT'][1]}, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. "
        + _NO_WARRANTY.format("AUTHORS OR COPYRIGHT HOLDERS")
    ),
    "MPL-2.0": (
        f"This Source Code Form is {_PASSAGES['MPL-2.0'][0]}. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": (
        f"{_PASSAGES['Unlicense'][0]}. Anyone is free to copy, modify, publish, use, compile, "
        "sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means. In jurisdictions that "
        "recognize copyright laws, the author or authors of this software dedicate any and all "
        "copyright interest in the software to the public domain. We make this dedication for the "
        "benefit of the public at large and to the detriment of our heirs and successors. We "
        "intend this dedication to be an overt act of relinquishment in perpetuity of all present "
        f"and future rights to this software under copyright law. {_NO_WARRANTY.format('AUTHORS')} "
        "For more information, please refer to <https://unlicense.org/>"
    ),
}

# Name and version of each GNU licence.
_GNU_TITLES = {
    "AGPL-3.0": ("Affero General Public", "3"),
    "GFDL-1.2": ("Free Documentation", "1.2"),
    "GFDL-1.3": ("Free Documentation", "1.3"),
    "GPL-2.0": ("General Public", "2"),
    "GPL-3.0": ("General Public", "3"),
    "LGPL-2.1": ("Lesser General Public", "2.1"),
    "LGPL-3.0": ("Lesser General Public", "3"),
}

# Opening and closing phrases of each licence's full published text.
_GPL_END = "use the GNU Lesser General Public License instead of this License"
_EARLY_GNU_END = "Ty Coon, President of Vice. That's all there is to it!"
_GFDL_END = (
    "such as the GNU General Public License, to permit their use in free software"
)
_FULL_TEXT_BOUNDARIES = {
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004",
        "language governing permissions and limitations under the License",
    ),
    "Artistic-1.0-Perl": (
        'The "Artistic License" Preamble The intent of this document is to state the conditions',
        "WARRANTIES OF MERCHANTIBILITY AND FITNESS FOR A PARTICULAR PURPOSE. The End",
    ),
    "GFDL-1.2": (
        "GNU Free Documentation License Version 1.2, November 2002",
        _GFDL_END,
    ),
    "GFDL-1.3": (
        "GNU Free Documentation License Version 1.3, 3 November 2008",
        _GFDL_END,
    ),
    "GPL-1.0": ("GNU GENERAL PUBLIC LICENSE Version 1, February 1989", _EARLY_GNU_END),
    "GPL-2.0": ("GNU GENERAL PUBLIC LICENSE Version 2, June 1991", _GPL_END),
    "GPL-3.0": ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", _GPL_END),
    "LGPL-2.0": (
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
        _EARLY_GNU_END,
    ),
    "LGPL-2.1": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        _EARLY_GNU_END,
    ),
    "LGPL-3.0": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "permanent authorization for you to choose that version for the Library",
    ),
    "MPL-1.1": (
        "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions",
        "the text found in the Original Code Source Code for Your Modifications",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0 1. Definitions",
        '"Incompatible With Secondary Licenses", as defined by the Mozilla Public License',
    ),
}

# Creative Commons versions, and the full name for each licence abbreviation.
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _generate_text_templates() -> Iterator[LicenseTemplate]:
    yield from (
        LicenseTemplate(name, text)
        for name, texts in _PASSAGES.items()
        for text in texts
    )
    yield from (
        LicenseTemplate(name, text, whole=True) for name, text in _NOTICES.items()
    )
    for name, (variant, version) in _GNU_TITLES.items():
        title = f"GNU {variant} License, version {version}"
        fsf_title = title.replace(",", " as published by the Free Software Foundation,")
        yield LicenseTemplate(name, title, role="title", exact=True)
        for grant in (
            f"under the {title}",
            f"under the terms of the {title}",
            fsf_title,
        ):
            yield LicenseTemplate(name, grant, exact=True)
    for name, (opening, closing) in _FULL_TEXT_BOUNDARIES.items():
        yield LicenseTemplate(name, opening, role="opening", exact=True)
        yield LicenseTemplate(name, closing, role="closing")
    for (abbrev, full_name), version in product(
        _CREATIVE_COMMONS.items(), _CREATIVE_COMMONS_VERSIONS
    ):
        if version < "4":
            full_name = full_name.replace("NoDerivatives", "NoDerivs")
        for name in (
            f"CC {abbrev}",
            f"Creative Commons {full_name}",
            f"{full_name} License",
        ):
            yield LicenseTemplate(f"CC-{abbrev}-{version}", f"{name} {version}")


def _with_spdx_tags(templates: list[LicenseTemplate]) -> tuple[LicenseTemplate, ...]:
    names = sorted(
        {tmpl.license for tmpl in templates if "LicenseRef" not in tmpl.license}
    )
    tags = (
        LicenseTemplate(name, f"SPDX-License-Identifier: {name}", exact=True)
        for name in names
    )
    return *templates, *tags


TEMPLATES = _with_spdx_tags(list(_generate_text_templates()))
