"""Templates for common licenses: full texts, standard file headers and one-line notices."""

from typing import NamedTuple

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class Template(NamedTuple):
    """One text variant of a license, with its SPDX identifier. Notices are also matched within sentences."""

    license: str
    category: str
    text: str
    is_notice: bool = False


# Each license's category, followed by the names used for it in notices.
_LICENSES = {
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "GPL-1.0": ("copyleft", "the GNU General Public License, version 1"),
    "GPL-2.0": (
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
    ),
    "GPL-3.0": (
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ),
    "LGPL-2.0": ("copyleft", "the GNU Library General Public License, version 2"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "CC0-1.0": ("public-domain", "CC0 1.0"),
    "Unlicense": ("public-domain", "the Unlicense"),
    RIGHTS_RESERVED: ("restricted",),
}

# The category and full name of each Creative Commons variant, and the title suffix of each version.
_CC_TERMS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}


def _describe_cc_license(terms: str, version: str) -> tuple[str, str, str]:
    category, name = _CC_TERMS[terms]
    name = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
    long_name = f"a Creative Commons {name} {version} {_CC_VERSIONS[version]} License"
    return category, f"CC {terms} {version}", long_name


_LICENSES |= {
    f"CC-{terms}-{version}": _describe_cc_license(terms, version)
    for terms in _CC_TERMS
    for version in _CC_VERSIONS
}

# The full texts of long licenses are detected by their titles.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "CC0-1.0": "CC0 1.0 Universal",
}

# Phrases that precede the license name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "Distributed under the terms of",
    "Licensed under the terms of",
)

# Verbatim license texts.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""
_APACHE_DISCLAIMER = """Unless required by applicable law or agreed to in writing, software distributed
under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under
the License."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {0} Public License as published by the Free Software Foundation, either version {1} of the License, or
(at your option) any later version."""
_GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
the GNU {0} Public License for more details. You should have received a copy of the GNU {0} Public License
along with this program."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _format_gnu_texts(variant: str, version: str) -> tuple[str, str]:
    return _GNU.format(variant, version), _GNU_DISCLAIMER.format(variant)


# The grant of each license, and the disclaimer that usually follows it.
_LICENSE_TEXTS = {
    "MIT": (_MIT, _MIT_DISCLAIMER),
    "ISC": (_ISC,),
    "BSD-2-Clause": (_BSD, _BSD_DISCLAIMER),
    "BSD-3-Clause": (f"{_BSD} {_BSD_THIRD_CLAUSE}", _BSD_DISCLAIMER),
    "Apache-2.0": (_APACHE, _APACHE_DISCLAIMER),
    "MPL-2.0": (_MPL,),
    "GPL-1.0": _format_gnu_texts("General", "1"),
    "GPL-2.0": _format_gnu_texts("General", "2"),
    "GPL-3.0": _format_gnu_texts("General", "3"),
    "LGPL-2.0": _format_gnu_texts("Library General", "2"),
    "LGPL-2.1": _format_gnu_texts("Lesser General", "2.1"),
    "LGPL-3.0": _format_gnu_texts("Lesser General", "3"),
    "AGPL-3.0": _format_gnu_texts("Affero General", "3"),
    "Unlicense": (_UNLICENSE,),
    RIGHTS_RESERVED: ("All rights reserved.",),
}


def _build_templates(license_id: str, category: str, *names: str) -> list[Template]:
    sections = _LICENSE_TEXTS.get(license_id, ())
    notices = [f"{prefix} {name}" for prefix in _NOTICE_PREFIXES for name in names]
    notices += filter(
        None, [f"SPDX-License-Identifier: {license_id}", _TITLES.get(license_id)]
    )
    texts = [
        f"License: {license_id}",
        *(" ".join(sections[:count]) for count in range(1, len(sections) + 1)),
    ]
    return [
        Template(license_id, category, text, text in notices)
        for text in notices + texts
    ]


STANDARD_TEMPLATES = tuple(
    template
    for license_id, metadata in _LICENSES.items()
    for template in _build_templates(license_id, *metadata)
)
