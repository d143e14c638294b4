"""The built-in catalog of standard public license texts, keyed by SPDX identifier."""

from importlib import resources

# Maps equivalent spellings in license texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# License aliases used in one-line notices ("Licensed under ...").
_PLAIN_NAMES = {
    "0BSD": ("Zero-Clause BSD",),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": (),
    "MIT": ("Expat",),
    "Unlicense": (),
    "Zlib": (),
}

# The full name and versions of each license family.
_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "Apache": ("Apache License", ("1.1", "2.0")),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
    "CC-BY": ("Creative Commons Attribution", ("3.0", "4.0")),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("3.0", "4.0"),
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ("3.0", "4.0")),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
}

# Standard texts for short licenses and standard headers for long ones.
_MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_TEMPLATE = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD_TEMPLATE = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

LICENSE_TEXTS = {
    "0BSD": _ISC_TEMPLATE.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_TEMPLATE.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0-or-later": _GPL_HEADER.format(version=2),
    "GPL-3.0-or-later": _GPL_HEADER.format(version=3),
    "ISC": _ISC_TEMPLATE.format(condition=_ISC_CONDITION),
    "MIT": _MIT_TEXT,
    "MPL-2.0": _MPL_HEADER,
}

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The text after this marker explains how to apply the license and is often omitted from copies.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def read_full_license_texts() -> dict[str, str]:
    """Read the full texts of the long licenses from the bundled ``license_texts`` directory."""
    files = (resources.files("crewledger.llm") / "license_texts").iterdir()
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in sorted(files, key=lambda file: file.name)
    }


def list_license_variants() -> list[tuple[str, str]]:
    """Return (license ID, text) pairs for titled and untitled texts and one-line notices."""
    variants = [(RIGHTS_RESERVED, "All rights reserved.")]
    for name, text in LICENSE_TEXTS.items():
        titles = (
            "",
            f"{name} License",
            f"The {name} License",
            f"The {name} License ({name})",
        )
        variants += [(name, f"{title}\n{text}") for title in titles]
    for name, text in read_full_license_texts().items():
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        variants += [
            (name, variant)
            for variant in dict.fromkeys([text, terms + end_marker, terms])
        ]

    aliases_by_license = {
        name: (name, *aliases) for name, aliases in _PLAIN_NAMES.items()
    }
    for family, (title, versions) in _FAMILIES.items():
        for version in versions:
            aliases_by_license[f"{family}-{version}"] = tuple(
                f"{base_name} {version_prefix}{version_number}"
                for base_name in (family, title)
                for version_prefix in ("", "v", "version ")
                for version_number in sorted({version, version.removesuffix(".0")})
            )
    for name, aliases in aliases_by_license.items():
        variants.append((name, f"SPDX-License-Identifier: {name}"))
        variants += [(name, f"Licensed under {alias}") for alias in aliases]
    return variants
