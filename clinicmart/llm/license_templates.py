"""Text templates for detecting common licenses, written in the ``template_automata`` markup.

The long passages are the licenses' own published grants and standard headers.
"""

from collections.abc import Mapping
from typing import NamedTuple

NAME = "name"
NOTICE = "notice"
GRANT = "grant"
FRAGMENT = "fragment"


class LicenseTemplate(NamedTuple):
    """A text pattern that identifies a license.

    ``kind`` is the type of text matched: the license name, a notice, the full grant, or a fragment. A fragment
    is the opening of a grant without its body, which may have been truncated or modified.
    """

    label: str
    kind: str
    markup: str


_LICENSE = "{license|licence}"
_LICENSED_UNDER = (
    "[this {work|file|software|project|program|library|code|content|article|page} is] "
    "{licensed|licenced|released|distributed|published|provided|[made] available} under [the terms of] [the|a|an]"
)
_CREATIVE_COMMONS = f"[{_LICENSED_UNDER}] creative commons attribution"
_NON_COMMERCIAL = "{noncommercial|non commercial}"
_SHARE_ALIKE = "{sharealike|share alike}"
_NO_DERIVATIVES = "{noderivatives|noderivs|no derivatives|no derivative works}"
_CC_VERSION = (
    f"{{1.0|2.0|2.5|3.0|4.0|{_LICENSE}}} [international|unported|generic] [{_LICENSE}]"
)

# Maps each abbreviated combination of Creative Commons terms to its long form.
_CC_TERMS = {
    "by": "",
    "by-sa": _SHARE_ALIKE,
    "by-nd": _NO_DERIVATIVES,
    "by-nc": _NON_COMMERCIAL,
    "by-nc-sa": f"{_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "by-nc-nd": f"{_NON_COMMERCIAL} {_NO_DERIVATIVES}",
}

# The qualifier between "GNU" and "General Public License" in each GNU license name.
_GNU_FAMILY = {"gpl": "", "lgpl": "{lesser|library}", "agpl": "affero"}

_MIT_OPENING = """
    [Copyright <holder:20>] Permission is hereby granted, free of charge, to any person obtaining a copy of this
    {software|hardware|source code} and associated documentation files
"""

_WORK = "{Software|Materials}"
_MIT_WARRANTY = f"""
    THE {_WORK} {{IS|ARE}} PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {{NONINFRINGEMENT|NON-INFRINGEMENT}}. IN NO EVENT SHALL <holder:12> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
    {_WORK} OR THE USE OR OTHER DEALINGS IN THE {_WORK}.
"""

_MIT_BODY = f"""
    (the {_WORK}), to deal in the {_WORK} without restriction, including without limitation the rights to use,
    copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the {_WORK}, and to permit persons
    to whom the {_WORK} {{is|are}} furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice [(including the next paragraph)] shall be included in all copies or
    substantial portions of the {_WORK}. {_MIT_WARRANTY}
"""

_ISC_OPENING = """
    [Copyright <holder:20>] Permission to use, copy, modify, and [or] distribute this software for any purpose
    with or without fee is hereby granted,
"""

_ISC_BODY = """
    provided that the above copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND <holder:8> {DISCLAIMS|DISCLAIM} ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <holder:8> BE
    LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
    LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
    OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_OPENING = """
    [Copyright <holder:20>] Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:
"""

_BSD_NOTICES = """
    <bullet:1> Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    <bullet:1> Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ADVERTISING = """
    <bullet:1> All advertising materials mentioning features or use of this software must display the following
    {acknowledgement|acknowledgment}: This product includes software developed by <holder:12>.
"""

_BSD_ENDORSEMENT = """
    <bullet:1> {Neither the {name|names} of <holder:20> may|The {name|names} of <holder:12> may not} be used to
    endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """
    THIS SOFTWARE IS PROVIDED [BY <holder:12>] "AS IS" AND ANY {EXPRESS|EXPRESSED} OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
    ARE DISCLAIMED. IN NO EVENT SHALL <holder:12> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
    WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# The clauses each BSD variant adds to the two notice clauses.
_BSD_FAMILY = {
    "bsd-2-clause": "",
    "bsd-3-clause": _BSD_ENDORSEMENT,
    "bsd-4-clause": _BSD_ADVERTISING + _BSD_ENDORSEMENT,
}

_APACHE_OPENING = """
    [Copyright <holder:20>] Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    <work:4> except in compliance with the License.
"""

_APACHE_BODY = """
    You may obtain a copy of the License at [http|https] [www] apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
    See the License for the specific language governing permissions and limitations under the License.
"""

_MPL_OPENING = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_MPL_BODY = """
    If a copy of the MPL was not distributed with this file, You can obtain one at [http|https] mozilla.org/MPL/2.0/
"""

_UNLICENSE_OPENING = (
    "This is free and unencumbered <work:3> released into the public domain."
)
_UNLICENSE_BODY = f"""
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
    form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
    copyright interest in the software to the public domain. We make this dedication for the benefit of the public
    at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
    relinquishment in perpetuity of all present and future rights to this software under copyright law.
    {_MIT_WARRANTY} [For more information, please refer to [http|https] unlicense.org]
"""


def _grant_templates(
    family: str, opening: str, bodies: Mapping[str, str]
) -> list[LicenseTemplate]:
    """Build a full grant template for each label in ``bodies``, plus a fragment template for the shared opening."""
    grants = [
        LicenseTemplate(label, GRANT, f"{opening} {body}")
        for label, body in bodies.items()
    ]
    return [*grants, LicenseTemplate(f"{family}-fragment", FRAGMENT, opening)]


def _gnu_templates(label: str, qualifier: str) -> list[LicenseTemplate]:
    name = f"GNU {qualifier} General Public {_LICENSE}"
    opening = f"""
        [This {{program|library|file}}] is free software: you can redistribute it and/or modify it under the terms
        of the {name} [version <number:2>] as published by the Free Software Foundation
    """
    body = f"""
        [[either] version <number:2> [of the License] [or (at your option) any later version]].
        <work:4> is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
    """
    notice = f"{_LICENSED_UNDER} {{{name}|[GNU] {{{label}|{label}v2|{label}v3}}}} [version {{2|2.1|3}}|v2|v2.1|v3]"
    return [
        *_grant_templates(label, opening, {label: body}),
        LicenseTemplate(label, NOTICE, notice),
    ]


def _creative_commons_templates(terms: str, long_form: str) -> list[LicenseTemplate]:
    markups = (
        f"[{_LICENSED_UNDER}] CC {terms} {_CC_VERSION}",
        f"{_CREATIVE_COMMONS} {long_form} {_CC_VERSION}",
    )
    return [LicenseTemplate(f"cc-{terms}", NOTICE, markup) for markup in markups]


TEMPLATES = (
    LicenseTemplate("mit", NAME, "MIT License"),
    LicenseTemplate("apache", NAME, "Apache License"),
    LicenseTemplate("gpl", NAME, "General Public License"),
    *_grant_templates("mit", _MIT_OPENING, {"mit": _MIT_BODY}),
    *_grant_templates("isc", _ISC_OPENING, {"isc": _ISC_BODY}),
    *_grant_templates(
        "bsd",
        _BSD_OPENING,
        {
            label: _BSD_NOTICES + clauses + _BSD_WARRANTY
            for label, clauses in _BSD_FAMILY.items()
        },
    ),
    *_grant_templates("apache", _APACHE_OPENING, {"apache": _APACHE_BODY}),
    *_grant_templates("mpl", _MPL_OPENING, {"mpl": _MPL_BODY}),
    *_grant_templates("unlicense", _UNLICENSE_OPENING, {"unlicense": _UNLICENSE_BODY}),
    LicenseTemplate("mit", NOTICE, f"{_LICENSED_UNDER} MIT [{_LICENSE}]"),
    LicenseTemplate("isc", NOTICE, f"{_LICENSED_UNDER} ISC {_LICENSE}"),
    LicenseTemplate(
        "bsd", NOTICE, f"{_LICENSED_UNDER} <variety:2> BSD <variety:2> {_LICENSE}"
    ),
    LicenseTemplate(
        "apache",
        NOTICE,
        f"{_LICENSED_UNDER} Apache {{2.0 [{_LICENSE}]|[Software] {_LICENSE} [[Version] 2.0]}}",
    ),
    LicenseTemplate(
        "mpl",
        NOTICE,
        f"{_LICENSED_UNDER} Mozilla Public {_LICENSE} [[Version] {{1.1|2.0}}]",
    ),
    LicenseTemplate(
        "cc0",
        NOTICE,
        f"{_LICENSED_UNDER} [Creative Commons] CC0 [1.0] [Universal] [{_LICENSE}]",
    ),
    LicenseTemplate(
        "all-rights-reserved",
        NOTICE,
        "[{Copyright|©} <holder:12>] All rights reserved.",
    ),
    *(
        template
        for family in _GNU_FAMILY.items()
        for template in _gnu_templates(*family)
    ),
    *(
        template
        for terms in _CC_TERMS.items()
        for template in _creative_commons_templates(*terms)
    ),
    *(
        LicenseTemplate(label, NOTICE, f"SPDX-License-Identifier: {label}")
        for label in (
            "mit",
            "isc",
            "bsd",
            "apache",
            "mpl",
            "unlicense",
            "cc0",
            *_GNU_FAMILY,
        )
    ),
)
