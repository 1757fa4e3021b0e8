"""Wordings by which texts state their license: file headers, whole permissive licenses, and names for short notices."""

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_ADVERTISING = (
    "All {advertising} materials mentioning features or use of this software must display the following acknowledgement: This "
    "product includes software developed by the organization. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to {endorse} or promote products "
    "derived from this software without specific prior written permission. "
)
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF "
    "USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _gnu(name: str, version: str, thing: str = "program") -> str:
    """The notice that the GNU licenses ask for at the head of a file."""
    return (
        f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
        f"as published by the Free Software Foundation, either version {{{version}}} of the License, or (at your option) any later "
        f"version. This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details."
    )


_MIT_CONDITION = (
    ", subject to the following conditions: The above copyright notice and this permission notice shall be {included} in all copies "
    "or substantial portions of the Software"
)
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice {appear} in all copies"

#: Words in braces tell a license from its relatives and may not be missing.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be {included} in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "
        "\"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
        "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice {appear} in all copies. THE SOFTWARE IS PROVIDED \"AS "
        "IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
        "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
        "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "Apache-2.0": [
        "Licensed under the {Apache} License, Version {2.0} (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ],
    "GPL-2.0": [_gnu("General", "2")],
    "GPL-3.0": [_gnu("General", "3")],
    "LGPL-2.0": [_gnu("{Library} General", "2", "library")],
    "LGPL-2.1": [_gnu("{Lesser} General", "2.1", "library")],
    "LGPL-3.0": [_gnu("{Lesser} General", "3")],
    "AGPL-3.0": [_gnu("{Affero} General", "3")],
    "BSD-2-Clause": [_BSD_START + _BSD_END],
    "BSD-3-Clause": [_BSD_START + _BSD_NAMES + _BSD_END],
    "BSD-4-Clause": [_BSD_START + _BSD_ADVERTISING + _BSD_NAMES + _BSD_END],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the {public} {domain}. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ],
}
# Relatives that leave out the condition to keep the notice.
NOTICES["MIT-0"] = [NOTICES["MIT"][0].replace(_MIT_CONDITION, "")]
NOTICES["0BSD"] = [NOTICES["ISC"][0].replace(_ISC_CONDITION, "")]



def _gnu_document(name: str, version: str, year: str, owner: str = "Free Software Foundation, Inc.") -> str:
    """The head of a license document of this family."""
    return (
        f"{name} Version {{{version}}} Copyright (C) {year} {owner} Everyone is {{permitted}} to copy and distribute verbatim copies of this "
        "license document, but changing it is not allowed."
    )


#: How license documents begin, which are the licenses themselves and not notices that refer to them.
DOCUMENTS = {
    "GPL-1.0": [_gnu_document("GNU {General} Public License", "1", "1989")],
    "GPL-2.0": [_gnu_document("GNU {General} Public License", "2", "1991")],
    "GPL-3.0": [_gnu_document("GNU {General} Public License", "3", "2007")],
    "LGPL-2.0": [_gnu_document("GNU {Library} General Public License", "2", "1991")],
    "LGPL-2.1": [_gnu_document("GNU {Lesser} General Public License", "2.1", "1991, 1999")],
    "LGPL-3.0": [_gnu_document("GNU {Lesser} General Public License", "3", "2007")],
    "AGPL-3.0": [_gnu_document("GNU {Affero} General Public License", "3", "2007")],
    "GFDL-1.1": [_gnu_document("GNU Free {Documentation} License", "1.1", "2000")],
    "GFDL-1.2": [_gnu_document("GNU Free {Documentation} License", "1.2", "2000, 2001, 2002")],
    "GFDL-1.3": [_gnu_document("GNU Free {Documentation} License", "1.3", "2000, 2001, 2002, 2007, 2008")],
    "Artistic-1.0": [
        "The \"{Artistic} License\" Preamble The intent of this document is to state the conditions under which a Package may be copied, such "
        "that the Copyright Holder maintains some semblance of artistic control over the development of the package"
    ],
    "Artistic-2.0": [_gnu_document("The {Artistic} License", "2.0", "2000-2006", "The Perl Foundation.").replace("Version ", "")],
    "Apache-2.0": [
        "{Apache} License Version {2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND "
        "DISTRIBUTION 1. {Definitions}."
    ],
    "MPL-1.1": ["{Mozilla} Public License Version {1.1} 1. {Definitions}. 1.0.1. \"Commercial Use\" means distribution or otherwise making the Covered Code available to a third party."],
    "MPL-2.0": [
        "{Mozilla} Public License Version {2.0} 1. {Definitions} 1.1. \"Contributor\" means each individual or legal entity that creates, "
        "contributes to the creation of, or owns Covered Software."
    ],
}

#: Names that follow words such as "licensed under", and whether versions tell them apart.
NAMES = {
    "AGPL": (["gnu affero general public license", "affero general public license", "gnu agpl", "agpl"], True),
    "LGPL": (
        [
            *(f"{gnu}{kind} general public license" for gnu in ("gnu ", "") for kind in ("lesser", "library")),
            "gnu lgpl",
            "lgpl",
        ],
        True,
    ),
    "GPL": (["gnu general public license", "general public license", "gnu gpl", "gpl"], True),
    "Apache": (["apache software license", "apache license", "apache software", "apache"], True),
    "MPL": (["mozilla public license", "mpl"], True),
    "EPL": (["eclipse public license", "epl"], True),
    "EUPL": (["european union public license", "eupl"], True),
    "Artistic": (["artistic license"], True),
    "BSL-1.0": (["boost software license", "bsl 1.0"], False),
    "BSD-2-Clause": (["bsd 2 clause", "2 clause bsd", "two clause bsd", "simplified bsd", "freebsd"], False),
    "BSD-3-Clause": (["bsd 3 clause", "3 clause bsd", "three clause bsd", "new bsd", "modified bsd", "revised bsd"], False),
    "BSD-4-Clause": (["bsd 4 clause", "4 clause bsd", "four clause bsd", "original bsd"], False),
    "0BSD": (["0bsd", "zero clause bsd"], False),
    "BSD": (["bsd", "bsd style"], False),
    "MIT-0": (["mit 0", "mit no attribution"], False),
    "MIT": (["mit", "expat"], False),
    "ISC": (["isc"], False),
    "Zlib": (["zlib"], False),
    "Unlicense": (["unlicense"], False),
    "WTFPL": (["wtfpl"], False),
    "CC0-1.0": (["cc0", "creative commons zero"], False),
}

#: Creative Commons licenses are named by their parts, which may be spelled in these ways.
CC_PARTS = {
    "BY": ["attribution"],
    "NC": ["noncommercial", "non commercial"],
    "ND": ["noderivatives", "no derivatives", "noderivs"],
    "SA": ["sharealike", "share alike"],
}
CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

#: What is done under a license, and the words that may stand between that and the license's name.
GRANTS = "licensed released distributed available published provided shared covered"
FILLING = "under either of the terms and conditions version license licenses a an or following gnu dual your choice"
