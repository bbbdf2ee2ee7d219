"""Built-in license texts and digests for the default catalogue, keyed by SPDX ID.

Includes the full text of short permissive licenses, the digests and standard file headers of long
licenses, and one-sentence license notices.
"""

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# SHA-256 digests of the canonical text of each long license, as reported by ``scan_licenses``.
# Licenses that end with usage instructions have three entries, since projects ship all three
# variants: the full text, truncated after "END OF TERMS AND CONDITIONS", and truncated before it.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "04e64e0427d80fdde16fa8415931bf2c09bc943f13ec322a09df188bf23a3543"),
    ("Apache-2.0", "119e2da0e9ec849d113a40405b338c1bbbd2ef9194c22bf2740fa4e195411c40"),
    ("Apache-2.0", "824065d72ca31b7c727341396be4cf76f464b15d9bef680a3638007ce92a009f"),
    (
        "Artistic-1.0-Perl",
        "6dff4e5fd707e6e37233f2e03f72b26fd071a44478d1cd7ad68be86f4d453c09",
    ),
    ("CC0-1.0", "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e"),
    (
        "GFDL-1.2-only",
        "94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60",
    ),
    (
        "GFDL-1.3-only",
        "a45c6224f1e265fea687ecb695d2d2c336427984076c1decefd0e5bdbd334a1e",
    ),
    (
        "GPL-1.0-only",
        "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224",
    ),
    (
        "GPL-1.0-only",
        "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc",
    ),
    (
        "GPL-1.0-only",
        "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70",
    ),
    (
        "GPL-2.0-only",
        "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821",
    ),
    (
        "GPL-2.0-only",
        "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34",
    ),
    (
        "GPL-2.0-only",
        "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808",
    ),
    (
        "GPL-3.0-only",
        "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a",
    ),
    (
        "GPL-3.0-only",
        "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636",
    ),
    (
        "GPL-3.0-only",
        "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191",
    ),
    (
        "LGPL-2.0-only",
        "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908",
    ),
    (
        "LGPL-2.0-only",
        "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260",
    ),
    (
        "LGPL-2.0-only",
        "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2",
    ),
    (
        "LGPL-2.1-only",
        "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
    ),
    (
        "LGPL-2.1-only",
        "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4",
    ),
    (
        "LGPL-2.1-only",
        "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df",
    ),
    (
        "LGPL-3.0-only",
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ),
    ("MPL-1.1", "cbbde7eeab9b4d180dc00b34252f800e97fb1cddbab38ed8c0c73b956dc2cbf6"),
    ("MPL-2.0", "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a"),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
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

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """provided that the above copyright notice and this permission notice appear in
all copies."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:"""
_BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
)
_BSD_SOLE_AUTHOR_CLAUSE = """The name of the author may not be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_TERMS = """http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

# Notices follow the template "<subject> <verb> under <article> <license name>".
_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
    "Text is",
)
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "the", "a", "the terms of the")
_VERSIONED = (
    ("Apache", "Apache License", ("2.0",)),
    ("MPL", "Mozilla Public License", ("2.0",)),
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivs",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = (("3.0", "Unported"), ("4.0", "International"))


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield an ``(SPDX ID, text)`` pair for each built-in license text, header and notice."""
    for license_id, text in _iter_full_texts():
        name = f"{license_id} License"
        for title in ("", name, f"The {name}", f"The {name} ({license_id})"):
            yield license_id, f"{title}\n{text}"
    yield "Apache-2.0", _APACHE_HEADER
    yield "Apache-2.0", f"{_APACHE_HEADER}\n{_APACHE_TERMS}"
    yield "MPL-2.0", _MPL_HEADER
    for version in (2, 3):
        yield f"GPL-{version}.0-or-later", _GPL_HEADER.format(version=version)
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, name in _iter_license_names():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for subject, verb, article in product(_SUBJECTS, _VERBS, _ARTICLES):
            yield license_id, f"{subject} {verb} under {article} {name}."


def _iter_full_texts() -> Iterator[tuple[str, str]]:
    yield "MIT", _MIT
    yield "ISC", f"{_ISC_GRANT}, {_ISC_CONDITION}\n{_ISC_DISCLAIMER}"
    yield "0BSD", f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}"
    bsd_variants = (
        _BSD_CLAUSES[:2],
        _BSD_CLAUSES,
        (*_BSD_CLAUSES[:2], _BSD_SOLE_AUTHOR_CLAUSE),
    )
    for variant, bullet in product(bsd_variants, ("{}.", "*")):
        clauses = [
            f"{bullet.format(number)} {text}" for number, text in enumerate(variant, 1)
        ]
        yield f"BSD-{len(variant)}-Clause", "\n".join(
            [_BSD_GRANT, *clauses, _BSD_DISCLAIMER]
        )


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for license_id in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0"):
        yield license_id, license_id
        yield license_id, f"{license_id} License"
    for abbrev, full_name, versions in _VERSIONED:
        for version in versions:
            license_id = (
                f"{abbrev}-{version}-only" if "GPL" in abbrev else f"{abbrev}-{version}"
            )
            yield license_id, f"{abbrev} {version}"
            yield license_id, f"{abbrev} {version} License"
            for prefix, number in product(
                ("version ", "v"), (version, version.removesuffix(".0"))
            ):
                yield license_id, f"{full_name}, {prefix}{number}"
    for terms, (version, scope) in product(_CC_LICENSES, _CC_VERSIONS):
        license_id = f"CC-{terms}-{version}"
        expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        yield license_id, license_id
        yield license_id, f"{license_id} License"
        yield license_id, f"Creative Commons {expanded_terms} {version} {scope} License"
