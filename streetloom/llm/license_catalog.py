"""A catalog of common licenses by SPDX identifier: full texts, standard headers and one-line notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from streetloom.llm.licenses import build_catalog

# Digests of the long licenses, precomputed with ``build_catalog`` from Debian's /usr/share/common-licenses.
# A second digest covers the text up to "END OF TERMS AND CONDITIONS", since many copies omit the appendix.
_LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "8fac7386bfc3a022f700a2bf1ca44de2210579eb80774856831308f36c7ebd05"),
    ("Apache-2.0", "2ef06fde9b59bcfa37a90841399d475506eaf41da52dc253e9ca6642cf5ecbc3"),
    (
        "Artistic-1.0-Perl",
        "dc1fa3016f6628b62ce05f1820d535db892c57f15c0f0f4a4ad54033a7e8a391",
    ),
    ("CC0-1.0", "9218782655ac79f0058400fbe67eaa3177245ea3ec5d23b8df37a9ccdb1e6970"),
    ("GFDL-1.2", "750c4408d65469ecee6614dfb47daa4c50df1d631d9d5c848a147aecf46ab283"),
    ("GFDL-1.3", "c92eb63a54ca8963cb00783b78fa119ac611e33c40133692b054f7bdb4ffee52"),
    ("GPL-1.0", "a748d83aecf643276d4e60aeae8902ea15c2bcca5d3aa3715af3bf280b8f20e9"),
    ("GPL-1.0", "84bdd29a175820f7ed11eef1f482debd3d755c8bc4c0d24d076f71202d9f55c6"),
    ("GPL-2.0", "98ba9abbea9ca9b7c20a5dcbc4778f4e4e15c69b0938d56344fd760fccd9e79d"),
    ("GPL-2.0", "93ce6019deafa9cdc65541d18269aa9bb0f056167ab94661d1615a44175f349a"),
    ("GPL-3.0", "a5cdf980e34f70eb74caf457459d35adf5ea75252a552d89f92236257a8b922f"),
    ("GPL-3.0", "c1d067b53d69eaa30ccf9deeedb3c125ab553b89e75fef038c50f8c8161f25f5"),
    ("LGPL-2.0", "8e52fd635d8af047eda69575c171fb92d831deef8b164886fc4002131d72b466"),
    ("LGPL-2.0", "6ec5456c4f62bb82f4c7d93d7db0c35c9d91b2c9918e50b60b5295bd049ad841"),
    ("LGPL-2.1", "bfc1d4ef4afa2d8284bd230452de71a91be5712772b3f905f855927f8575e4ef"),
    ("LGPL-2.1", "f1e07a52972a98ff8fa8948bb90aff69b0c673f244111c60bce2607d72576c91"),
    ("LGPL-3.0", "4e82ee30a3c1ee514f6ba8c8623c30128dfec70d25057cf3dfdfc6fe295a777f"),
    ("MPL-1.1", "ed2d653e6b5c4fa1e88c11ae929e4cd3cd43494f993e374ed6d5748fbf3db715"),
    ("MPL-2.0", "43403ec49aef1916b0d3c3d6c0c66730fedee91bae89fd70013f079f63d7dcff"),
)

# Official texts of the short permissive licenses, and the standard headers of the longer ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

{0} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{endorsement}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_ENDORSEMENT = """{2} Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# License families as (SPDX identifier prefix, full name, versions).
_GNU = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_VERSIONED = (
    *_GNU,
    ("Apache", "Apache License", ("2.0",)),
    ("MPL", "Mozilla Public License", ("2.0",)),
)
_UNVERSIONED = ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause")
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# A one-line notice is one phrase from each tuple, followed by a license name.
_NOTICE_PARTS = (
    ("", "This work is", "This project is", "This software is", "This file is"),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "a", "the", "the terms of the"),
)


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in license catalog as ``(license, digest)`` rows."""
    texts, digests = (
        spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), names=["license", column])
        )
        for rows, column in (
            ((*_full_texts(), *_notices()), "text"),
            (_LONG_TEXT_DIGESTS, "digest"),
        )
    )
    return build_catalog(texts).union(digests)


def _full_texts() -> Iterator[tuple[str, str]]:
    bodies = [
        ("MIT", MIT),
        ("ISC", _ISC.format(condition=_ISC_CONDITION)),
        ("0BSD", _ISC.format(condition="")),
    ]
    for bullets in ("123", "***"):
        bodies.append(("BSD-2-Clause", _BSD.format(*bullets, endorsement="")))
        bodies.append(
            (
                "BSD-3-Clause",
                _BSD.format(*bullets, endorsement=_BSD_ENDORSEMENT.format(*bullets)),
            )
        )
    for name, body in bodies:
        for title in (
            "",
            f"{name} License",
            f"The {name} License",
            f"The {name} License ({name})",
        ):
            yield name, f"{title}\n\n{body}"
    yield "Apache-2.0", APACHE_HEADER
    yield "Apache-2.0", APACHE_HEADER.split("\n\n")[0]
    yield "MPL-2.0", _MOZILLA_HEADER
    for (prefix, name, versions), work_type in product(_GNU, ("program", "library")):
        for version in versions:
            yield f"{prefix}-{version}", _GNU_HEADER.format(
                work=work_type, name=name, version=version.removesuffix(".0")
            )


def _notices() -> Iterator[tuple[str, str]]:
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for spdx_id, names in _names():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for phrases in product(*_NOTICE_PARTS, (spdx_id, *names)):
            yield spdx_id, " ".join(phrases)


def _names() -> Iterator[tuple[str, list[str]]]:
    for name in _UNVERSIONED:
        yield name, [f"{name} License"]
    for prefix, name, versions in _VERSIONED:
        for version in versions:
            short_version = version.removesuffix(".0")
            full_names = [
                f"{name} {suffix}"
                for suffix in (
                    version,
                    f"version {version}",
                    f"version {short_version}",
                )
            ]
            yield f"{prefix}-{version}", [*full_names, f"{prefix}v{short_version}"]
    for terms, (version, jurisdiction) in product(
        _CREATIVE_COMMONS, (("3.0", "Unported"), ("4.0", "International"))
    ):
        name = "-".join(_CREATIVE_TERMS[term] for term in terms.split("-"))
        yield f"CC-{terms}-{version}", [
            f"Creative Commons {name} {version} {jurisdiction} License"
        ]
    yield "CC0-1.0", ["CC0", "CC0 1.0 Universal"]
