"""Default catalog of license texts for the license scan, keyed by SPDX identifier.

Includes the full texts of common short licenses, the standard headers of long ones, and
one-sentence notices. For wider coverage, pass the scan a custom catalog such as the full SPDX list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Each license's category and the aliases used in titles and notices.
_NAMES = {
    "0BSD": ("permissive", ["BSD Zero Clause License", "Zero-Clause BSD License"]),
    "AGPL-3.0": (
        "copyleft",
        ["GNU Affero General Public License, version 3", "AGPL v3"],
    ),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD License", "Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD License", "New BSD License"]),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"]),
    "GPL-2.0": (
        "copyleft",
        ["GNU General Public License, version 2", "GNU GPL v2", "GPL v2"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["GNU General Public License, version 3", "GNU GPL v3", "GPL v3"],
    ),
    "ISC": ("permissive", []),
    "LGPL-2.1": (
        "copyleft",
        ["GNU Lesser General Public License, version 2.1", "LGPL v2.1"],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["GNU Lesser General Public License, version 3", "LGPL v3"],
    ),
    "MIT": ("permissive", ["MIT License (MIT)"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    ),
    "Unlicense": ("public_domain", []),
}

# Category and full name of each Creative Commons license, keyed by its license elements.
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-NC": ("non_commercial", "Attribution-NonCommercial"),
    "BY-NC-ND": ("non_commercial", "Attribution-NonCommercial-NoDerivatives"),
    "BY-NC-SA": ("non_commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-ND": ("no_derivatives", "Attribution-NoDerivatives"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
}

# Phrases that precede the license name in a one-sentence notice.
_NOTICE_PREFIXES = (
    "Distributed under",
    "Licensed under",
    "Released under",
    "This project is licensed under",
    "This software is released under",
    "This work is licensed under",
)
_ARTICLES = ("", "a", "the", "the terms of the")

# The following are the published license texts, without titles or copyright lines.
_MIT = """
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

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """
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
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0": _GPL_HEADER.format(name="GNU Affero General Public License", version=3),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GPL_HEADER.format(name="GNU General Public License", version=2),
    "GPL-3.0": _GPL_HEADER.format(name="GNU General Public License", version=3),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LGPL-3.0": _GPL_HEADER.format(name="GNU Lesser General Public License", version=3),
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}

_ALL_RIGHTS_RESERVED = "All rights reserved."


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Return one row of ``license_id``, ``category`` and ``text`` per known text variant."""
    rows = [("LicenseRef-All-Rights-Reserved", "reserved", _ALL_RIGHTS_RESERVED)]
    for license_id, category, aliases in _iter_licenses():
        rows += [
            (license_id, category, text)
            for text in _iter_text_variants(license_id, aliases)
        ]
    columns = [list(column) for column in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, names=["license_id", "category", "text"])
    )


def _iter_licenses() -> Iterator[tuple[str, str, list[str]]]:
    for license_id, (category, aliases) in _NAMES.items():
        yield license_id, category, aliases
    for (elements, (category, name)), version in product(
        _CREATIVE_COMMONS.items(), ("3.0", "4.0")
    ):
        full_name = f"Creative Commons {name} {version}"
        jurisdiction = "International" if version == "4.0" else "Unported"
        yield f"CC-{elements}-{version}", category, [
            full_name,
            f"{full_name} {jurisdiction} License",
        ]


def _iter_text_variants(license_id: str, aliases: list[str]) -> Iterator[str]:
    names = [license_id, f"{license_id} License", *aliases]
    yield f"SPDX-License-Identifier: {license_id}"
    if "GPL" in license_id:
        yield from (
            f"SPDX-License-Identifier: {license_id}-{suffix}"
            for suffix in ("only", "or-later")
        )
    yield from (f"License: {name}" for name in names)
    yield from map(" ".join, product(_NOTICE_PREFIXES, _ARTICLES, names))
    if license_id in LICENSE_TEXTS:
        titles = ["", *names, *(f"The {name}" for name in names)]
        yield from map(
            "\n".join,
            product(titles, ("", _ALL_RIGHTS_RESERVED), [LICENSE_TEXTS[license_id]]),
        )
