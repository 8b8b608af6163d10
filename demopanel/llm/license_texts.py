"""Texts of common licences, and the one-line notices by which documents name one.

The wording is that of the published licences; names, years and line breaks
don't matter to the lookup. Long licences are files in license_files, named by
their SPDX identifiers.
"""

from __future__ import annotations

import re
from importlib.resources import files

_MIT_TERMS = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_OPENING = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_ISC_GRANT = "Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is hereby granted"
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."

# The titles that each licence is published under, beside none, and its terms.
_TITLED = [
    ("MIT", ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "Expat License"], [_MIT_TERMS]),
    ("ISC", ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
     [_ISC_GRANT.format(word) + _ISC_CONDITION + _ISC_DISCLAIMER for word in ("and/or", "and")]),
    ("0BSD", ["BSD Zero Clause License", "Zero-Clause BSD", "Zero-Clause BSD License", "BSD 0-Clause License", "0BSD", "0BSD License"],
     [_ISC_GRANT.format("and/or") + "." + _ISC_DISCLAIMER]),
    ("BSD-2-Clause", ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License",
                      "The 2-Clause BSD License", "2-Clause BSD License", "FreeBSD License", "BSD License", "The BSD License"],
     [_BSD_OPENING + _BSD_DISCLAIMER]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License",
                      "The 3-Clause BSD License", "3-Clause BSD License", "Modified BSD License", "Revised BSD License", "BSD License",
                      "The BSD License", "The New BSD License"],
     [_BSD_OPENING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER]),
    ("Zlib", ["zlib License", "The zlib License", "zlib/libpng License", "The zlib/libpng License"], [_ZLIB]),
]

_FOUNDATION = r"51 Franklin St(?:reet)?,\s+Fifth Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA",
]
# Instructions for use that copies often leave out, with or without the line that ends the terms.
_INSTRUCTIONS = [r"(?<=END OF TERMS AND CONDITIONS)\s.*", r"END OF TERMS AND CONDITIONS\s.*", r"\n(Exhibit A - |EXHIBIT A -|ADDENDUM: ).*"]
# Headings and remarks outside the terms that copies often leave out.
_REMARKS = [r"^\s*Creative Commons Legal Code", r"^\s*Creative Commons Legal Code|CREATIVE COMMONS CORPORATION IS NOT.*?HEREUNDER\.\s+(?=Statement)",
            r"For more information, please refer to <http://unlicense.org/>"]


def _titled() -> list[tuple[str, str]]:
    """Short licences below each title and none, their conditions numbered or not."""
    return [(name, f"{title}\n{text}") for name, titles, terms in _TITLED for written in terms
            for title in ["", *titles] for text in dict.fromkeys([written, re.sub(r"(?m)^\d\. ", "", written)])]


def _long() -> list[tuple[str, str]]:
    """Long licences as published, with each address of their publisher, and without what copies leave out."""
    found = []
    for file in sorted(files(__package__).joinpath("license_files").iterdir(), key=lambda file: file.name):
        text = file.read_text(encoding="utf-8")
        texts = [text, *(re.sub(_FOUNDATION, address, text) for address in _ADDRESSES)]
        texts += [re.sub(part, "", text, flags=re.DOTALL) for text in texts for part in [*_INSTRUCTIONS, *_REMARKS]]
        if file.name == "Unlicense.txt":
            texts += [f"{title}\n{text}" for text in texts for title in ("Unlicense", "The Unlicense")]
        found += [(file.name.removesuffix(".txt"), text) for text in dict.fromkeys(texts)]
    return found


# (SPDX identifier, text)
LICENSES = [
    *_titled(),
    *_long(),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]
