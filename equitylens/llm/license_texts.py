"""Well-known licence texts, the notices that name a licence in one line, and the headers of source files."""

import re
from pathlib import Path

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

ISC = f"""{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.

{ISC_DISCLAIMER}"""

ZERO_BSD = f"""{ISC_GRANT}.

{ISC_DISCLAIMER}"""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_3 = BSD_2.replace("\n\nTHIS SOFTWARE", """

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.

THIS SOFTWARE""")

#: SPDX identifier, title and text.
FULL_TEXTS = [("MIT", "MIT License", MIT), ("ISC", "ISC License", ISC), ("0BSD", "BSD Zero Clause License", ZERO_BSD), ("BSD-2-Clause", "BSD 2-Clause License", BSD_2),
              ("BSD-3-Clause", "BSD 3-Clause License", BSD_3)]

#: Longer texts, one file for each SPDX identifier.
LONG_TEXTS = Path(__file__).with_name("licenses")

#: Where texts are also passed on without what follows (how to apply the licence) or what comes before.
ENDS, STARTS = [r"(?<=END OF TERMS AND CONDITIONS)", r"END OF TERMS AND CONDITIONS", r"Exhibit A - "], [r"Statement of Purpose", r"CC0 1\.0 Universal"]

#: The addresses of the Free Software Foundation that copies of its licences give.
ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
             "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]

#: SPDX identifier and the names by which notices call the licence.
NAMES = [
    ("MIT", ["MIT License"]),
    ("Apache-2.0", ["Apache License, Version 2.0", "Apache License 2.0"]),
    ("GPL-2.0-only", ["GNU General Public License, version 2"]),
    ("GPL-3.0-only", ["GNU General Public License, version 3", "GNU GPL v3"]),
    ("LGPL-3.0-only", ["GNU Lesser General Public License, version 3"]),
    ("MPL-2.0", ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"]),
    ("BSD-3-Clause", ["BSD 3-Clause License"]),
    ("CC0-1.0", ["CC0 1.0"]),
    ("CC-BY-4.0", ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"]),
    ("CC-BY-SA-4.0", ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"]),
    ("CC-BY-NC-4.0", ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"]),
]

#: The sentences in which notices name a licence.
NOTICES = ["{}", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}", "This work is licensed under {}",
           "This work is licensed under the {}", "This work is licensed under a {}", "This software is released under the {}"]


GNU = [("GPL-2.0", "GNU General Public License", 2), ("GPL-3.0", "GNU General Public License", 3), ("LGPL-3.0", "GNU Lesser General Public License", 3)]

#: SPDX identifier and the passage by which the header of a source file names the licence.
HEADERS = [
    ("Apache-2.0", 'under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *[(f"{name}-or-later", f"under the terms of the {called} as published by the Free Software Foundation, either version {n} of the License, or (at your option) any later version")
      for name, called, n in GNU],
    *[(f"{name}-only", text) for name, called, n in GNU for text in (f"under the terms of the {called} as published by the Free Software Foundation, version {n}",
                                                                    f"under the terms of the {called} version {n} as published by the Free Software Foundation")],
]


def long_texts() -> list[tuple[str, str]]:
    out = []
    for path in sorted(LONG_TEXTS.glob("*.txt")):
        text = path.read_text("utf-8")
        parts = [text] + [text[:m.start()] for end in ENDS if (m := re.search(end, text))] + [text[m.start():] for start in STARTS if (m := re.search(start, text))]
        out += [(path.stem, part.replace(ADDRESSES[0], address)) for part in parts for address in (ADDRESSES if ADDRESSES[0] in part else ADDRESSES[:1])]
    return out


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of everything this module knows, titles with and without."""
    full = [(name, x) for name, title, numbered in FULL_TEXTS for text in (numbered, re.sub(r"(?m)^\d\. ", "* ", numbered))
            for x in (text, f"{title}\n{text}", f"The {title}\n{text}")]
    return full + long_texts() + [(name, notice.format(called)) for name, names in NAMES for called in names for notice in NOTICES]
