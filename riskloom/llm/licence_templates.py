"""Templates for common licences and notices, as (SPDX identifier, text) pairs."""

# Names used for each licence in notices.
_LICENCE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": [
        "CC0 1.0",
        "the Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Creative Commons licence conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CREATIVE_COMMONS_NAMES = {
    f"CC-{code}-{version}": [
        f"CC {code} {version}",
        f"a Creative Commons {'-'.join(map(_CC_CONDITIONS.get, code.split('-')))} {version} {scope} License",
    ]
    for code in _CC_COMBINATIONS
    for version, scope in (("3.0", "Unported"), ("4.0", "International"))
}

# Published texts of short licences, and standard file headers for longer ones.
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:
"""
_MIT_TERMS = """
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

TEMPLATES = (
    *(
        (licence, f"Licensed under {name}.")
        for licence, names in (_LICENCE_NAMES | _CREATIVE_COMMONS_NAMES).items()
        for name in names
    ),
    ("Apache-2.0", _APACHE_HEADER),
    ("GPL-2.0", _GPL_HEADER.format(2)),
    ("GPL-3.0", _GPL_HEADER.format(3)),
    ("ISC", _ISC_GRANT),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_TERMS),
    ("MPL-2.0", _MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
