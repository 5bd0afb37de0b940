"""Phrases and templates for license detection, taken from the licenses' public texts and recommended notices."""

from importlib.resources import files

# (label, phrase) pairs that match wherever the phrase occurs in a document.
LICENSE_NAME_PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

# Maps each verbatim license text in the `whole_licenses` directory to its label.
FULL_TEXT_LICENSES = {
    "Apache-2.0": "apache",
    "CC0-1.0": "cc0",
    "GFDL-1.3": "gfdl",
    "GPL-2": "gpl",
    "GPL-3": "gpl",
    "LGPL-2.1": "lgpl",
    "LGPL-3": "lgpl",
    "MPL-2.0": "mpl",
}


def load_license_text(name: str) -> str:
    """Load the bundled text of a license listed in `FULL_TEXT_LICENSES`."""
    return (files("leadmill.llm") / "whole_licenses" / f"{name}.txt").read_text(
        encoding="utf-8"
    )


# (label, text) pairs that match when most of the template's words occur in order.
LICENSE_TEMPLATES = (
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    ),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    ),
    ("apache", "under the Apache License"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("gpl", _GNU_NOTICE.format(name="GNU General Public License")),
    ("gpl", "GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("lgpl", _GNU_NOTICE.format(name="GNU Lesser General Public License")),
    ("lgpl", "Lesser General Public License"),
    ("agpl", _GNU_NOTICE.format(name="GNU Affero General Public License")),
    ("agpl", "Affero General Public License"),
    ("bsd-2-clause", _BSD_CONDITIONS),
    (
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    ("mpl", "Mozilla Public License"),
    (
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
    ("cc0", "CC0 1.0 Universal"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("all-rights-reserved", "All rights reserved"),
    *((label, load_license_text(name)) for name, label in FULL_TEXT_LICENSES.items()),
)
