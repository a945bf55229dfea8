"""Default templates for license detection: license notices and short standard license texts."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseTemplate(NamedTuple):
    """A license grant text with its SPDX identifier and category."""

    license: str
    category: str
    text: str


# Maps each SPDX identifier to its category, followed by its common names.
_LICENSE_METADATA = {
    "0BSD": ("permissive", "BSD Zero Clause License"),
    "AGPL-3.0": (
        "copyleft",
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "GNU AGPLv3",
    ),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache License 2.0",
    ),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "New BSD License"),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0"),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": (
        "public_domain",
        "CC0 1.0",
        "CC0 1.0 Universal Public Domain Dedication",
    ),
    "EPL-2.0": ("copyleft", "Eclipse Public License 2.0"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, Version 1.3"),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "GNU GPL v2",
        "GNU GPLv2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "GNU GPL v3",
        "GNU GPLv3",
    ),
    "ISC": ("permissive", "ISC License"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": (
        "copyleft",
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "GNU LGPLv3",
    ),
    "MIT": ("permissive", "MIT License"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License 2.0",
    ),
    "Unlicense": ("public_domain", "Unlicense"),
}
# Phrases that introduce a license name. Only the phrase and name must match, not the rest of the sentence.
_GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

# Grant clauses of the standard texts. Disclaimers are omitted because they are too similar to distinguish licenses.
_GRANT_TEXTS = {
    "AGPL-3.0": _GNU_NOTICE.format(kind="Affero", version="3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "GPL-2.0": _GNU_NOTICE.format(kind="", version="2"),
    "GPL-3.0": _GNU_NOTICE.format(kind="", version="3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_NOTICE.format(kind="Lesser", version="2.1"),
    "LGPL-3.0": _GNU_NOTICE.format(kind="Lesser", version="3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES = (
    LicenseTemplate(ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved"),
    *(
        LicenseTemplate(spdx, _LICENSE_METADATA[spdx][0], text)
        for spdx, text in _GRANT_TEXTS.items()
    ),
    *(
        LicenseTemplate(spdx, category, f"SPDX-License-Identifier: {spdx}")
        for spdx, (category, *_) in _LICENSE_METADATA.items()
    ),
    *(
        LicenseTemplate(spdx, category, f"{phrase} {name}")
        for spdx, (category, *names) in _LICENSE_METADATA.items()
        for name in names
        for phrase in _GRANT_PHRASES
    ),
)
