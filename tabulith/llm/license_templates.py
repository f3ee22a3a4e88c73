"""Templates for license detection, by SPDX identifier: short notices and standard license texts."""

# The names used for each license in notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}

_GNU_HEADER = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    General Public License as published by the Free Software Foundation, either version {} of the License, or (at
    your option) any later version."""
_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {} THIS SOFTWARE IS PROVIDED BY."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""

# Grant clauses from public license texts and their standard file headers.
_LICENSE_PASSAGES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License.""",
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(_BSD_THIRD_CLAUSE),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_HEADER.format("program", "", 2),
    "GPL-3.0": _GNU_HEADER.format("program", "", 3),
    "LGPL-2.1": _GNU_HEADER.format("library", "Lesser", 2.1),
    "LGPL-3.0": _GNU_HEADER.format("library", "Lesser", 3),
    "AGPL-3.0": _GNU_HEADER.format("program", "Affero", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *[
        (spdx_id, f"under {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
    ],
    *[(spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_NAMES],
    *[(spdx_id, f"License: {spdx_id}") for spdx_id in _LICENSE_NAMES],
    *_LICENSE_PASSAGES.items(),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
)

# Keyword prefilter in RE2 syntax. Every template contains a match; only the text around matches is compressed.
CUE_PATTERN = r"licen[sc]e|copyright|rights\W+reserved|permission|public\W+domain|\bcc[ -]?(?:by|0)\b"

# Words that, like numbers, determine which license terms apply. A match must agree with its template on all of them.
SIGNIFICANT_WORDS = frozenset(
    """no not never mit isc apache bsd mozilla mpl gnu gpl lgpl agpl lesser library affero cc nc nd sa noncommercial
    noderivatives sharealike""".split()
)
