"""Wordings of common licences: names, standard headers and full texts.

Phrases in braces tell a licence from its neighbours.
"""

from __future__ import annotations

from pathlib import Path

TEXTS = Path(__file__).parent / "license_texts"

#: Licence, name and version of the GNU licences.
GNU = [
    ("GPL-2.0", "{GNU} General {Public License}", "2"),
    ("GPL-3.0", "{GNU} General {Public License}", "3"),
    ("LGPL-2.0", "{GNU Library} General {Public License}", "2"),
    ("LGPL-2.1", "{GNU Lesser} General {Public License}", "2.1"),
    ("LGPL-3.0", "{GNU Lesser} General {Public License}", "3"),
    ("AGPL-3.0", "{GNU Affero} General {Public License}", "3"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
OTHERS = {
    "MIT": [
        "Released under the {MIT License}.",
        "Permission is hereby granted, free of charge, to {any person obtaining} a copy of this {software and associated documentation files}",
    ],
    "Apache-2.0": ["Licensed under the {Apache} License, {Version 2.0}.", "Licensed under the {Apache License 2.0}.", "Licensed under {Apache 2.0}."],
    "BSD": [
        "Released under the {BSD License}.",
        "Use of this source code is governed by a {BSD-style} license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD-2-Clause": ["Released under the {BSD 2-Clause} License.", "Released under the {2-Clause BSD} License."],
    "BSD-3-Clause": [
        "Released under the {BSD 3-Clause} License.",
        "Released under the {3-Clause BSD} License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "MPL-1.1": ["Licensed under the {Mozilla Public} License, {Version 1.1}.", "The contents of this file are subject to the {Mozilla Public} License {Version 1.1}"],
    "MPL-2.0": [
        "Licensed under the {Mozilla Public} License, {Version 2.0}.",
        "This Source Code Form is subject to the terms of the {Mozilla Public} License, {v. 2.0}.",
    ],
    "EPL-2.0": ["under the terms of the {Eclipse Public} License {v. 2.0}", "under the terms of the {Eclipse Public} License {2.0}"],
    "BSL-1.0": [
        "Distributed under the {Boost} Software License, {Version 1.0}.",
        "Permission is hereby granted, free of charge, to {any person or organization obtaining} a copy of the {software and accompanying documentation covered by this license}",
    ],
    "ISC": [
        "Released under the {ISC License}.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "{provided that the above copyright notice and this permission notice appear in all copies}.",
    ],
    "0BSD": [
        "Released under the {Zero-Clause BSD License}.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee {is hereby granted. The software is provided} as is",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["Released under {CC0 1.0}."],
    "all-rights-reserved": ["All rights reserved."],
}
#: The title of each full text, as far as it tells the licence.
TITLES = {
    "Apache-2.0": ("Apache-2.0", "Version 2.0"),
    "GPL-2.0": ("GPL-2", "Version 2"),
    "GPL-3.0": ("GPL-3", "Version 3"),
    "LGPL-2.1": ("LGPL-2.1", "Version 2.1"),
    "LGPL-3.0": ("LGPL-3", "Version 3"),
    "MPL-1.1": ("MPL-1.1", "Version 1.1"),
    "MPL-2.0": ("MPL-2.0", "Version 2.0"),
    "CC0-1.0": ("CC0-1.0", "CC0 1.0"),
}


def common_notices() -> dict[str, list[str]]:
    """All wordings by licence."""
    notices = {name: list(wordings) for name, wordings in OTHERS.items()}
    for license, name, version in GNU:
        notices[license] = [
            f"This work is licensed under the {name}, {{version {version}}}.",
            f"under the terms of the {name} as published by the Free Software Foundation, either {{version {version}}} of the License",
            f"under the terms of the {name} as published by the Free Software Foundation; {{version {version}}} of the License",
            f"under the terms of the {name} {{version {version}}} as published by the Free Software Foundation",
            f"Licensed under the {{{license.split('-')[0]}v{version}}}.",
        ]
    for short, long in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            notices[f"CC-{short}-{version}"] = [
                f"Licensed under {{CC {short} {version}}}.",
                f"Licensed under a {{Creative Commons {long} {version}}} International License.",
            ]
    for license, wordings in notices.items():
        if license not in ("BSD", "all-rights-reserved"):
            endings = ("", "-only", "-or-later") if "GPL" in license else ("",)
            wordings += [f"{{SPDX-License-Identifier: {license}{ending}}}" for ending in endings]
    for license, (file, title) in TITLES.items():
        text = (TEXTS / f"{file}.txt").read_text(encoding="utf-8").replace("{", "(").replace("}", ")")
        notices[license].append(text.replace(title, f"{{{title}}}", 1))
    return notices
