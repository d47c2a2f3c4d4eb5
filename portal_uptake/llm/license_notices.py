"""Standard notices, full texts and SPDX tags for common licenses, keyed by SPDX identifier."""

from importlib.resources import files

NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Distributed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License",
    ],
    "LGPL-3.0": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License",
    ],
    "AGPL-3.0": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}


def load_license_texts() -> dict[str, str]:
    """Load the full texts from the ``license_texts`` directory, where files are named by SPDX identifier."""
    paths = files("portal_uptake.llm").joinpath("license_texts").iterdir()
    return dict(
        sorted(
            (path.name.removesuffix(".txt"), path.read_text(encoding="utf-8"))
            for path in paths
        )
    )


def build_catalogue() -> list[tuple[str, str]]:
    """Return (license, text) pairs for every notice and full text, plus one SPDX tag per license."""
    templates = [
        *((name, text) for name, texts in NOTICES.items() for text in texts),
        *load_license_texts().items(),
    ]
    return [
        *templates,
        *((name, f"SPDX-License-Identifier: {name}") for name in dict(templates)),
    ]
