"""Notice templates for licence detection."""

import re
from typing import NamedTuple

# Any ASCII character other than a digit or lower-case letter is a word separator.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class LicenceTemplate(NamedTuple):
    """A licence notice template. Phrases in square brackets are mandatory; other words only add to the score."""

    label: str
    notice: str

    def words(self) -> list[tuple[str, bool]]:
        """Tokenize the notice into ``(word, is_mandatory)`` pairs."""
        parts = re.split(r"[\[\]]", self.notice.encode().lower().decode())
        return [
            (word, i % 2 == 1)
            for i, part in enumerate(parts)
            for word in re.split(SEPARATORS, part)
            if word
        ]


# Minimal phrases that identify a licence unambiguously.
BASE_PHRASES = (
    LicenceTemplate("mit", "[under the MIT license]"),
    LicenceTemplate("apache-2", "[Apache License, Version 2]"),
    LicenceTemplate("cc-by-nc", "[CC BY-NC]"),
)

# Standard notices, SPDX tags and opening phrases of public licences.
LICENCE_NOTICES = (
    LicenceTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software",
    ),
    LicenceTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenceTemplate("apache-2", "http://www.[apache.org/licenses/LICENSE-2.0]"),
    LicenceTemplate("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenceTemplate(
        "gpl-2", "licensed under the [GNU General Public License, version 2]"
    ),
    LicenceTemplate(
        "gpl-2",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    LicenceTemplate("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    LicenceTemplate(
        "gpl-3", "licensed under the [GNU General Public License, version 3]"
    ),
    LicenceTemplate(
        "gpl-3",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    LicenceTemplate("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    LicenceTemplate("lgpl", "terms of the [GNU Lesser General Public License]"),
    LicenceTemplate("agpl", "terms of the [GNU Affero General Public License]"),
    LicenceTemplate("gfdl", "terms of the [GNU Free Documentation License]"),
    LicenceTemplate("mpl-2", "terms of the [Mozilla Public License], v. [2.0]"),
    LicenceTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are permitted",
    ),
    LicenceTemplate(
        "isc",
        "copy, modify, and/or [distribute this software for any purpose with or without fee]",
    ),
    LicenceTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenceTemplate("cc0", "[CC0 1.0] Universal"),
    LicenceTemplate("cc-by", "[Creative Commons Attribution 4.0] International"),
    LicenceTemplate("cc-by", "[CC BY 4.0]"),
    LicenceTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike] 4.0"),
    LicenceTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenceTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenceTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial] 4.0"),
    LicenceTemplate("all-rights-reserved", "[All rights reserved]"),
)
