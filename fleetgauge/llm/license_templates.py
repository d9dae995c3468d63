"""Licence notice templates used by the licence scanner."""

import re
import string
from dataclasses import dataclass

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _tokenise(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice and its licence ``label``. Braces enclose the key phrases required for a match."""

    label: str
    text: str

    def __post_init__(self):
        if not self.phrases or not all(words for _, words in self.phrases):
            raise ValueError(
                f"a template needs key phrases with words in them: {self.text!r}"
            )

    @property
    def words(self) -> list[str]:
        """All words of the notice."""
        return _tokenise(self.text)

    @property
    def phrases(self) -> list[tuple[int, list[str]]]:
        """The key phrases, as (word offset in the notice, words) pairs."""
        matches = re.finditer(r"\{([^{}]*)\}", self.text)
        return [
            (len(_tokenise(self.text[: phrase.start()])), _tokenise(phrase[1]))
            for phrase in matches
        ]


# Short licence mentions, which match anywhere in a document.
MENTIONS = (
    LicenseTemplate("mit", "{under the MIT License}"),
    LicenseTemplate("apache-2", "{Apache License, Version 2}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
)

_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the {{GNU {name} License as published}} by the "
    "Free Software Foundation, either {{version {version}}} of the License, or (at your option) any later version"
)

# The standard wording of common public licences, and their SPDX tags.
NOTICES = (
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), {to deal in the Software without restriction}',
    ),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.{apache.org/licenses/LICENSE-2.0}",
    ),
    LicenseTemplate("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "{SPDX-License-Identifier: BSD}"),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software {for any purpose with or without fee} "
        "is hereby granted",
    ),
    LicenseTemplate(
        "gpl-2", "licensed under the {GNU General Public License, version 2}"
    ),
    LicenseTemplate("gpl-2", _GNU_GRANT.format(name="General Public", version="2")),
    LicenseTemplate("gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    LicenseTemplate(
        "gpl-3", "licensed under the {GNU General Public License, version 3}"
    ),
    LicenseTemplate("gpl-3", _GNU_GRANT.format(name="General Public", version="3")),
    LicenseTemplate("gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate(
        "agpl-3", _GNU_GRANT.format(name="Affero General Public", version="3")
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software released into the public domain}",
    ),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate(
        "cc-by",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    LicenseTemplate("cc-by", "licensed under {CC BY 4.0}"),
    LicenseTemplate(
        "cc-by-sa",
        "licensed under a {Creative Commons Attribution-ShareAlike} 4.0 International License",
    ),
    LicenseTemplate("cc-by-sa", "licensed under {CC BY-SA} 4.0"),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a {Creative Commons Attribution-NonCommercial} 4.0 International License",
    ),
)

TEMPLATES = MENTIONS + NOTICES
