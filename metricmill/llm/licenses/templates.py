"""Licence notice templates used by the scanner."""

import re
import string
from dataclasses import dataclass

# Matches a run of ASCII letters, digits and non-ASCII characters. Assumes A-Z are already lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str) -> list[str]:
    """Split template text into words using the same rules as for documents."""
    return re.findall(WORD_PATTERN, text.translate(ASCII_LOWER))


@dataclass(frozen=True)
class Template:
    """A licence notice and the label assigned to its matches.

    Parts in ``{braces}`` are key phrases and must match word for word; the rest may vary. A template
    without braces is a base phrase: it must match in full, and every occurrence is counted.
    """

    label: str
    text: str

    @property
    def words(self) -> list[str]:
        return tokenize(self.text)

    @property
    def is_base(self) -> bool:
        return "{" not in self.text

    @property
    def key_places(self) -> list[range]:
        """The range of indices into ``words`` for each key phrase."""
        if self.is_base:
            return [range(len(self.words))]
        brace_spans = (match.span() for match in re.finditer(r"\{.*?\}", self.text))
        return [
            range(*(len(tokenize(self.text[:offset])) for offset in span))
            for span in brace_spans
        ]

    @property
    def key_phrases(self) -> list[str]:
        return [
            " ".join(self.words[pos] for pos in positions)
            for positions in self.key_places
        ]


# Three base phrases, followed by the standard wording of common licence notices.
TEMPLATES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy} of this "
        "software and associated documentation files",
    ),
    Template("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    Template("apache-2", "www.{apache.org/licenses/LICENSE-2.0}"),
    Template("gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    Template("gpl-3", "under the {GNU General Public License}, {version 3}"),
    Template(
        "gpl-3",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, either {version 3} of the License",
    ),
    Template("gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    Template("gpl-2", "under the {GNU General Public License}, {version 2}"),
    Template(
        "gpl-2",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; either {version 2} of the License",
    ),
    Template("lgpl", "{SPDX-License-Identifier: LGPL}"),
    Template("lgpl", "under the {GNU Lesser General Public License}"),
    Template("agpl-3", "{SPDX-License-Identifier: AGPL-3.0}"),
    Template("agpl-3", "under the {GNU Affero General Public License}"),
    Template("mpl-2", "{SPDX-License-Identifier: MPL-2.0}"),
    Template("mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    Template("bsd", "{SPDX-License-Identifier: BSD}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "unlicense",
        "{free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0", "{CC0 1.0} Universal"),
    *(
        Template("cc-by", f"{{{name} {version}}}")
        for name in ("Creative Commons Attribution", "CC BY")
        for version in ("2.0", "2.5", "3.0", "4.0")
    ),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    Template("all-rights-reserved", "{All rights reserved}"),
)
