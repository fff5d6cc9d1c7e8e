"""Default license names and standard notices used for license scanning."""

import re
from dataclasses import dataclass

_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class Template:
    """A text to search for and the label assigned to matching documents.

    A document block matches if it contains at least `percent` percent of the template's distinct words.
    A `verbatim` template must also appear as an exact word sequence.
    """

    label: str
    text: str
    percent: int = 80
    verbatim: bool = False

    def __post_init__(self) -> None:
        if not self.words or not 0 < self.percent <= 100:
            raise ValueError(
                f"template {self.label!r} needs at least one word and a percentage from 1 to 100"
            )

    @property
    def words(self) -> list[str]:
        """The template's words in order, tokenized the same way as documents."""
        return [
            word.decode() for word in _WORD_PATTERN.findall(self.text.encode().lower())
        ]

    @property
    def needed(self) -> int:
        """The minimum number of distinct template words a block must contain to match."""
        return -(-len(set(self.words)) * self.percent // 100)


def phrase(label: str, text: str) -> Template:
    """Create a template that matches an exact word sequence."""
    return Template(label, text, percent=100, verbatim=True)


# License names whose occurrences are counted by the scan.
BASE_PHRASES = (
    phrase("gpl", "GNU General Public License"),
    phrase("apache", "Apache License"),
    phrase("cc-by", "CC BY"),
    phrase("mit", "MIT License"),
)

# Additional license names, plus the standard grant and notice text of well-known licenses.
NOTICES = (
    phrase("agpl", "GNU Affero General Public License"),
    phrase("lgpl", "GNU Lesser General Public License"),
    phrase("gfdl", "GNU Free Documentation License"),
    phrase("mpl", "Mozilla Public License"),
    phrase("epl", "Eclipse Public License"),
    phrase("cc-by", "Creative Commons Attribution"),
    phrase("cc-by-nc", "CC BY-NC"),
    phrase("cc-by-nd", "CC BY-ND"),
    phrase("cc-by-sa", "CC BY-SA"),
    phrase("cc0", "CC0 1.0"),
    phrase("all-rights-reserved", "All rights reserved"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    Template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ),
    Template(
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        percent=95,
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file, You can obtain one",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        percent=100,
    ),
)
