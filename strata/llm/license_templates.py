"""Text templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text, its label, and the minimum word-level similarity required for a span to match."""

    label: str
    text: str
    min_score: float = 0.8
    base: bool = False


# Generic phrases that mention terms of use. These require an exact word match.
BASE_PHRASES = (
    Template("cc-by", "cc by", 1.0, base=True),
    Template("gpl", "general public license", 1.0, base=True),
    Template("reserved", "all rights reserved", 1.0, base=True),
)

# Licence names. These also require an exact word match, since names can differ by a single word.
NAMES = (
    Template("agpl", "GNU Affero General Public License", 1.0),
    Template("apache-2.0", "Apache License, Version 2.0", 1.0),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0", 1.0),
    Template("cc-by-4.0", "CC BY 4.0", 1.0),
    Template("cc-by-4.0", "Creative Commons Attribution 4.0", 1.0),
    Template("cc-by-nc", "CC BY-NC", 1.0),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    Template("cc-by-nd", "CC BY-ND", 1.0),
    Template("cc-by-sa", "CC BY-SA", 1.0),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    Template("cc0-1.0", "CC0 1.0", 1.0),
    Template("gpl-2.0", "GNU General Public License, version 2", 1.0),
    Template("gpl-3.0", "GNU General Public License, version 3", 1.0),
    Template("lgpl", "GNU Lesser General Public License", 1.0),
    Template("mit", "the MIT License", 1.0),
    Template("mit", "SPDX-License-Identifier: MIT", 1.0),
)

# Opening sentences of standard notices. These use fuzzy matching, since they are often reworded or filled in.
NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = BASE_PHRASES + NAMES + NOTICES
