"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text to search for and the label assigned to its matches.

    ``tolerance`` is the maximum word-level edit distance, as a fraction of the template's word
    count. Matching ignores case and punctuation.
    """

    label: str
    text: str
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if not 0 <= self.tolerance < 1:
            raise ValueError("The tolerance must be at least 0 and below 1.")


# Names of the three most common license families.
FAMILY_NAMES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Other license names and short statements, which must match word for word.
OTHER_NAMES = (
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("isc", "ISC License"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("cc-by", "CC BY 3.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nc-sa", "CC BY-NC-SA"),
    LicenseTemplate(
        "cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"
    ),
    LicenseTemplate("cc-by-nc-nd", "CC BY-NC-ND"),
    LicenseTemplate(
        "cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# SPDX identifier prefix of each family, as in "SPDX-License-Identifier: GPL-2.0-only".
_SPDX_FAMILIES = "mit apache gpl lgpl agpl mpl bsd isc unlicense".split()
SPDX_TAGS = tuple(
    LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
    for label in _SPDX_FAMILIES
)

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version 3 of the
    License, or (at your option) any later version."""

# Grant clauses from the standard license notices, which are often copied with changes.
_NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "gpl": _GNU_NOTICE.format("General"),
    "lgpl": _GNU_NOTICE.format("Lesser General"),
    "agpl": _GNU_NOTICE.format("Affero General"),
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}
NOTICES = tuple(
    LicenseTemplate(label, text, tolerance=0.2) for label, text in _NOTICES.items()
)

TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES, *SPDX_TAGS)
