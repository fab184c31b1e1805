"""Default text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text snippet that identifies a license.

    Templates in the same ``family`` differ in only a few words, such as a version. If several of
    them match a document, only the best matches are reported.
    """

    license: str
    text: str
    family: str | None = None


_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    " License as published by the Free Software Foundation, either version {version} of the"
    " License, or (at your option) any later version."
)

# GNU license names and versions, keyed by SPDX identifier.
_GNU_LICENSES = {
    "GPL-2.0": ("General Public", "2"),
    "GPL-3.0": ("General Public", "3"),
    "LGPL-2.1": ("Lesser General Public", "2.1"),
    "LGPL-3.0": ("Lesser General Public", "3"),
    "AGPL-3.0": ("Affero General Public", "3"),
}

# Full names of the Creative Commons license terms, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Common one-line notices, and the grant clauses of the public license texts.
TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "All rights reserved."),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate("BSD", "under the BSD License"),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        template
        for spdx, (name, version) in _GNU_LICENSES.items()
        for template in (
            LicenseTemplate(
                spdx, f"GNU {name} License, version {version}", f"GNU {name} notice"
            ),
            LicenseTemplate(
                spdx, _GNU_GRANT.format(name=name, version=version), "GNU grant"
            ),
        )
    ),
    *(
        LicenseTemplate(f"CC-{terms}-4.0", text)
        for terms, name in _CREATIVE_COMMONS.items()
        for text in (f"CC {terms} 4.0", f"Creative Commons {name} 4.0")
    ),
)
