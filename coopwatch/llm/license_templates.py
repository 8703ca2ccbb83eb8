"""Templates for licence names and the opening text of standard licence notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies the licence ``label``. Phrases require an exact word match; notices allow a fuzzy match."""

    label: str
    text: str
    is_phrase: bool = False


LICENSE_NAMES = (
    LicenseTemplate("mit", "MIT License", True),
    LicenseTemplate("apache", "Apache License", True),
    LicenseTemplate("gpl", "General Public License", True),
)

OTHER_PHRASES = (
    LicenseTemplate("agpl", "Affero General Public License", True),
    LicenseTemplate("lgpl", "Lesser General Public License", True),
    LicenseTemplate("mpl", "Mozilla Public License", True),
    LicenseTemplate("bsd", "BSD License", True),
    LicenseTemplate("cc-by", "CC BY 4.0", True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", True),
    LicenseTemplate("cc0", "CC0 1.0", True),
    LicenseTemplate("reserved", "All rights reserved", True),
)

NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    LicenseTemplate(
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    LicenseTemplate(
        "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
)

TEMPLATES = (*LICENSE_NAMES, *OTHER_PHRASES, *NOTICES)
