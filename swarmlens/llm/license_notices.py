"""Names and standard notices of common licenses, grouped by family."""

from collections.abc import Sequence
from typing import NamedTuple

UNKNOWN = "unknown"
# Label for paragraphs that grant a license outside the listed families.
OTHER = "other"
# Family for texts that reserve their rights and grant no license. Most licensed files also reserve their rights.
PROPRIETARY = "proprietary"


class LicenseFamily(NamedTuple):
    """A license family's ``names``, as used in a license grant, and ``notices``, its titles and standard passages."""

    names: Sequence[str]
    notices: Sequence[str]


# Names, titles and passages as published by the license stewards.
FAMILIES = {
    "Apache": LicenseFamily(
        (
            "the Apache License",
            "the Apache 2.0 license",
            "the Apache Software License",
            "Apache-2.0",
        ),
        (
            "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
            "Licensed under the Apache License, Version 2.0",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        ),
    ),
    "MIT": LicenseFamily(
        ("the MIT License", "an MIT-style license", "MIT"),
        (
            "The MIT License (MIT)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "the BSD License",
            "a BSD-style license",
            "the BSD 3-Clause License",
            "the 2-clause BSD license",
            "BSD-2-Clause",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation and/or other materials provided with the distribution",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "the GNU General Public License",
            "the GNU GPL",
            "the GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (
            "GNU General Public License Version 2, June 1991",
            "GNU General Public License Version 3, 29 June 2007",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
            "You should have received a copy of the GNU General Public License along with this program",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "the GNU Lesser General Public License",
            "the GNU Library General Public License",
            "the GNU LGPL",
            "the LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
            "LGPLv3",
        ),
        (
            "GNU Lesser General Public License Version 2.1, February 1999",
            "GNU Lesser General Public License Version 3, 29 June 2007",
            "GNU Library General Public License Version 2, June 1991",
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
            "General Public License as published by the Free Software Foundation",
            "You should have received a copy of the GNU Lesser General Public License along with this library",
            "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 "
            "of the GNU General Public License, supplemented by the additional permissions listed below",
        ),
    ),
    "AGPL": LicenseFamily(
        (
            "the GNU Affero General Public License",
            "the GNU AGPL",
            "the AGPL",
            "AGPL-3.0",
            "AGPLv3",
        ),
        (
            "GNU Affero General Public License Version 3, 19 November 2007",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
            "General Public License as published by the Free Software Foundation",
            "You should have received a copy of the GNU Affero General Public License along with this program",
        ),
    ),
    "GFDL": LicenseFamily(
        ("the GNU Free Documentation License", "the GNU FDL", "the GFDL", "GFDL-1.3"),
        (
            "GNU Free Documentation License Version 1.2, November 2002",
            "GNU Free Documentation License Version 1.3, 3 November 2008",
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            "Documentation License, with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts",
        ),
    ),
    "MPL": LicenseFamily(
        ("the Mozilla Public License", "the MPL", "MPL-2.0", "MPL-1.1"),
        (
            "Mozilla Public License Version 1.1",
            "Mozilla Public License Version 2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "You may obtain a copy of the License at http://www.mozilla.org/MPL/",
        ),
    ),
    "CC-BY": LicenseFamily(
        ("a Creative Commons Attribution License", "CC BY 4.0", "CC BY 3.0"),
        (
            "This work is licensed under a Creative Commons Attribution 4.0 International License",
        ),
    ),
    "CC-BY-SA": LicenseFamily(
        (
            "the Creative Commons Attribution-ShareAlike License",
            "CC BY-SA 4.0",
            "CC BY-SA",
        ),
        (
            "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ),
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "a Creative Commons Attribution-NonCommercial License",
            "CC BY-NC 4.0",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
        ),
        (
            "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        ),
    ),
    "CC-BY-ND": LicenseFamily(
        (
            "a Creative Commons Attribution-NoDerivatives License",
            "CC BY-ND 4.0",
            "CC BY-ND",
        ),
        (
            "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ),
    ),
    "public-domain": LicenseFamily(
        ("the Unlicense", "CC0", "CC0-1.0"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work has been dedicated to the public domain",
            "CC0 1.0 Universal",
        ),
    ),
    PROPRIETARY: LicenseFamily(
        (),
        (
            "All rights reserved",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced without the prior written permission of the publisher",
        ),
    ),
}

# Training examples for ``OTHER``: licenses outside the families above, and their passages that resemble a listed one.
UNLISTED = LicenseFamily(
    (
        "the Apple Public Source License",
        "the Artistic License",
        "the Boost Software License",
        "the Common Development and Distribution License",
        "the Common Public License",
        "the Eclipse Public License",
        "the European Union Public License",
        "the GNU All-Permissive License",
        "the ISC License",
        "the LaTeX Project Public License",
        "the Microsoft Public License",
        "the Nethack General Public License",
        "the Open Data Commons Attribution License",
        "the Python Software Foundation License",
        "the SIL Open Font License",
        "the zlib License",
        "a Creative Commons Sampling Plus License",
        "EPL-2.0",
        "OSL-3.0",
        "CDDL-1.1",
    ),
    (
        "Eclipse Public License Version 2.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications",
        "Subject to the terms and conditions of this License Agreement, PSF hereby grants Licensee a nonexclusive, "
        "royalty-free, world-wide license",
    ),
)
