"""Licence names and notice templates, used to train the licence classifier and confirm its predictions."""

# Common licence notice phrases, with a placeholder for the licence name.
NOTICE_PHRASES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "Published under {}",
    "This work is licensed under {}",
    "under the terms of {}",
    "is governed by {}",
)

# Licence names commonly used in these phrases, by family.
LICENCE_NAMES = {
    "agpl": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "the AGPL",
        "AGPLv3",
    ),
    "apache": (
        "the Apache License",
        "the Apache License, Version 2.0",
        "Apache 2.0",
        "the Apache Software License",
    ),
    "bsd": (
        "the BSD License",
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "epl": ("the Eclipse Public License", "the Eclipse Public License 2.0", "the EPL"),
    "gpl": (
        "the GNU General Public License",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPLv2",
    ),
    "isc": ("the ISC License",),
    "lgpl": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "the LGPL",
        "LGPLv3",
    ),
    "mit": ("the MIT License", "the MIT Licence", "an MIT-style license"),
    "mpl": (
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "MPL 2.0",
    ),
    "public-domain": ("CC0 1.0", "the CC0 Public Domain Dedication", "the Unlicense"),
}

# SPDX tags and the opening text of standard notices, by family.
STANDARD_NOTICES = {
    "agpl": (
        "SPDX-License-Identifier: AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "apache": (
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "bsd": (
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "cc-by": ("SPDX-License-Identifier: CC-BY-4.0",),
    "cc-by-nc": ("SPDX-License-Identifier: CC-BY-NC",),
    "cc-by-nd": ("SPDX-License-Identifier: CC-BY-ND",),
    "cc-by-sa": ("SPDX-License-Identifier: CC-BY-SA",),
    "epl": ("SPDX-License-Identifier: EPL",),
    "gpl": (
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "isc": (
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "lgpl": (
        "SPDX-License-Identifier: LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "mpl": (
        "SPDX-License-Identifier: MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
    "public-domain": (
        "SPDX-License-Identifier: CC0",
        "SPDX-License-Identifier: Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain",
    ),
}

FAMILIES = tuple(STANDARD_NOTICES)
# The only family that grants no rights.
PROPRIETARY_FAMILY = "proprietary"


def get_family_templates(family: str) -> list[str]:
    """Return every combination of notice phrase and licence name for the family, plus its standard notices."""
    return [
        phrase.format(name)
        for name in LICENCE_NAMES.get(family, ())
        for phrase in NOTICE_PHRASES
    ] + list(STANDARD_NOTICES[family])
