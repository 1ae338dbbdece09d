"""Text templates for licence detection. Square brackets mark the key phrases required for a match."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A text pattern that identifies a licence. A ``base`` template is just the name of a common licence."""

    label: str
    wording: str
    base: bool = False


# Names of public licences and sentences from their standard notices.
LICENCE_TEMPLATES = (
    LicenceTemplate("mit", "[MIT License]", base=True),
    LicenceTemplate("apache", "[Apache License]", base=True),
    LicenceTemplate("gpl", "[General Public License]", base=True),
    LicenceTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenceTemplate(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    LicenceTemplate("apache", "[SPDX-License-Identifier: Apache]"),
    LicenceTemplate(
        "apache",
        "You may obtain a copy of the License at http://www.[apache.org/licenses]/LICENSE-2.0",
    ),
    LicenceTemplate("gpl", "[SPDX-License-Identifier: GPL]"),
    LicenceTemplate("gpl", "under the terms of the [GNU GPL]"),
    LicenceTemplate("lgpl", "GNU [Lesser General Public License]"),
    LicenceTemplate("agpl", "GNU [Affero General Public License]"),
    LicenceTemplate("mpl", "[Mozilla Public License]"),
    LicenceTemplate("epl", "[Eclipse Public License]"),
    LicenceTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenceTemplate(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenceTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    LicenceTemplate(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
    LicenceTemplate("cc0", "[CC0 1.0]"),
    LicenceTemplate("cc-by", "[CC BY 4.0]"),
    LicenceTemplate("cc-by", "[Creative Commons Attribution 4.0] International"),
    LicenceTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenceTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenceTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenceTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenceTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenceTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    LicenceTemplate("all-rights-reserved", "[All rights reserved]"),
)
