"""Text templates for common public licenses and their standard notices, by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text (notice, grant or title) that identifies a license."""

    license: str
    family: str
    form: str
    text: str


# License families, ordered from least to most restrictive. Unknown licenses still need review, so
# they rank as more restrictive than any known open license.
UNKNOWN = "unknown"
FAMILIES = (
    "public-domain",
    "permissive",
    "copyleft",
    UNKNOWN,
    "restricted",
    "proprietary",
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# GNU licenses as (abbreviation, title, version, release date).
_GNU_LICENSES = (
    ("GPL", "General", "2.0", "June 1991"),
    ("GPL", "General", "3.0", "29 June 2007"),
    ("LGPL", "Library General", "2.0", "June 1991"),
    ("LGPL", "Lesser General", "2.1", "February 1999"),
    ("LGPL", "Lesser General", "3.0", "29 June 2007"),
    ("AGPL", "Affero General", "3.0", "19 November 2007"),
)

# Creative Commons licenses as (abbreviation, title, family).
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# Maps each SPDX identifier to its family, followed by the names used in one-line notices.
_LICENSES = {
    "CC0-1.0": ("public-domain", "CC0 1.0"),
    "Unlicense": ("public-domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "BSD-4-Clause": ("permissive", "the BSD 4-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSL-1.0": ("permissive", "the Boost Software License, Version 1.0"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, Version 2.0"),
    "EPL-2.0": ("copyleft", "the Eclipse Public License, Version 2.0"),
    **{
        f"{abbrev}-{version}": (
            "copyleft",
            f"the GNU {title} Public License, version {version}",
            f"the GNU {abbrev}, version {version}",
            f"the {abbrev}, version {version}",
        )
        for abbrev, title, version, _ in _GNU_LICENSES
    },
    **{
        f"CC-{abbrev}-{version}": (
            family,
            f"CC {abbrev} {version}",
            f"a Creative Commons {title} {version}",
            f"the Creative Commons {title} License {version}",
        )
        for abbrev, title, family in _CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
    },
}

# Maps every known SPDX identifier to its family, including those only detected through tags.
FAMILY_BY_LICENSE = {
    **{spdx_id: family for spdx_id, (family, *_) in _LICENSES.items()},
    **dict.fromkeys(
        ("0BSD", "Apache-1.1", "MIT-0", "PostgreSQL", "PSF-2.0", "Zlib"), "permissive"
    ),
    **dict.fromkeys(
        ("CDDL-1.0", "EPL-1.0", "EUPL-1.2", "GFDL-1.3", "MPL-1.1"), "copyleft"
    ),
    **dict.fromkeys(("BUSL-1.1", "Elastic-2.0", "SSPL-1.0"), "restricted"),
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_ADVERTISING_CLAUSE = """All advertising materials mentioning features or use of this software must display
the following acknowledgement: This product includes software developed by the copyright holder."""

_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License"""

# The grant clause of each license or standard header. Warranty disclaimers are omitted because
# they are nearly identical across licenses and do not help identify one.
_GRANTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD_2,
    "BSD-3-Clause": f"{_BSD_2} {_ENDORSEMENT_CLAUSE}",
    "BSD-4-Clause": f"{_BSD_2} {_ADVERTISING_CLAUSE} {_ENDORSEMENT_CLAUSE}",
    "Unlicense": _UNLICENSE,
    "Apache-2.0": _APACHE,
    "MPL-2.0": _MPL,
    **{
        f"{abbrev}-{version}": _GNU.format(title, version)
        for abbrev, title, version, _ in _GNU_LICENSES
    },
}

# The opening lines of each long license's full text.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    **{
        f"{abbrev}-{version}": f"GNU {title} Public License Version {version}, {release_date}"
        for abbrev, title, version, release_date in _GNU_LICENSES
    },
}

TEMPLATES = (
    *(
        Template(spdx_id, family, "notice", f"{prefix} {name}")
        for spdx_id, (family, *names) in _LICENSES.items()
        for name in names
        for prefix in ("Licensed under", "Licensed under the terms of")
    ),
    *(
        Template(spdx_id, FAMILY_BY_LICENSE[spdx_id], form, text)
        for form, texts in (("grant", _GRANTS), ("title", _TITLES))
        for spdx_id, text in texts.items()
    ),
    Template(ALL_RIGHTS_RESERVED, "proprietary", "notice", "All rights reserved"),
)

# At least one of these substrings appears in or near every line of license text.
TRIGGER_KEYWORDS = (
    *("licen", "copyright", "rights", "permission", "redistribut", "unencumbered"),
    *("gpl", "cc by", "cc-by", "creative commons"),
)

# Words that, along with version numbers, distinguish one license from another.
LICENSE_NAME_WORDS = frozenset(
    """affero apache boost bsd cc cc0 eclipse gnu isc lesser mit mozilla unlicense
    agpl bsl epl gpl lgpl mpl nc nd sa noderivatives sharealike""".split()
)

# Words that restrict or negate a license term. Adding or removing one changes the meaning.
RESTRICTION_WORDS = frozenset(
    """academic cannot evil except excluding forbidden military never no non noncommercial nonprofit
    not nuclear only personal prohibited solely unless""".split()
)

# Words that define a grant's rights and obligations. Removing one changes the meaning.
GRANT_WORDS = frozenset(
    """advertising all any binary charge commercial compile copy deal distribute endorse fee free
    granted included limitation merge modification modify must permit permitted publish purpose
    redistribute redistribution reproduce restriction retain sell source sublicense use
    without""".split()
)
