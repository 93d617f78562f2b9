"""Text templates for detecting common licenses.

In the markup, ``[...]`` is optional, ``(...|...)`` is an alternation, and ``<name:n>`` is a
wildcard for 1 to n words. All other words are required. Case, punctuation and layout are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

# Confidence that a text is under the matched license, by template kind.
EVIDENCE_WEIGHTS = {"mention": 0.5, "notice": 0.9, "text": 1.0}


@dataclass(frozen=True)
class LicenseTemplate:
    """A ``markup`` pattern for the license ``label``; ``kind`` is a key of ``EVIDENCE_WEIGHTS``."""

    label: str
    kind: str
    markup: str


GRANT_MARKUP = "(licensed|licenced|released|distributed|available|published) under [the terms of] [the|a]"
LICENSE_MARKUP = "(license|licence)"

# Published license texts and standard headers.
MIT_TEXT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of <work:12> to
    deal in the <work:2> without restriction, including without limitation the rights to use, copy,
    modify, merge, publish, distribute, sublicense, and/or sell copies of the <work:2>, and to
    permit persons to whom the <work:2> (is|are) furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice [including the next
    paragraph] shall be included in all copies or substantial portions of the <work:2>. The
    <work:2> (is|are) provided "as is", without warranty of any kind, express or implied, including
    but not limited to the warranties of merchantability, fitness for a particular purpose and
    (noninfringement|non-infringement). In no event shall <holder:12> be liable for any claim,
    damages or other liability, whether in an action of contract, tort or otherwise, arising from,
    out of or in connection with the <work:2> or the use or other dealings in the <work:1>.
"""
ISC_TEXT = """
    Permission to use, copy, modify, and [or] distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies. The software is provided "as is" and <holder:12>
    (disclaims|disclaim) all warranties with regard to this software
"""
BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: [<bullet:1>] Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    [<bullet:1>] Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution.
"""
BSD_ENDORSEMENT = """
    [<bullet:1>] (Neither the (name|names) of <holder:20> may|The name of <holder:12> may not) be
    used to endorse or promote products derived from this software without specific prior written
    permission.
"""
BSD_DISCLAIMER = """
    This software is provided [by <holder:12>] "as is" and any (express|expressed) or implied
    warranties, including, but not limited to, the implied warranties of merchantability and
    fitness for a particular purpose are disclaimed.
"""
APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0, the "License"; you may not use <work:4> except
    in compliance with the License. You may obtain a copy of the License at
"""
APACHE_TITLE = """
    Apache License, Version 2.0, January 2004 [<address:8>]
    Terms and conditions for use, reproduction, and distribution
"""
GNU_HEADER = """
    free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
    published by the Free Software Foundation, [either] version {version} [of the License]
    [or, at your option, any later version]
"""
GNU_TITLE = """
    GNU {name}, Version {version}, <date:3> Copyright <holder:30> Everyone is permitted to copy and
    distribute verbatim copies of this license document, but changing it is not allowed.
"""
MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
"""
UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

# Each GNU license's abbreviation, name and versions.
GNU_LICENSES = (
    ("gpl", "General Public License", ("2.0", "3.0")),
    ("lgpl", "(Lesser|Library) General Public License", ("2.1", "3.0")),
    ("agpl", "Affero General Public License", ("3.0",)),
)
# Creative Commons license elements, their combinations and the published versions.
CC_ELEMENTS = {
    "by": "(by|attribution)",
    "nc": "(nc|noncommercial|non-commercial)",
    "sa": "(sa|sharealike|share-alike)",
    "nd": "(nd|noderivatives|noderivs|no-derivatives)",
}
CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = "1.0|2.0|2.5|3.0|4.0"


def _build_gnu_templates() -> list[LicenseTemplate]:
    templates = []
    for abbrev, name, versions in GNU_LICENSES:
        for version_number in versions:
            label = f"{abbrev}-{version_number}"
            version = version_number.replace(".0", " [0]")
            name_markup = f"({name}|{abbrev}) ([version|v] {version}|v{version})|{abbrev}v{version}"
            templates += [
                LicenseTemplate(
                    label, "notice", f"{GRANT_MARKUP} [GNU] ({name_markup})"
                ),
                LicenseTemplate(
                    label, "text", GNU_HEADER.format(name=name, version=version)
                ),
                LicenseTemplate(
                    label, "text", GNU_TITLE.format(name=name, version=version)
                ),
            ]
    return templates


def _build_cc_template(code: str) -> LicenseTemplate:
    elements = " ".join(CC_ELEMENTS[element] for element in code.split("-"))
    markup = f"(CC|Creative Commons) {elements} ({CC_VERSIONS}|{LICENSE_MARKUP})"
    return LicenseTemplate(f"cc-{code}", "notice", markup)


TEMPLATES = (
    LicenseTemplate("mit", "mention", "MIT License"),
    LicenseTemplate("apache", "mention", "Apache License"),
    LicenseTemplate("gpl", "mention", "General Public License"),
    LicenseTemplate("mit", "notice", f"{GRANT_MARKUP} MIT {LICENSE_MARKUP}"),
    LicenseTemplate("mit", "text", MIT_TEXT),
    LicenseTemplate(
        "apache-2.0",
        "notice",
        f"{GRANT_MARKUP} Apache [{LICENSE_MARKUP}] ([version|v] 2|v2) [0]",
    ),
    LicenseTemplate("apache-2.0", "text", APACHE_HEADER),
    LicenseTemplate("apache-2.0", "text", APACHE_TITLE),
    LicenseTemplate("bsd-2-clause", "text", BSD_CONDITIONS + BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-clause", "text", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER
    ),
    LicenseTemplate("isc", "text", ISC_TEXT),
    LicenseTemplate("mpl-2.0", "text", MOZILLA_HEADER),
    LicenseTemplate("unlicense", "text", UNLICENSE_OPENING),
    *_build_gnu_templates(),
    *map(_build_cc_template, CC_LICENSES),
    LicenseTemplate(
        "cc0", "notice", f"(CC0|Creative Commons Zero) (1.0|v1.0|{LICENSE_MARKUP})"
    ),
    LicenseTemplate("all-rights-reserved", "notice", "All rights reserved"),
)
