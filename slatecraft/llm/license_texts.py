"""Text templates for detecting common licenses."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    """One text variant of a license. A match must include all of the `required` words."""

    license: str
    category: str
    text: str
    required: str = ""


# Standard grant clauses and file headers prescribed by each license.
_STANDARD_WORDING = (
    LicenseTemplate(
        "MIT",
        PERMISSIVE,
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    LicenseTemplate(
        "ISC",
        PERMISSIVE,
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "BSD",
        PERMISSIVE,
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.""",
    ),
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        "Apache",
    ),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
        "Mozilla",
    ),
    LicenseTemplate(
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate("All-Rights-Reserved", RESTRICTED, "All rights reserved."),
)

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {kind} General Public License as published by the Free Software Foundation,
    either version {version} of the License, or (at your option) any later version."""

# GNU licenses as (identifier, variant, version).
_GNU = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# Creative Commons licenses as (short name, long name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)

# One-line notices that only name a license.
_NOTICES = (
    LicenseTemplate("MIT", PERMISSIVE, "Released under the MIT License", "MIT License"),
    LicenseTemplate("ISC", PERMISSIVE, "Released under the ISC License", "ISC License"),
    LicenseTemplate("BSD", PERMISSIVE, "Released under the BSD License", "BSD License"),
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        "Licensed under the Apache License Version 2.0",
        "Apache 2",
    ),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        "Licensed under the Mozilla Public License 2.0",
        "Mozilla 2",
    ),
    LicenseTemplate("CC0-1.0", PERMISSIVE, "Licensed under CC0 1.0", "CC0"),
)


def _build_gnu_templates(
    identifier: str, variant: str, version: str
) -> list[LicenseTemplate]:
    notice = (
        f"Licensed under the GNU {variant} General Public License, version {version}"
    )
    texts = (_GNU_HEADER.format(kind=variant, version=version), notice)
    return [
        LicenseTemplate(identifier, COPYLEFT, text, f"GNU {variant} {version}")
        for text in texts
    ]


def _build_creative_commons_templates(
    short_name: str, long_name: str, category: str
) -> list[LicenseTemplate]:
    names = (f"CC {short_name}", f"Creative Commons {long_name}")
    identifier = f"CC-{short_name}-4.0"
    return [
        LicenseTemplate(identifier, category, f"Licensed under {n} 4.0", f"{n} 4")
        for n in names
    ]


TEMPLATES = (
    *_STANDARD_WORDING,
    *_NOTICES,
    *(template for row in _GNU for template in _build_gnu_templates(*row)),
    *(
        template
        for row in _CREATIVE_COMMONS
        for template in _build_creative_commons_templates(*row)
    ),
)
