"""Templates of the standard wording used to grant or reference each licence family."""

UNKNOWN = "unknown"


def _notice_templates(*names: str) -> list[str]:
    prefixes = ("Licensed under", "Released under", "Distributed under the terms of")
    return [f"{prefix} {name}." for name in names for prefix in prefixes]


def _spdx_templates(*identifiers: str) -> list[str]:
    return [f"SPDX-License-Identifier: {identifier}" for identifier in identifiers]


def _gnu_templates(name: str, short_name: str, *versions: str) -> list[str]:
    return [
        *_notice_templates(
            f"the GNU {name}", f"the GNU {name}, version {versions[-1][0]}"
        ),
        *_notice_templates(
            f"the {short_name}", *[f"{short_name}v{version[0]}" for version in versions]
        ),
        *_spdx_templates(*[f"{short_name}-{version}" for version in versions]),
        f"You can redistribute it and/or modify it under the terms of the GNU {name} as published "
        "by the Free Software Foundation.",
        f"You should have received a copy of the GNU {name} along with this program.",
        f"See the GNU {name} for more details.",
    ]


def _creative_commons_templates(*variants: tuple[str, str]) -> list[str]:
    return [
        text
        for code, name in variants
        for text in (
            *_notice_templates(
                f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License"
            ),
            *_spdx_templates(f"CC-{code}-4.0"),
            f"https://creativecommons.org/licenses/{code.lower()}/4.0/",
        )
    ]


# Notices, identifiers and characteristic sentences of the public licence texts, by family.
TEMPLATES = {
    "MIT": [
        *_notice_templates("the MIT License"),
        *_spdx_templates("MIT"),
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "Apache": [
        *_notice_templates("the Apache License, Version 2.0", "the Apache 2.0 license"),
        *_spdx_templates("Apache-2.0"),
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.',
    ],
    "BSD": [
        *_notice_templates(
            "the BSD License", "the BSD 3-Clause License", "the 2-clause BSD license"
        ),
        *_spdx_templates("BSD-2-Clause", "BSD-3-Clause"),
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ],
    "ISC": [
        *_notice_templates("the ISC License"),
        *_spdx_templates("ISC"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ],
    "MPL": [
        *_notice_templates("the Mozilla Public License 2.0", "the MPL 2.0"),
        *_spdx_templates("MPL-2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "GPL": _gnu_templates("General Public License", "GPL", "2.0", "3.0"),
    "LGPL": _gnu_templates("Lesser General Public License", "LGPL", "2.1", "3.0"),
    "AGPL": _gnu_templates("Affero General Public License", "AGPL", "3.0"),
    "CC-BY": _creative_commons_templates(("BY", "Attribution")),
    "CC-BY-SA": _creative_commons_templates(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _creative_commons_templates(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _creative_commons_templates(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": [
        *_notice_templates("CC0 1.0", "the Unlicense"),
        *_spdx_templates("CC0-1.0", "Unlicense"),
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}
