"""Common license notice texts, keyed by SPDX identifier.

Licenses in the same family differ by only a word or two, so a missing variant would be
misclassified as the most similar one. The GNU and Creative Commons variants are therefore
generated from templates.
"""

_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}
_CC_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-{nd}",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-{nd}",
    "BY-SA": "Attribution-ShareAlike",
}
# Maps each version to its scope and its spelling of the ND term.
_CC_VERSIONS = {
    "3.0": ("Unported", "NoDerivs"),
    "4.0": ("International", "NoDerivatives"),
}

_NOTICE_TEXTS = {
    **{
        spdx_id: [
            f"licensed under the GNU {variant} Public License, version {version}",
            f"you can redistribute it and/or modify it under the terms of the GNU {variant} Public "
            "License as published by the Free Software Foundation, "
            f"either version {version} of the License",
        ]
        for spdx_id, (variant, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-{version}": [
            f"under CC {terms} {version}",
            f"Creative Commons {title.format(nd=nd)} {version} {scope} License",
        ]
        for terms, title in _CC_TERMS.items()
        for version, (scope, nd) in _CC_VERSIONS.items()
    },
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
    ],
    "BSD-2-Clause": [],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission",
    ],
    "CC0-1.0": [
        "CC0 1.0 Universal Public Domain Dedication",
    ],
    "EPL-1.0": [
        "made available under the terms of the Eclipse Public License v1.0",
    ],
    "EPL-2.0": [
        "made available under the terms of the Eclipse Public License 2.0",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ],
    "LicenseRef-All-Rights-Reserved": [
        "All rights reserved",
    ],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain",
    ],
}

NOTICES = {
    spdx_id: [*texts, f"SPDX-License-Identifier: {spdx_id}"]
    for spdx_id, texts in _NOTICE_TEXTS.items()
}
