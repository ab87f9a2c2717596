"""Default license texts and notices for license scanning."""

from dataclasses import dataclass
from importlib import resources


@dataclass(frozen=True)
class Template:
    """One wording of a license. Words in [[double brackets]] distinguish it from similar licenses and must all match."""

    license: str
    kind: str
    text: str


# Common one-line notices, keyed by SPDX identifier.
NOTICES = {
    "All-Rights-Reserved": ["[[All rights reserved]]."],
    "Apache-2.0": [
        "Licensed under the [[Apache]] License, Version [[2.0]].",
        "under the [[Apache 2.0]] license",
    ],
    "BSD-2-Clause": ["Licensed under the [[BSD 2-Clause]] License."],
    "BSD-3-Clause": ["Licensed under the [[BSD 3-Clause]] License."],
    "CC0-1.0": [
        "Dedicated to the public domain under [[CC0]] 1.0.",
        "Licensed under [[CC0]] 1.0.",
    ],
    "AGPL-3.0": [
        "licensed under the [[GNU Affero]] General Public License, version [[3]]."
    ],
    "GPL-2.0": ["licensed under the [[GNU General]] Public License, version [[2]]."],
    "GPL-3.0": ["licensed under the [[GNU General]] Public License, version [[3]]."],
    "ISC": ["Released under the [[ISC License]]."],
    "LGPL-2.1": [
        "licensed under the [[GNU Lesser]] General Public License, version [[2.1]]."
    ],
    "LGPL-3.0": [
        "licensed under the [[GNU Lesser]] General Public License, version [[3]]."
    ],
    "MIT": [
        "Released under the [[MIT License]].",
        "Licensed under the [[MIT License]].",
    ],
    "MPL-2.0": ["Licensed under the [[Mozilla]] Public License, version [[2.0]]."],
}

# Creative Commons license names, keyed by abbreviation.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def default_templates() -> list[Template]:
    """Return the built-in notices, their SPDX tags, and the full texts or standard headers in ``license_texts``."""
    notices = NOTICES | {
        f"CC-{abbrev}-4.0": [
            f"Licensed under [[CC {abbrev} 4.0]].",
            f"Creative Commons [[{name} 4.0]] International",
        ]
        for abbrev, name in CREATIVE_COMMONS.items()
    }
    files = sorted(
        resources.files(__package__).joinpath("license_texts").iterdir(),
        key=lambda file: file.name,
    )
    spdx_ids = [name for name in notices if name != "All-Rights-Reserved"]
    return [
        *(
            Template(name, "notice", text)
            for name, texts in notices.items()
            for text in texts
        ),
        *(
            Template(name, "tag", f"[[SPDX-License-Identifier: {name}]]")
            for name in spdx_ids
        ),
        *(
            Template(file.name.removesuffix(".txt"), "text", file.read_text("utf-8"))
            for file in files
        ),
    ]
