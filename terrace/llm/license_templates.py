"""Texts by which common licenses are declared: short statements, notices and whole licenses.

The openings of notices are listed too, for documents that hold no more. Those of the BSD licenses are the
same, so an opening alone is reported as ``BSD``.
"""

from importlib.resources import files


def gnu_notices(license: str, version: str) -> list[str]:
    """The notice of a GNU license in its usual wordings, each whole and up to the version."""
    texts = []
    for work in ("program", "library"):
        opening = (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   f"{license} as published by the Free Software Foundation, either version {version} of the License, "
                   "or (at your option) any later version.")
        rest = (f" This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
                "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
                f"{license} for more details. You should have received a copy of the GNU {license} along with this "
                f"{work}. If not, ")
        texts += [opening, opening + rest + "see <https://www.gnu.org/licenses/>.",
                  opening + rest + "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, "
                  "Boston, MA 02110-1301 USA."]
    return texts


LICENSE_TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 *gnu_notices("Affero General Public License", "3")],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                *gnu_notices("General Public License", "2")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                *gnu_notices("General Public License", "3")],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.0": gnu_notices("Library General Public License", "2"),
    "LGPL-2.1": gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 *gnu_notices("Lesser General Public License", "3")],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
}

LICENSE_TEXTS = {file.name.removesuffix(".txt"): file.read_text("utf-8")
                 for file in sorted(files("terrace.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)}
for _name, _text in LICENSE_TEXTS.items():
    LICENSE_TEMPLATES.setdefault(_name, []).append(_text)
