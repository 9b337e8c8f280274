"""Templates for detecting common licenses: short notices and excerpts from the standard license texts."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license name (its SPDX identifier, if it has one) and a reference text to match."""

    license: str
    text: str


_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# Maps each GNU license identifier to its full name and version.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_NOTICE_FORMATS = (
    "{name}, version {version}",
    """you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software
    Foundation, either version {version} of the License, or (at your option) any later version.""",
)

# Maps each Creative Commons license code to its full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    Template("All-Rights-Reserved", "All rights reserved."),
    Template("MIT", "under the MIT License"),
    Template(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template("Apache-2.0", "Apache License, Version 2.0"),
    Template("MPL-2.0", "Mozilla Public License, v. 2.0"),
    Template("MPL-2.0", "Mozilla Public License, Version 2.0"),
    Template("BSD-2-Clause", "BSD 2-Clause License"),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template("BSD-3-Clause", "BSD 3-Clause License"),
    Template(
        "BSD-3-Clause",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    ),
    Template(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("CC0-1.0", "CC0 1.0 Universal"),
    *(
        Template(license_id, notice_format.format(name=name, version=version))
        for license_id, (name, version) in _GNU_LICENSES.items()
        for notice_format in _GNU_NOTICE_FORMATS
    ),
    *(
        Template(f"CC-{code}-{version}", f"{name} {version}")
        for code, full_name in _CREATIVE_COMMONS.items()
        for name in (f"CC {code}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
)
