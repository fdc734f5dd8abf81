"""License notice templates used for license detection."""

from dataclasses import dataclass

# License categories, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a license notice, with the license's SPDX identifier and category."""

    license: str
    terms: str
    text: str


# Commonly cited license titles, keyed by (SPDX identifier, category).
_TITLES = {
    ("MIT", "permissive"): "MIT License",
    ("ISC", "permissive"): "ISC License",
    ("Apache-2.0", "permissive"): "Apache License, Version 2.0",
    ("BSD-2-Clause", "permissive"): "BSD 2-Clause License",
    ("BSD-3-Clause", "permissive"): "BSD 3-Clause License",
    ("MPL-2.0", "copyleft"): "Mozilla Public License, v. 2.0",
    ("GPL-2.0", "copyleft"): "GNU General Public License, version 2",
    ("GPL-3.0", "copyleft"): "GNU General Public License, version 3",
    ("LGPL-3.0", "copyleft"): "GNU Lesser General Public License, version 3",
    ("AGPL-3.0", "copyleft"): "GNU Affero General Public License, version 3",
    ("GFDL-1.3", "copyleft"): "GNU Free Documentation License, Version 1.3",
    ("CC0-1.0", "public-domain"): "CC0 1.0 Universal",
    ("CC-BY-4.0", "permissive"): "Creative Commons Attribution 4.0",
    ("CC-BY-SA-4.0", "copyleft"): "Creative Commons Attribution-ShareAlike 4.0",
    (
        "CC-BY-ND-4.0",
        "no-derivatives",
    ): "Creative Commons Attribution-NoDerivatives 4.0",
    (
        "CC-BY-NC-4.0",
        "non-commercial",
    ): "Creative Commons Attribution-NonCommercial 4.0",
    ("CC-BY-NC-SA-4.0", "non-commercial"): (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"
    ),
    ("CC-BY-NC-ND-4.0", "non-commercial"): (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"
    ),
}

# Format strings for citing a license by title or SPDX identifier.
_CITATIONS = (
    "under the {title}",
    "under a {title}",
    "under the terms of the {title}",
    "licensed under {name}",
    "SPDX-License-Identifier: {name}",
)

# Grant clauses, in their official wording, for licenses that are usually quoted in full.
_GRANTS = (
    LicenseTemplate("Proprietary", "reserved", "All rights reserved."),
    LicenseTemplate(
        "MIT",
        "permissive",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        """nor the names of its contributors may be used to endorse or promote products derived from
        this software without specific prior written permission.""",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        LicenseTemplate(
            f"{family}-{float(version)}",
            "copyleft",
            f"""is free software: you can redistribute it and/or modify it under the terms of the
            GNU {variant} General Public License as published by the Free Software Foundation, either
            version {version} of the License, or (at your option) any later version.""",
        )
        for family, variant, version in (
            ("GPL", "", "2"),
            ("GPL", "", "3"),
            ("LGPL", "Lesser", "2.1"),
            ("LGPL", "Lesser", "3"),
            ("AGPL", "Affero", "3"),
        )
    ),
)

DEFAULT_TEMPLATES = _GRANTS + tuple(
    LicenseTemplate(spdx_id, terms, citation.format(name=spdx_id, title=title))
    for (spdx_id, terms), title in _TITLES.items()
    for citation in _CITATIONS
)
