"""Names and standard notices of common licences. Square brackets mark the key phrases required for a match."""

from typing import NamedTuple


class Template(NamedTuple):
    """Licence wording and the ``label`` assigned to texts that match it. Matching ignores case and punctuation."""

    label: str
    text: str


# Name-only mentions of the four most common licence families.
NAME_TEMPLATES = (
    Template("gpl", "[GNU General Public License]"),
    Template("apache", "[Apache License]"),
    Template("cc-by", "[CC BY]"),
    Template("mit", "[MIT License]"),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the [GNU {} License] as "
    "published by the Free Software Foundation, either [version {}] of the License, or (at your option) any later "
    "version"
)
_GNU_LICENCES = {
    "gpl-2.0": ("General Public", "2"),
    "gpl-3.0": ("General Public", "3"),
    "lgpl-2.1": ("Lesser General Public", "2.1"),
    "lgpl-3.0": ("Lesser General Public", "3"),
    "agpl-3.0": ("Affero General Public", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Each licence's recommended notice or opening text.
NOTICE_TEMPLATES = (
    *(
        Template(label, _GNU_NOTICE.format(*name_and_version))
        for label, name_and_version in _GNU_LICENCES.items()
    ),
    *(
        Template(f"cc-{terms}", f"licensed under [CC {terms}] 4.0")
        for terms in _CREATIVE_COMMONS_TERMS
    ),
    *(
        Template(
            f"cc-{terms}",
            f"This work is licensed under a [Creative Commons {name}] 4.0 International License",
        )
        for terms, name in ({"by": "Attribution"} | _CREATIVE_COMMONS_TERMS).items()
    ),
    Template("cc0-1.0", "This work is marked with [CC0 1.0] Universal"),
    Template(
        "apache-2.0",
        'Licensed under the [Apache License], Version [2.0] (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), [to deal in the Software without restriction]',
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted provided] "
        "that the following conditions are met",
    ),
    Template(
        "bsd-3-clause",
        "[Neither the name of] the copyright holder nor the names of its contributors [may be used to endorse or "
        "promote products] derived from this software without specific prior written permission",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee is "
        "hereby granted]",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the [GNU Free "
        "Documentation License]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("all-rights-reserved", "Copyright (c) [All rights reserved]"),
)

# Machine-readable SPDX tags used in source files.
SPDX_TEMPLATES = tuple(
    Template(label, f"[SPDX-License-Identifier: {label}]")
    for label in (
        *_GNU_LICENCES,
        "apache-2.0",
        "mit",
        "bsd-2-clause",
        "bsd-3-clause",
        "isc",
        "mpl-2.0",
        "unlicense",
    )
)

TEMPLATES = (*NAME_TEMPLATES, *NOTICE_TEMPLATES, *SPDX_TEMPLATES)
