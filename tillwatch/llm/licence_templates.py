"""Notice templates and hard negatives for training the licence family classifier."""

from typing import NamedTuple

PROPRIETARY = "proprietary"


class Template(NamedTuple):
    """An example licence notice, labelled with its licence family."""

    family: str
    text: str


# Common opening phrases of short notices.
NOTICE_PREFIXES = (
    "Licensed under",
    "Licensed under the",
    "Released under the",
    "Available under the",
    "Published under a",
    "Distributed under the terms of the",
    "This work is licensed under a",
)

# Licence names and aliases used in short notices, by family.
_NAMES = {
    "AGPL": ("GNU Affero General Public License", "AGPL", "AGPLv3"),
    "Apache": ("Apache License", "Apache License, Version 2.0", "Apache 2.0"),
    "BSD": ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License"),
    "CC-BY": (
        "CC BY",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "LGPL": ("GNU Lesser General Public License", "LGPL", "LGPLv3"),
    "MIT": ("MIT License", "MIT Licence"),
    "MPL": ("Mozilla Public License", "MPL 2.0"),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}

# The opening sentences of each family's standard notice, as its publisher recommends them.
_NOTICES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

TEMPLATES = (
    *(
        Template(family, f"{prefix} {name}")
        for family, names in _NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
    *(Template(family, text) for family, texts in _NOTICES.items() for text in texts),
)

# Sentences that share words with notices but grant none of these licences.
HARD_NEGATIVES = (
    *(
        f"{prefix} {suffix}"
        for prefix in NOTICE_PREFIXES
        for suffix in ("law", "house license", "version 2.0")
    ),
    "The museum is open to the general public, free of charge.",
    "They studied at MIT and hold a license to teach.",
    "The Apache web server runs on GNU and BSD systems.",
    "A creative use of the commons needs no permission.",
    "All seats are reserved, and the rights of guests are protected.",
    "Copyright law is hard on this program and its source code.",
    "Please cc the team on the attribution report.",
)
