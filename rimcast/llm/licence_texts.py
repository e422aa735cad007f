"""Training data for the licence classifier: public licence names, standard wording and hard negatives."""

# Common aliases for each licence family, without distinguishing versions.
LICENCE_NAMES = {
    "MIT": ("MIT License", "MIT", "Expat", "MIT/X11 License"),
    "Apache": ("Apache License", "Apache", "Apache Software License"),
    "BSD": (
        "BSD License",
        "BSD",
        "BSD-3-Clause",
        "3-clause BSD license",
        "BSD-style license",
    ),
    "ISC": ("ISC License", "ISC"),
    "GPL": (
        "GNU General Public License",
        "GPL",
        "GNU GPL",
        "GPL-2.0-only",
        "GPL-3.0-or-later",
        "GPL license",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "LGPL",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1-or-later",
    ),
    "AGPL": ("GNU Affero General Public License", "AGPL", "GNU AGPL", "AGPL-3.0-only"),
    "MPL": ("Mozilla Public License", "MPL"),
    "CC-BY": (
        "CC BY",
        "CC BY license",
        "Creative Commons Attribution",
        "Creative Commons Attribution 4.0 License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA license",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "Creative Commons Attribution Non-Commercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ),
    "public-domain": (
        "CC0",
        "CC0 1.0 Universal",
        "Creative Commons Zero",
        "Unlicense",
        "Public Domain",
    ),
}

# Templates for synthetic names that represent licences outside the known families. %s is a random word.
OTHER_NAME_TEMPLATES = (
    "%s",
    "%s-2.0",
    "%s 1.1",
    "%s License",
    "%s License, Version 1.0",
    "%s Software License",
    "%s Public License",
    "%s Source License",
    "Open %s License",
    "GNU %s License",
    "%s End User License Agreement",
    "%s Data Agreement",
)

# Templates for sentences that grant a licence. %s is the licence name.
GRANT_TEMPLATES = (
    "License: %s",
    '"license": "%s",',
    "SPDX-License-Identifier: %s",
    "Copyright 2020 Example Ltd. SPDX-License-Identifier: %s",
    "License :: OSI Approved :: %s",
    "Except where otherwise noted, content on this site is licensed under a %s.",
    "You may use, share and adapt these pages under %s.",
    "Anyone can redistribute it under the %s.",
    "This is an open access article distributed under the %s, which permits reuse.",
    "Use of this source code is governed by a %s that can be found in the LICENSE file.",
    "These examples are governed by the %s.",
    "This document is subject to the %s.",
    "All use is subject to the terms of the %s.",
    "The fonts are covered by the %s.",
    "Everything here is covered by a %s.",
    "You may not use this file except under the %s.",
    "The package is %s licensed.",
    "Our code is %s-licensed.",
    "%s licensed.",
    "Image by Jo Example, %s",
    "Photo by Sam Sample / %s",
    "Photo: Jo Example (%s)",
    "Cover photo by the author, %s",
    "Picture credit: the museum, %s",
    "© Example Ltd., %s",
    "Source code: %s",
    "Text and data: %s",
)

# Sentence fragments used to generate additional grants and negated grants.
SUBJECTS = (
    "",
    "",
    "",
    "This work is",
    "This project is",
    "The software is",
    "These files are",
    "Our logo is",
    "The manual was",
    "All content is",
    "The dataset is",
    "Please note that the artwork is",
    "It is",
    "The library was",
)
VERBS = (
    "licensed",
    "released",
    "distributed",
    "available",
    "made available",
    "published",
    "provided",
    "shared",
    "placed",
    "issued",
    "open source",
    "supplied to you",
    "free to use",
)
ARTICLES = ("", "", "the", "the", "the", "a", "the terms of the")
ENDINGS = (
    ".",
    ".",
    ".",
    "",
    "; see the file COPYING for details.",
    " at this time.",
    " in any country.",
)
NEGATIONS = ("not", "not", "not", "never", "no longer")

# Templates for sentences that grant two licences at once.
MULTI_LICENCE_TEMPLATES = (
    "SPDX-License-Identifier: %s OR %s",
    "License: %s and %s",
    "Dual licensed under the %s and the %s.",
    "You may use it under either %s or %s, at your option.",
    "Available under the %s or the %s.",
    "Code is under the %s, and pictures under %s.",
)

# Templates for synthetic sentences that mention a licence without granting it.
MENTION_TEMPLATES = (
    "%s",
    "%s.",
    "(%s)",
    "The %s",
    "A %s",
    "On the %s",
    "... and the %s",
    "... or %s",
    "What is the %s?",
    "It isn't distributed under the terms of the %s.",
    "Such code cannot be put under the %s.",
    "Trademarks are not covered by the %s.",
    "We do not accept code under the %s.",
    "The talk explains the history of the %s and its critics.",
    "Many companies avoid the %s.",
    "Lawyers disagree about whether the %s is a contract.",
    "Our terms are not compatible with the %s.",
    "Unlike the %s, it is short.",
    "The %s is popular among developers, a poll found.",
    "Read more on the difference between %s and other licenses in our blog.",
    "A court ruled on the %s last year.",
    "Choose a free software license, such as the %s.",
)

# Passages from the standard texts and notices of each family.
PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by '
        "Sections 1 through 9 of this document.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{LICENCE_NAMES[family][0]} as published by the Free Software Foundation, either version 3 of the License, or "
            "(at your option) any later version.",
            f"You should have received a copy of the {LICENCE_NAMES[family][0]} along with this program.",
            preamble,
        )
        for family, preamble in {
            "GPL": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
            "LGPL": "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
            "version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
            "AGPL": "The GNU Affero General Public License is a free, copyleft license for software and other kinds "
            "of works, specifically designed to ensure cooperation with the community",
        }.items()
    },
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may '
        "not use this file except in compliance with the License.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and "
        "surrenders all of Affirmer's Copyright and Related Rights",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Synthetic clauses that could appear in the body of any licence.
CLAUSES = (
    "Your rights under this License end if you break its terms.",
    "This License applies to every work that carries a notice saying so.",
    "Subject to the terms and conditions of this License, the Licensor grants you a worldwide, royalty-free right.",
    "You must give every recipient a copy of this License.",
    "If any provision of this License is held to be unenforceable, the rest stays in force.",
    "Nothing in this License permits you to use the Licensor's trademarks.",
    "By copying or modifying the work you accept this License.",
    "You may distribute modified versions only under the terms of this License.",
    "The steward may publish revised versions of this License from time to time.",
    "Sublicensing is void except as expressly provided by this License.",
)

# Synthetic sentences that use licence vocabulary but grant no licence.
HARD_NEGATIVES = (
    "She renewed her driving license before the trip.",
    "The restaurant is licensed to sell wine under the terms of a city permit.",
    "The engine was built under license in another country.",
    "He studied at MIT and later worked for a software company.",
    "The Apache web server writes its log to this file.",
    "The Apache fought to keep their land and rights.",
    "All seats are reserved for members, and all rights of way must be kept free.",
    "The general public is admitted free of charge.",
    "Version 2.0 of the program was released under pressure, and version 3.0 came later.",
    "Send a copy by CC to the authors by 4.0 hours before noon.",
    "Planning permission was granted, provided that the conditions are met.",
    "The House of Commons praised the creative work of the international foundation.",
    "Mozilla published the source code of a library for BSD and GNU systems.",
    "Register a domain name before the site goes public.",
    "You may obtain a copy of the License at the address below.",
    "See the License for the specific language governing permissions and limitations under the License.",
    'The software is provided "as is", without warranty of any kind, express or implied.',
    "In no event shall the authors be liable for any claim, including but not limited to lost profits.",
    "This program is distributed in the hope that it will be useful.",
    "If not, write to the foundation or see its website for more details.",
    "Copyright law protects the authors of a work against copying.",
    "Questions and contributions are welcome; please read our guide first.",
    "The cat sleeps under the table, and nobody knows why.",
    "It was not easy, but many other people have since done the same.",
)

# Stop words: too common to be informative alone, so they only count in a bigram with a non-stop word.
FILLER_WORDS = tuple(
    "a all an and any are as at be by for in is it may of on or that the this to with you".split()
)

# Grant phrase components: prefixes, words allowed between the prefix and the licence name, and negation cues.
GRANT_PREFIXES = (
    "under",
    "governed by",
    "covered by",
    "subject to",
    "license :",
    "identifier :",
    "licensed as",
    "license is",
)
LINKING_WORDS = tuple(
    "a an the either both dual or and at your option of in terms conditions licenses style modified new revised "
    "simplified permissive open source international unported generic".split()
)
NEGATION_CUES = ("not", "never", "longer", "isn t", "aren t", "wasn t", "cannot", "nor")

# Keywords that start a credit line ending in a licence name, and months that follow the name in a dated licence title.
CREDIT_KEYWORDS = (
    "photo",
    "photograph",
    "image",
    "picture",
    "illustration",
    "music",
    "credit",
    "copyright",
    "©",
)
MONTHS = tuple(
    "january february march april may june july august september october november december".split()
)
