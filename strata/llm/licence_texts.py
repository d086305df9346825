"""Notices by which texts state their licence, by SPDX identifier.

The wordings are those that the licences themselves or common practice give for notices. Double
brackets enclose the words that tell a notice from similar ones of other licences: names and versions.
Short notices are made of the names of a licence and the usual phrases around them.
"""

import re

#: Names that licences go by. Case, punctuation and the spelling "licence" make no difference.
NAMES = {
    "MIT": ("MIT License", "MIT open source license", "Expat License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache Software License 2.0",
                   "Apache-2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License",
                     "Revised BSD License"),
    "ISC": ("ISC License",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL v2", "GNU GPLv2",
                "GPLv2 License", "GPL version 2", "GPL-2.0 License"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL v3", "GNU GPLv3",
                "GPLv3 License", "GPL version 3", "GPL-3.0 License"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPL version 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "LGPL version 3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3", "AGPL version 3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons Zero 1.0"),
    "Unlicense": ("Unlicense",),
}
#: Phrases before a name, with and without an article.
PHRASES = ("licensed under", "released under", "distributed under", "available under", "published under", "provided under",
           "terms of", "covered by")
#: Words that rule a licence out although its notice is there: the BSD licences share their opening.
RULED_OUT_BY = {"BSD-2-Clause": r"\b(endorse or promote products|all advertising materials)\b"}

def _short_notices() -> list[tuple[str, str]]:
    """Phrases with names. Those of four words are too few for a shingle, so they begin with the usual "is"."""
    made = [(licence, phrase, f"{article}{name}") for licence, names in NAMES.items() for name in names
            for phrase in PHRASES for article in ("the ", "a ", "")]
    words = lambda notice: len(re.findall(r"[^\W_]+", notice))
    notices = [(licence, f"{phrase} {name}" if words(f"{phrase} {name}") > 4 else f"is {phrase} {name}")
               for licence, phrase, name in made]
    # All words count as naming ones: parts of a short notice also occur far apart in texts about other licences.
    return [(licence, f"[[{notice}]]") for licence, notice in notices if words(notice) > 4]


NOTICES = (
    *_short_notices(),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to [[deal in the Software]] without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "[[subject to the following conditions]]:"),
    ("Apache-2.0", "Licensed under the [[Apache License, Version 2.0]] (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the [[GNU "
                "General Public License]] as published by the Free Software Foundation, either [[version 3]] of the "
                "License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the [[GNU "
                "General Public License]] as published by the Free Software Foundation; either [[version 2]] of the "
                "License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the [[GNU "
                 "Affero General Public License]] as published by the Free Software Foundation, either [[version 3]] "
                 "of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the [[GNU "
                 "Lesser General Public License]] as published by the Free Software Foundation, either [[version 3]] "
                 "of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the [[GNU "
                 "Lesser General Public License]] as published by the Free Software Foundation; either [[version 2.1]] "
                 "of the License, or (at your option) any later version."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the [[GNU "
                 "Library General Public License]] as published by the Free Software Foundation; either [[version 2]] "
                 "of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-3-Clause", "the names of its contributors may be used to [[endorse or promote products]] derived from this "
                     "software without specific prior written permission"),
    ("BSD-4-Clause", "[[All advertising materials]] mentioning features or use of this software must display the "
                     "following acknowledgement"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]."),
)
