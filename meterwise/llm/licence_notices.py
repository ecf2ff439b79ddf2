"""Wordings of licence notices, in lower-case words without punctuation."""

#: Phrases that name a licence by themselves.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, wording of the notice, and the phrases that must stand in it.
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files",
        ["permission is hereby granted free of charge", "associated documentation files"],
    ),
    ("apache-2", "licensed under the apache license version 2 0", ["apache license version 2"]),
    ("gpl-2", "licensed under the gnu general public license version 2", ["gnu general public license", "version 2"]),
    ("gpl-3", "licensed under the gnu general public license version 3", ["gnu general public license", "version 3"]),
    (
        "gpl-2",
        "under the terms of the gnu general public license as published by the free software foundation"
        " either version 2 of the license",
        ["gnu general public license", "either version 2 of the license"],
    ),
    (
        "gpl-3",
        "under the terms of the gnu general public license as published by the free software foundation"
        " either version 3 of the license",
        ["gnu general public license", "either version 3 of the license"],
    ),
    ("lgpl", "under the terms of the gnu lesser general public license", ["gnu lesser general public license"]),
    ("agpl-3", "under the terms of the gnu affero general public license", ["gnu affero general public license"]),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
        ["redistribution and use in source and binary forms", "following conditions are met"],
    ),
    (
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        ["mozilla public license"],
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee"
        " is hereby granted",
        ["permission to use copy modify and or distribute this software"],
    ),
    ("cc-by", "licensed under cc by 4 0", ["cc by 4 0"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["unencumbered software"]),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without limitation"
        " the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to"
        " permit persons to whom the software is furnished to do so subject to the following conditions the above"
        " copyright notice and this permission notice shall be included in all copies or substantial portions of the"
        " software the software is provided as is without warranty of any kind express or implied including but not"
        " limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event"
        " shall the authors or copyright holders be liable for any claim damages or other liability whether in an action"
        " of contract tort or otherwise arising from out of or in connection with the software or the use or other"
        " dealings in the software",
        ["to deal in the software without restriction", "without warranty of any kind"],
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies the software"
        " is provided as is and the author disclaims all warranties with regard to this software including all implied"
        " warranties of merchantability and fitness in no event shall the author be liable for any special direct"
        " indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether"
        " in an action of contract negligence or other tortious action arising out of or in connection with the use or"
        " performance of this software",
        ["this permission notice appear in all copies", "the author disclaims all warranties"],
    ),
    (
        "bsd",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following"
        " disclaimer redistributions in binary form must reproduce the above copyright notice this list of conditions and"
        " the following disclaimer in the documentation and or other materials provided with the distribution",
        ["must retain the above copyright notice", "must reproduce the above copyright notice"],
    ),
    (
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors be held"
        " liable for any damages arising from the use of this software permission is granted to anyone to use this"
        " software for any purpose including commercial applications and to alter it and redistribute it freely subject"
        " to the following restrictions",
        ["permission is granted to anyone to use this software"],
    ),
]

#: Identifiers that follow "SPDX-License-Identifier:" in source files, and their labels.
SPDX_IDENTIFIERS = {
    "AGPL-3.0": "agpl-3",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "CC-BY-4.0": "cc-by",
    "CC-BY-NC-4.0": "cc-by-nc",
    "CC-BY-SA-4.0": "cc-by-sa",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL-2.1": "lgpl",
    "LGPL-3.0": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}
