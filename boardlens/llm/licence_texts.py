"""Notices by which works state their licence, and the words that tell licence families apart."""

_GPL_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
               "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_GPL_ONLY = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} version {} "
             "as published by the Free Software Foundation.")
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_CLAUSES = (f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                "and the following disclaimer in the documentation and/or other materials provided with the distribution.")


def _gnu(name: str, version: str, tag: str, title: str) -> tuple[str, ...]:
    dotted = version if "." in version else f"{version}.0"
    return (f"This work is licensed under the GNU {name}, version {version}.",
            f"This program is free software under the GNU {name} version {version} or later.",
            f"Licensed under the GNU {name} v{version}", f"Licensed under the {tag} {version}", f"Licensed under {tag}v{version}",
            f"{tag} version {version} license", f"{tag} version {version} licenses",
            _GPL_HEADER.format(name, version), _GPL_ONLY.format(name, version), f"GNU {name} Version {version}, {title}",
            f"License: {tag}-{dotted}", f"SPDX-License-Identifier: {tag}-{dotted}")


def _creative(name: str, tag: str) -> tuple[str, ...]:
    return (f"Licensed under CC {tag} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.",
            f"To view a copy of this license, visit http://creativecommons.org/licenses/{tag}/4.0/", f"SPDX-License-Identifier: CC-{tag}-4.0")


NOTICES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "This file is made available under the terms of the Apache License 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "Licensed under the Apache License 2.0", "Licensed under Apache 2.0", "License: Apache-2.0", "Apache License Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0"),
    "mit": ("Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "The MIT License (MIT)", "MIT License Copyright (c)", "Licensed under MIT", "Licensed under the MIT", "License: MIT", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "isc": ("Released under the ISC License.", "ISC License Copyright (c)", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    "gpl-3.0": _gnu("General Public License", "3", "GPL", "29 June 2007"),
    "gpl-2.0": _gnu("General Public License", "2", "GPL", "June 1991"),
    "lgpl-3.0": ("This library is licensed under the GNU Lesser General Public License, version 3.",
                 *_gnu("Lesser General Public License", "3", "LGPL", "29 June 2007")),
    "lgpl-2.1": _gnu("Lesser General Public License", "2.1", "LGPL", "February 1999"),
    "lgpl-2.0": _gnu("Library General Public License", "2", "LGPL", "June 1991"),
    "agpl-3.0": _gnu("Affero General Public License", "3", "AGPL", "19 November 2007"),
    "bsd": (_BSD,),
    "bsd-2-clause": ("Released under the BSD 2-Clause License.", "BSD 2-Clause License Copyright (c)", "SPDX-License-Identifier: BSD-2-Clause",
                     f"{_BSD_CLAUSES} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"),
    "bsd-3-clause": ("Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license.",
                     "BSD 3-Clause License Copyright (c)", "SPDX-License-Identifier: BSD-3-Clause",
                     f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse"),
    "mpl-2.0": ("This file is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "epl-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
                "Licensed under the Eclipse Public License v2.0", "SPDX-License-Identifier: EPL-2.0"),
    "bsl-1.0": ("Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL-1.0"),
    "zlib": ("Released under the zlib License.", "SPDX-License-Identifier: Zlib",
             "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
             "and redistribute it freely"),
    "unlicense": ("This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense"),
    "cc-by-4.0": _creative("Attribution", "BY"),
    "cc-by-sa-4.0": _creative("Attribution-ShareAlike", "BY-SA"),
    "cc-by-nc-4.0": _creative("Attribution-NonCommercial", "BY-NC"),
    "cc-by-nd-4.0": _creative("Attribution-NoDerivatives", "BY-ND"),
    "cc-by-nc-sa-4.0": _creative("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    "cc-by-nc-nd-4.0": _creative("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
    "cc0-1.0": ("To the extent possible under law, the author has waived all copyright under CC0 1.0.",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
                "Licensed under CC0 1.0", "SPDX-License-Identifier: CC0-1.0"),
}


def _versioned(name: str, tag: str, version: str) -> str:
    """The licence's name, soon followed by its version."""
    return rf"(?:gnu {name}general public license(?: (?!gnu )[a-z]+){{0,12}}|{tag}(?: version| v)?) ?v?{version}(?![.]?[0-9]*[1-9])"


#: Patterns over words in lower case with single spaces between them.  A notice of the family matches.
TELLING = {
    "apache-2.0": r"apache (?:software )?(?:license )?(?:version |v )?v?2",
    "mit": r"mit license|license mit|(?:under|identifier) (?:the )?mit|granted free of charge to any person obtaining a copy",
    "isc": r"isc license|identifier isc|permission to use copy modify and (?:or )?distribute this software for any purpose",
    "gpl-3.0": _versioned("", "gpl", "3"),
    "gpl-2.0": _versioned("", "gpl", "2"),
    "lgpl-3.0": _versioned("lesser ", "lgpl", "3"),
    "lgpl-2.1": _versioned("lesser ", "lgpl", "2[.]1"),
    "lgpl-2.0": _versioned("library ", "lgpl", "2"),
    "agpl-3.0": _versioned("affero ", "agpl", "3"),
    "bsd": "redistribution and use in source and binary forms",
    "bsd-2-clause": "bsd 2 clause|provided with the distribution this software is provided",
    "bsd-3-clause": "bsd 3 clause|bsd style|neither the names? of",
    "mpl-2.0": r"(?:mozilla public license|mpl) (?:version |v )?v?2",
    "epl-2.0": r"(?:eclipse public license|epl) (?:version |v )?v?2",
    "bsl-1.0": r"boost software license|identifier bsl",
    "zlib": r"zlib license|identifier zlib|granted to anyone to use this software for any purpose",
    "unlicense": r"free and unencumbered software|identifier unlicense",
    "cc-by-4.0": r"(?:cc by|commons attribution|licenses by) 4",
    "cc-by-sa-4.0": r"(?:cc by sa|commons attribution sharealike|licenses by sa) 4",
    "cc-by-nc-4.0": r"(?:cc by nc|commons attribution noncommercial|licenses by nc) 4",
    "cc-by-nd-4.0": r"(?:cc by nd|commons attribution noderivatives|licenses by nd) 4",
    "cc-by-nc-sa-4.0": r"(?:cc by nc sa|commons attribution noncommercial sharealike|licenses by nc sa) 4",
    "cc-by-nc-nd-4.0": r"(?:cc by nc nd|commons attribution noncommercial noderivatives|licenses by nc nd) 4",
    "cc0-1.0": r"cc0|waived all copyright",
}
