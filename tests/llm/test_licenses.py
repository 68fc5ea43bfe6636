"""The standard notices of common licences, as they stand at the top of files, get their own licence."""

import pytest

from epiwave.llm.licenses import CUES, TEMPLATES, NoticeMatcher

MATCHER = NoticeMatcher(TEMPLATES)

GNU = """{what} is free software{mark} you can redistribute it and/or modify
it under the terms of the GNU {name} as published by
the Free Software Foundation{comma} either version {version} of the License, or
(at your option) any later version.

{what} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {name} for more details.

You should have received a copy of the GNU {name}
along with this program.  If not, see <https://www.gnu.org/licenses/>."""
CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
THIRD = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
NOTICES = {
    "GPL-3.0": GNU.format(what="This program", name="General Public License", version=3, mark=":", comma=","),
    "GPL-2.0": GNU.format(what="This program", name="General Public License", version=2, mark=";", comma=";"),
    "LGPL-2.1": GNU.format(what="This library", name="Lesser General Public License", version=2.1, mark=";", comma=";"),
    "LGPL-3.0": GNU.format(what="This library", name="Lesser General Public License", version=3, mark=":", comma=","),
    "AGPL-3.0": GNU.format(what="This program", name="Affero General Public License", version=3, mark=":", comma=","),
    "BSD-2-Clause": CONDITIONS + DISCLAIMER,
    "BSD-3-Clause": CONDITIONS + THIRD + DISCLAIMER,
    "CC-BY-SA-4.0": "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
}


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
@pytest.mark.parametrize("name", sorted(NOTICES))
def test_standard_notices(name, mark):
    header = "\n".join((mark + line).rstrip() for line in ["Copyright (c) 2020 A. Writer", "", *NOTICES[name].split("\n")])
    assert MATCHER.find(f"{header}\n\nimport os\n", 0.6)[0] == name


def test_every_template_is_looked_at_and_finds_itself():
    for name, texts in TEMPLATES.items():
        for text in texts:
            assert CUES.search(text) and MATCHER.find(text, 0.6)[0] == name


@pytest.mark.parametrize("text", [None, "", "a licence to print money", "Permission to land was refused.", "The library is free to enter; licensed guides wait at the door."])
def test_other_texts_have_none(text):
    assert MATCHER.find(text, 0.6)[0] is None
